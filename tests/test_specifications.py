"""Test every job and report against its SQL specification, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.cli import discover_dataset_queries
from starloom.specifications import load_specifications
from tests.helpers import assert_same_rows, get_executed_plan, run_sql

QUERIES = discover_dataset_queries()
STATEMENTS = load_specifications()
QUERIES_WITH_SPECS = sorted(
    name for name in QUERIES if name in STATEMENTS or f"{name}_values" in STATEMENTS
)
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def folders(sample_dirs, awkward_dir):
    return {"sample": sample_dirs["sf0.001"], "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit the selected cases to a thread pool up front, since query planning dominates small jobs."""

    def run_query(name, data):
        result = QUERIES[name](spark, folders[data])
        return result, result.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_matches_its_sql"
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_matches_its_sql(results, folders, name, data):
    result, rows = results[name, data].result()
    columns, expected = run_sql(
        folders[data], STATEMENTS.get(name) or STATEMENTS[f"{name}_values"]
    )
    if name in STATEMENTS:
        assert result.columns == columns
    assert_same_rows([[row[column] for column in columns] for row in rows], expected)
    assert expected or data == "sample", "the awkward data should exercise every query"
    assert not [
        operator for operator in SLOW_OPERATORS if operator in get_executed_plan(result)
    ]


def test_only_approximate_queries_and_models_lack_sql_spec():
    for name in QUERIES.keys() - QUERIES_WITH_SPECS:
        assert name.startswith("approx_") or QUERIES[name].__module__.startswith(
            "starloom.models"
        )
