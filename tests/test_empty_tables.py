"""Check that every query that doesn't require a batch date handles the empty tables of a new installation."""

from concurrent.futures import ThreadPoolExecutor

from starloom.cli import discover_dataset_queries
from starloom.errors import NothingToLoadError
from tests.helpers import write_dataset

FIXED_ROW_COUNTS = dict(
    bootstrap_warehouse=13,
    check_constraints=9,
    check_star_schema=17,
    enrichment_coverage=1,
)


def test_all_queries_handle_empty_tables(spark, tmp_path):
    data_dir = write_dataset(tmp_path)
    queries = discover_dataset_queries()

    def count_rows(name):
        try:
            return len(queries[name](spark, data_dir).collect())
        except NothingToLoadError:
            return 0
        except Exception as error:
            return repr(error)

    with ThreadPoolExecutor(4) as pool:
        counts = dict(zip(queries, pool.map(count_rows, queries), strict=True))
    assert {name: count for name, count in counts.items() if count} == FIXED_ROW_COUNTS
