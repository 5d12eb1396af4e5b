import pytest

from starloom.llm.sieve import split_by_key_filter, prefilter_by_keys
from tests.helpers import get_executed_plan
from tests.llm.texts import with_conflicting_columns


@pytest.mark.parametrize("max_pages, most_others", [(2**15, 3_000), (1, 15_000)])
def test_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_pages, most_others
):
    monkeypatch.setattr("starloom.llm.sieve.MAX_PAGES", max_pages)
    df = spark.range(100_000)
    candidate_ids = {
        row.id
        for row in prefilter_by_keys(df, df.filter("id % 20 = 0"), "id").collect()
    }
    assert (
        candidate_ids >= set(range(0, 100_000, 20))
        and len(candidate_ids) - 5_000 < most_others
    )


@pytest.mark.parametrize("wanted", [0, 30_000])
def test_split_assigns_each_row_to_exactly_one_output(spark, monkeypatch, wanted):
    monkeypatch.setattr("starloom.llm.sieve.MAX_PAGES", 1)
    splits = split_by_key_filter(spark.range(50_000), spark.range(wanted), "id")
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert (
        sorted(candidate_ids + unmatched_ids) == list(range(50_000))
        and min(unmatched_ids) >= wanted
    )


def test_prefilter_handles_edge_case_rows_with_a_broadcast_join(spark):
    df = with_conflicting_columns(
        spark.createDataFrame([(None,), ("a",), ("a",), ("b",)], "key string"), "bitmap"
    )
    keys_df = spark.createDataFrame([(None,), ("a",), ("a",)], "key string")
    filtered_df = prefilter_by_keys(df, keys_df, "key")
    assert filtered_df.columns == df.columns and [
        row.key for row in filtered_df.collect()
    ] == [None, "a", "a"]
    assert "BroadcastHashJoin" in get_executed_plan(filtered_df)
    assert prefilter_by_keys(df, keys_df.limit(0), "key").collect() == []
