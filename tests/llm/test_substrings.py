import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import substrings
from starloom.llm.substrings import (
    SuffixIndex,
    remove_byte_ranges,
    remove_repeated_substrings,
)
from starloom.llm.suffix_arrays import SuffixSampler
from tests.helpers import get_executed_plan
from tests.llm.texts import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def brute_force(texts, length):
    """Return a boolean mask for each text marking the bytes to remove as repeated substrings."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in encoded_texts
        for start in range(len(text) - length + 1)
    )
    masks = [np.zeros(len(text), dtype=bool) for text in encoded_texts]
    for text, mask in zip(encoded_texts, masks, strict=True):
        for start in range(len(text) - length + 1):
            mask[start : start + length] |= counts[text[start : start + length]] > 1
    return masks


def assert_exact(result, texts, length):
    rows_by_id = collect_by_id(result)
    assert len(rows_by_id) == len(texts)
    for doc_id, (text, mask) in enumerate(
        zip(texts, brute_force(texts, length), strict=True)
    ):
        expected_spans = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        assert [
            list(span) for span in rows_by_id[doc_id].removed
        ] == expected_spans, doc_id
        assert (
            rows_by_id[doc_id].kept
            == np.frombuffer((text or "").encode(), np.uint8)[~mask].tobytes()
        )


def test_prose_matches_brute_force_when_large_tie_groups_are_split(spark):
    passage = generate_text(100, "passage")
    base = generate_text(400, "base")
    digits = "".join(map(str, range(1000, 1400)))
    texts = [
        *(
            f"{generate_text(seed % 70, seed)} {passage} {generate_text(seed % 50, -seed)}"
            for seed in range(60)
        ),
        *(replace_random_words(base, seed % 4, seed) for seed in range(12)),
        *(
            None,
            "",
            "short",
            "short",
            "a" * 400,
            "b" * 401,
            "x" + "cd" * 900 + "y",
            generate_text(90, 1000) * 2,
        ),
        *(f"{delimiter}{digits[:399]}{delimiter}" for delimiter in "pq"),
        *(f"{delimiter}{digits[400:800]}{delimiter}" for delimiter in "rs"),
        *(digits[800:1000], digits[1000:1300], digits[800:1300]),
    ]
    assert_exact(
        remove_repeated_substrings(documents(spark, texts), crowd=5), texts, 400
    )


@pytest.mark.parametrize("length, depth, batches", [(20, 8, 2), (16, 16, 1)])
def test_periodic_and_two_letter_texts_match_brute_force(spark, length, depth, batches):
    rng = random.Random(length)

    def generate_fragment():
        return "".join(
            rng.choices("ab\0", [9, 9, 1], k=rng.randint(1, 14))
        ) * rng.choice([1, 1, 1, 2, 5, 30])

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(0, 8)))
        for _ in range(300)
    ]
    assert_exact(
        remove_repeated_substrings(
            documents(spark, texts), length, batches, depth=depth, crowd=30
        ),
        texts,
        length,
    )


def test_levels_merge_geometrically_without_shuffles_and_new_batches_match_indexed_documents(
    spark,
):
    texts = [generate_text(2000, seed) for seed in range(4)]
    with SuffixIndex(length=100, buckets=2) as index:
        level_counts = []
        for doc_id, text in enumerate([*texts, texts[0][:150]]):
            index.add(documents(spark, [text], doc_id=[doc_id]))
            level_counts.append(len(index.level_sizes))
        assert level_counts == [1, 2, 2, 3, 2]
        plan = get_executed_plan(substrings._merge_join(*index._levels, "full"))
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        spans_df = (
            index.repeats(since=4).groupBy("doc_id").agg({"start": "min", "end": "max"})
        )
        size = len(texts[0][:150].encode())
        assert sorted(
            spans_df.select("doc_id", "min(start)", "max(end)").collect()
        ) == [(0, 0, size), (4, 0, size)]


def test_saved_index_resumes_across_runs_and_discards_unsaved_batches(spark, tmp_path):
    texts = [generate_text(2000, 0), generate_text(2000, 1)]
    texts += [
        f"{texts[0][500:800]} {generate_text(40, 2)} {texts[1][:150]}",
        f"{texts[0][600:900]}{'z' * 300}",
    ]
    docs = documents(spark, texts)
    index_dir = tmp_path / "it's an index"

    def open_index(num_docs, **options):
        return SuffixIndex.open(
            str(index_dir), docs.filter(f"doc_id < {num_docs}"), **options
        )

    for doc_id in range(3):
        with open_index(doc_id, length=100, buckets=2) as index:
            index.add(docs.filter(f"doc_id = {doc_id}"))
            index.save()
    paths_before = set(index_dir.rglob("*"))
    with open_index(3) as interrupted_index:
        interrupted_index.save()
        interrupted_index.add(documents(spark, [texts[1]], doc_id=[3]))
    assert set(index_dir.rglob("*")) == paths_before

    with open_index(3) as index:
        assert index.batches == 3 and "Exchange" not in get_executed_plan(
            substrings._merge_join(*index._levels, "full")
        )
        index.add(docs.filter("doc_id = 3"))
        index.save()
        assert_exact(remove_byte_ranges(docs, index.repeats()), texts, 100)
    assert (
        paths_before < set(index_dir.rglob("*"))
        and len(set(index_dir.glob("level-*")) - paths_before) == 1
    )
    with pytest.raises(ValueError, match="was built with"):
        open_index(4, length=400)


def test_sampler_emits_few_suffixes_for_long_periodic_text():
    batch = pa.record_batch(
        {"id": [1, 2], "text": [b"a" * 1_000_000, b"word " * 200_000]}
    )
    assert (
        sum(
            suffix_batch.num_rows
            for suffix_batch in SuffixSampler(400, 48).suffixes([batch])
        )
        < 50
    )


def test_handles_edge_case_rows_and_long_text(spark):
    text = generate_text(100, 1)
    long_text = "".join(map(str, range(120_000)))
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, long_text),
        (3, long_text[262_000:262_600]),
        (4, "z" * 600_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], doc_id=[i for i, _ in rows]),
        "kept",
    )
    actual = {
        row.doc_id: list(map(tuple, row.removed))
        for row in remove_repeated_substrings(docs, batches=1).collect()
    }
    assert actual == {1: [], 2: [(262_000, 262_600)], 3: [(0, 600)], 4: [(0, 600_000)]}


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, []), batches=3).collect() == []
