import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.decontamination import (
    ItemIndex,
    MatchConfig,
    with_benchmark_matches,
    remove_contaminated,
)
from starloom.llm.simhash import HammingIndex, window_fingerprints
from tests.helpers import get_executed_plan
from tests.llm.texts import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

ITEMS = [generate_text(size, f"item{size}") for size in (*range(12, 90, 3), 1500)]


def benchmark(spark, texts, **columns):
    return documents(spark, texts, **columns).withColumnRenamed("doc_id", "item_id")


def total_shingle_weight(shingles):
    return sum(min(len(word.encode()), 7) for shingle in shingles for word in shingle)


def similarity(left_words, right_words):
    left_shingles, right_shingles = (
        set(zip(words, words[1:], words[2:], strict=False))
        for words in (left_words, right_words)
    )
    return total_shingle_weight(left_shingles & right_shingles) / total_shingle_weight(
        left_shingles | right_shingles
    )


def brute_force_matches(text, items, threshold):
    """Find matches by comparing every item at every offset, including windows that extend past the text boundaries."""
    words, matches = text.split(), []
    for item_id, item_words in enumerate(map(str.split, items)):
        spans = [
            (max(start, 0), start + len(item_words))
            for start in range(1 - len(item_words), len(words))
        ]
        score, negated_start = max(
            (similarity(item_words, words[start:end]), -start) for start, end in spans
        )
        if score >= threshold:
            matches.append((item_id, -negated_start, score))
    return matches


def assert_matches_brute_force(spark, texts, items, config):
    rows_by_id = collect_by_id(
        with_benchmark_matches(documents(spark, texts), benchmark(spark, items), config)
    )
    expected = [brute_force_matches(text, items, config.threshold) for text in texts]
    assert any(expected) and not all(expected)
    assert [
        list(map(tuple, rows_by_id[doc_id].matches)) for doc_id in range(len(texts))
    ] == expected
    clean_rows_by_id = collect_by_id(
        remove_contaminated(documents(spark, texts), benchmark(spark, items), config)
    )
    assert set(clean_rows_by_id) == {
        doc_id for doc_id, matches in enumerate(expected) if not matches
    }


def test_fingerprints_match_brute_force():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 9000, dtype=np.uint64)
    weights = rng.integers(1, 8, 9000)
    hashes[:4500], weights[:4500] = hashes[0], 7
    votes = (
        np.where(hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1, 1, -1)
        * weights[:, None]
    )
    for size, actual in zip(
        (1, 14, 1024), window_fingerprints(hashes, weights, (1, 14, 1024)), strict=True
    ):
        bits = (
            np.lib.stride_tricks.sliding_window_view(votes, size, axis=0).sum(axis=2)
            > 0
        )
        assert (actual == (bits << np.arange(64, dtype=np.uint64)).sum(axis=1)).all()


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_radius_search_is_exact(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, dtype=np.uint64)
    noise = np.packbits(rng.random((40_000, 64)) < 0.1, axis=1).view(np.uint64).ravel()
    probes = rng.choice(fingerprints, 40_000) ^ noise
    actual = {
        pair
        for hits in HammingIndex(fingerprints, radius).search(probes)
        for pair in zip(*hits, strict=True)
    }
    assert (
        actual
        == set(
            map(
                tuple,
                np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius),
            )
        )
        != set()
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(part_bytes=8000)])
def test_detects_all_reformatted_items_without_false_positives(spark, matching):
    reformatted = [item.upper().replace(" ", ",\n") for item in ITEMS]
    texts = [
        f"{generate_text(i, i)} “{item}” {generate_text(i % 3, -i)}"
        for i, item in enumerate(reformatted)
    ]
    halves = ITEMS[9].split()[:20], ITEMS[9].split()[20:]
    clean_texts = [
        *map(" ".join, halves),
        " ".join(sorted(ITEMS[9].split())),
        *(generate_text(300, seed) for seed in range(50)),
    ]
    rows_by_id = collect_by_id(
        with_benchmark_matches(
            documents(spark, texts + clean_texts), benchmark(spark, ITEMS), matching
        )
    )
    expected = [[(i, i, 1.0)] for i in range(len(ITEMS))] + [[]] * len(clean_texts)
    assert [
        list(map(tuple, rows_by_id[doc_id].matches)) for doc_id in range(len(expected))
    ] == expected


def test_detects_most_near_duplicates_with_exact_similarity(spark):
    items = [generate_text(40 + i % 20, f"item{i}") for i in range(100)]
    texts = [
        f"{generate_text(50, i)} {replace_random_words(item, 1, i)} {generate_text(50, -i)}"
        for i, item in enumerate(items)
    ]
    matched_rows = [
        row
        for row in with_benchmark_matches(
            documents(spark, texts), benchmark(spark, items)
        ).collect()
        if row.matches
    ]
    assert len(matched_rows) >= 90
    for row in matched_rows:
        [(item_id, start, score)] = row.matches
        item_words = items[row.doc_id].split()
        passage = row.text.split()[start : start + len(item_words)]
        assert item_id == row.doc_id and score == pytest.approx(
            similarity(item_words, passage)
        )


def test_edited_and_truncated_items_match_brute_force(spark):
    # The items and their corrupted variants are synthetic test data.
    items = [generate_text(size, f"item{size}") for size in (15, 22, 30, 41, 59)]
    texts = []
    for i, item in enumerate(items):
        words = item.split()
        n_trimmed = len(words) // 5
        resized = [
            words[n_trimmed:],
            words[:-n_trimmed],
            words[: -2 * n_trimmed],
            words[:7] + words[9:],
            [*words[:7], "x", *words[7:]],
        ]
        for variant in [
            *(replace_random_words(item, edits, i) for edits in range(1, 6)),
            *map(" ".join, resized),
        ]:
            prefix = generate_text(30, len(texts))
            suffix = generate_text(30, len(texts) + 1)
            texts += [
                variant,
                f"{prefix} {variant}",
                f"{variant} {suffix}",
                f"{prefix} {variant} {suffix}",
            ]
        texts.append(
            f"{replace_random_words(item, 2, i)} {generate_text(200, i)} {replace_random_words(item, 1, i)}"
        )
    assert_matches_brute_force(spark, texts, items, MatchConfig())


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_repetitive_texts_and_overlapping_items_match_brute_force(spark, threshold):
    rng = np.random.default_rng(0)
    items, texts = (
        [" ".join(rng.choice(["a", "bcd", "efghijkl"], size)) for size in sizes]
        for sizes in (range(3, 27, 2), range(0, 120, 2))
    )
    assert_matches_brute_force(spark, texts, items, MatchConfig(threshold=threshold))


def test_hit_batching_preserves_all_matches(monkeypatch):
    monkeypatch.setattr("starloom.llm.decontamination._HITS_AT_ONCE", 5)
    items = [
        f"{generate_text(20, 'shared')} {generate_text(i, i)}" for i in range(1, 14)
    ]
    texts = [
        f"{generate_text(10, 'before')} {item} {generate_text(10, 'after')}"
        for item in items
    ]
    index = ItemIndex(
        pa.table({"item_id": range(len(items)), "text": items}), MatchConfig()
    )
    actual = [
        [tuple(match.values()) for match in matches]
        for matches in index.matches(pa.array(texts)).to_pylist()
    ]
    assert actual == [brute_force_matches(text, items, 0.6) for text in texts]


def test_handles_edge_case_rows_and_items(spark):
    items_df = benchmark(
        spark,
        [None, "", "?!", "two words", ITEMS[0], ITEMS[0]],
        doc_id=[1, 2, 3, None, 5, 5],
    )
    texts = [
        None,
        "",
        "Two words",
        f"{generate_text(150_000, 1)} {ITEMS[0]} {ITEMS[0]}",
        "clean",
        "clean",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_id=[None, 1, 2, 3, 4, 4]), "matches"
    )
    actual = [
        list(map(tuple, row.matches))
        for row in with_benchmark_matches(docs_df, items_df).orderBy("doc_id").collect()
    ]
    assert actual == [[], [], [(None, 0, 1.0)], [(5, 150_000, 1.0)], [], []]
    clean_df = remove_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id or 0 for row in clean_df.collect()
    ) == [0, 1, 4, 4]
    assert "Exchange" not in get_executed_plan(clean_df)
    for unmatchable_df in (items_df.limit(0), items_df.filter("item_id = 3")):
        assert remove_contaminated(docs_df, unmatchable_df).count() == 6
    assert with_benchmark_matches(docs_df.limit(0), items_df).collect() == []
