import random
from itertools import combinations

import pyarrow as pa
import pytest

from starloom.llm.jaccard import JaccardJoin
from starloom.llm.set_overlap import SimilarityConfig
from starloom.llm.words import tokenize_without_punctuation, tokenize_on_whitespace
from tests.llm import texts as made_up
from tests.llm.texts import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def shingles(text, size):
    words = made_up.split_on_whitespace((text or "").encode().lower().decode())
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def brute_force(texts, config):
    shingle_sets = [shingles(text, config.shingle_words) for text in texts]
    edges = {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= config.percent * len(a | b)
    }
    component_ids = list(range(len(shingle_sets)))
    while any(component_ids[i] != component_ids[j] for i, j in edges):
        for i, j in edges:
            component_ids[i] = component_ids[j] = min(
                component_ids[i], component_ids[j]
            )
    return shingle_sets, edges, component_ids


@pytest.fixture(scope="module")
def corpus():
    passage = generate_text(120, "passage")
    base = generate_text(150, "base")
    chain = [generate_text(300, "chain")]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 4, step))
    texts = [
        *(generate_text(size, size) for size in range(1, 400, 13)),
        *(replace_random_words(base, 1 + seed % 6, seed) for seed in range(60)),
        *(f"{generate_text(1 + seed, -seed)} {passage}" for seed in range(30)),
        *(
            replace_random_words(generate_text(40 + 9 * seed, seed), edits, edits)
            for seed in range(25)
            for edits in (0, 1, 3)
        ),
        *chain,
        *[base] * 5,
        *(
            None,
            "",
            " \n\t",
            "one",
            "ONE",
            "one two",
            "one\ttwo\n",
            "two one",
            "É",
            "é",
            "a a a a a a",
            "a a a a a",
        ),
        base.upper().replace(" ", "\r\n"),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity, chunk",
    [
        (SimilarityConfig(3, 90), 256),
        (SimilarityConfig(5, 80), 7),
        (SimilarityConfig(2, 50, 1), 9),
    ],
)
def test_components_match_brute_force(spark, corpus, monkeypatch, similarity, chunk):
    monkeypatch.setattr("starloom.llm.jaccard.MAX_BROADCAST_IDS", chunk)
    shingle_sets, _, component_ids = brute_force(corpus, similarity)
    rows_by_id = collect_by_id(
        JaccardJoin(similarity, chunk_sets=chunk).components(documents(spark, corpus))
    )
    assert sorted(rows_by_id.values()) == [
        (i, len(shingle_sets[i]), component_ids[i]) for i in range(len(corpus))
    ]


def test_emits_each_edge_between_distinct_sets_once(spark, corpus):
    shingle_sets, expected, _ = brute_force(corpus, SimilarityConfig(3, 90))
    edges_df, membership_df = JaccardJoin(
        SimilarityConfig(3, 90), chunk_tokens=1000
    ).links(documents(spark, corpus))
    representatives = [
        shingle_sets.index(tokens) if tokens else i
        for i, tokens in enumerate(shingle_sets)
    ]
    assert {row.doc_id: row.representative for row in membership_df.collect()} == dict(
        enumerate(representatives)
    )
    assert sorted(map(tuple, edges_df.collect())) == sorted(
        (i, j)
        for i, j in expected
        if (representatives[i], representatives[j]) == (i, j)
    )


@pytest.mark.parametrize("edits", [1, 6])
def test_clusters_near_duplicates_without_all_pairs_comparison(
    spark, monkeypatch, edits
):
    tile_counts = []
    original_tiles = JaccardJoin._tiles
    monkeypatch.setattr(
        JaccardJoin,
        "_tiles",
        lambda *args: tile_counts.append(original_tiles(*args).count())
        or original_tiles(*args),
    )
    # With six edits each, the near-duplicates match the original but not each other.
    texts = [
        replace_random_words(generate_text(300, 0), edits * (seed != 700), seed)
        for seed in range(1500)
    ]
    components_df = JaccardJoin(chunk_sets=16).components(documents(spark, texts))
    assert components_df.groupBy("component_id").count().collect() == [(0, 1500)]
    assert tile_counts[0] < 1500


def test_handles_edge_case_rows_exact_threshold_and_long_texts(spark):
    ten_words = "a b c d e f g h i j"
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (1, ten_words),
        (1, ten_words),
        (2, ten_words[:-2]),
        (3, "k" + ten_words[1:]),
        (None, ten_words),
        (4, None),
        (4, "z"),
    ]
    rows += [(5, long_text), (6, long_text + " x")]
    docs_df = with_conflicting_columns(
        documents(spark, [text for _, text in rows], doc_id=[i for i, _ in rows]),
        "component_id",
    )
    deduped_df = JaccardJoin(SimilarityConfig(1, 90)).deduplicate(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = sorted((row.doc_id or 0, row.text[:1]) for row in deduped_df.collect())
    assert actual == [(0, "a"), (1, "a"), (3, "k"), (4, "z"), (5, "0")]


def test_deduplicate_keeps_prefilter_false_positives(spark, monkeypatch):
    monkeypatch.setattr("starloom.llm.sieve.MAX_PAGES", 1)
    docs_df = spark.range(6000).selectExpr(
        "STRING(id % 2000) AS text", "INT(id) AS doc_id"
    )
    deduped_df = JaccardJoin().deduplicate(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == list(range(2000))


def test_handles_empty_table(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_word_hashes_match_only_for_equal_normalized_words():
    words = [
        "a" * size + suffix
        for size in (1, 7, 8, 9, 16, 17, 5000)
        for suffix in ("b", "c", "b\0", "é")
    ]
    hashes = tokenize_on_whitespace(
        pa.array([" ".join(words), "\v".join(words).encode().upper().decode()])
    ).hashes()
    assert len(set(hashes.row(0))) == len(words) and list(hashes.row(0)) == list(
        hashes.row(1)
    )
    normalized_hashes = tokenize_without_punctuation(
        pa.array(["«É»—it’s, 字。", "é it s 字"])
    ).hashes()
    assert list(normalized_hashes.row(0)) == list(normalized_hashes.row(1))
