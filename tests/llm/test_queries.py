"""Tests for the queries and the pipeline against the sample tables."""

import hashlib
import os
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starloom.llm import queries
from starloom.llm.corpus import read_table
from starloom.llm.pieces import DEFAULT_MODEL
from tests.helpers import assert_same_rows
from tests.llm import test_substrings
from tests.llm.texts import (
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def sha256(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


@pytest.fixture(scope="module")
def folder(sample_dirs):
    return sample_dirs["sf0.001"]


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(
        zip(
            table["doc_id"].to_pylist(),
            table["text"].fill_null("").to_pylist(),
            strict=True,
        )
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.jaccard_components, queries.JACCARD_COMPONENTS_SQL),
        (queries.host_quality_rules, queries.HOST_QUALITY_RULES_SQL),
    ],
    ids=["jaccard_components", "host_quality_rules"],
)
def test_query_matches_reference_sql(spark, sample_dirs, query, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dirs['sf0.01']}/documents.parquet'"
        )
        assert_same_rows(
            query(spark, sample_dirs["sf0.01"]).collect(),
            connection.execute(statement).fetchall(),
        )


def test_shuffled_shards(spark, folder, texts):
    rows_by_id = collect_by_id(queries.shuffled_shards(spark, folder))
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {
        doc_id: (row["size"], row.text_crc32) for doc_id, row in rows_by_id.items()
    } == expected
    assert {row.shard for row in rows_by_id.values()} == set(range(16))


def test_repeated_substrings(spark, folder, texts):
    rows_by_id = collect_by_id(queries.repeated_substrings(spark, folder))
    for (doc_id, text), mask in zip(
        texts.items(), test_substrings.brute_force(texts.values(), 400), strict=True
    ):
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(text.encode(), mask, strict=True)
            if not is_removed
        )
        row = rows_by_id[doc_id]
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (
            len(mask),
            mask.sum(),
            sha256(retained_bytes),
        )


def test_piece_encoding(spark, folder, texts):
    reference = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    rows_by_id = collect_by_id(queries.piece_encoding(spark, folder))
    for doc_id, text in texts.items():
        ids = reference.encode(text)
        digests = sha256(",".join(map(str, ids))), sha256(reference.decode(ids))
        assert rows_by_id[doc_id][1:] == (len(ids), *digests, len(text.encode()))


def test_benchmark_contamination(spark, folder, texts):
    items = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    contaminated_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, folder).collect()
        if row.contaminated
    }
    assert (
        contaminated_ids
        >= {
            doc_id
            for doc_id, text in texts.items()
            if any(item in text for item in items)
        }
        != set()
    )
    assert all(
        any(item[:30] in texts[doc_id] or item[-30:] in texts[doc_id] for item in items)
        for doc_id in contaminated_ids
    )


@pytest.mark.parametrize(
    "query, flagged, truth, least",
    [
        (queries.toxicity_scores, "predicted = 1", "toxic = 1", 0.8),
        (queries.quality_posteriors, "NOT kept", "quality = 0", 0.95),
    ],
    ids=["toxicity", "quality"],
)
def test_held_out_f1(spark, sample_dirs, query, flagged, truth, least):
    data_dir = sample_dirs["sf0.1"]
    predictions_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    f1_expr = f"2 * count_if({flagged} AND {truth}) / (count_if({flagged}) + count_if({truth}))"
    assert predictions_df.selectExpr(f1_expr).first()[0] >= least


def write_corpus(spark, data_dir, docs_df, toxicity_labels, items):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(toxicity_labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The toxic term and the password are synthetic test data.
    item = generate_text(30, "item")
    original = generate_text(300, "original")
    labeled_texts = {
        doc_id: generate_text(40, doc_id) + " grolx" * (doc_id % 5 == 0)
        for doc_id in range(100, 200)
    }
    retained_texts = {
        1: original,
        2: None,
        3: "",
        4: "",
        5: "password = made-up-1234 ok",
        6: generate_text(50_000, 6),
        None: "no id",
    }
    dropped_texts = {
        7: original,
        8: replace_random_words(original, 2, 0),
        9: f"{generate_text(9, 9)} {item}",
        10: f"{generate_text(500, 10)} grolx",
    }
    rows = [
        *labeled_texts.items(),
        *retained_texts.items(),
        *dropped_texts.items(),
        (1, original),
    ]
    docs_df = documents(
        spark, [text for _, text in rows], doc_id=[doc_id for doc_id, _ in rows]
    )
    docs_df = with_conflicting_columns(
        docs_df.selectExpr("*", "BIGINT(length(text)) AS n_chars"),
        "score",
        "matches",
        "secrets",
    )
    data_dir = write_corpus(
        spark,
        tmp_path,
        docs_df,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in labeled_texts],
        [(0, item)],
    )

    result_df = corpus_pipeline.run(spark, data_dir)
    rows_by_id = collect_by_id(result_df)
    expected = {
        doc_id: text for doc_id, text in labeled_texts.items() if doc_id % 5
    } | retained_texts
    expected[5] = "password = [SECRET] ok"
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == expected
    assert result_df.columns == [
        *docs_df.columns,
        "ids",
        "offsets",
        "n_tokens",
        "lossless",
    ]
    assert all(
        row.lossless and (row.n_chars or 0) == len(row.text or "")
        for row in rows_by_id.values()
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents(spark, []), [], [])
        ).collect()
        == []
    )
