import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm.quality import QualityClassifier, pool_evidence
from tests.llm.texts import (
    collect_by_id,
    documents,
    labels,
    generate_text,
    with_conflicting_columns,
    words,
)


def test_detects_held_out_low_quality_documents(spark):
    # Deliberately corrupt the text to create low-quality test examples.
    corruptions = [
        lambda word: f"{word} {word} {word}",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
    ]
    is_high_quality = [doc_id % 4 > 0 for doc_id in range(400)]
    texts = [
        " ".join(
            map(str if is_high_quality[n] else corruptions[n % 3], words(20 + n, n))
        )
        for n in range(400)
    ]
    scored_df = QualityClassifier(max_examples=150).classify(
        documents(spark, texts),
        labels(spark, list(map(int, is_high_quality[:200]))),
        F.col("doc_id") % 7,
        F.lit("en"),
    )
    rows_by_id = collect_by_id(scored_df)
    assert [rows_by_id[doc_id].kept for doc_id in range(200, 400)] == is_high_quality[
        200:
    ]


def test_host_and_path_pooling_improves_weak_evidence_and_singletons_use_global_prior(
    spark,
):
    rng = np.random.default_rng(0)
    host_ids = rng.integers(0, 40, 8000)
    path_ids = rng.integers(0, 3, 8000)
    rates = np.clip(rng.beta(1, 1, (40, 1)) + rng.normal(0, 0.25, (40, 3)), 0.02, 0.98)
    is_high_quality = rng.random(8000) < rates[host_ids, path_ids]
    evidence = 1.5 * rng.normal(np.where(is_high_quality, 0.75, -0.75))
    host_names = [*map(str, host_ids[:-3]), "lone", "single", None]
    table = pa.table(
        {
            "doc_id": np.arange(8000),
            "host": host_names,
            "path": list(map(str, path_ids)),
            "evidence": evidence,
        }
    )
    pooled_pdf = (
        pool_evidence(spark.createDataFrame(table), 0.5).orderBy("doc_id").toPandas()
    )
    assert (
        np.mean((pooled_pdf.score > 0.5) == is_high_quality)
        > np.mean((pooled_pdf.document_score > 0.5) == is_high_quality) + 0.03
    )
    errors = [
        np.abs(pooled_pdf[level] - rates[host_ids, path_ids]).mean()
        for level in ("path_posterior", "host_posterior")
    ]
    assert errors[0] < errors[1] < np.abs(0.5 - rates[host_ids, path_ids]).mean()
    assert pooled_pdf.path_posterior[-3:].tolist() == pytest.approx(
        [pooled_pdf.path_posterior.iloc[-1]] * 3
    )


def test_handles_edge_case_rows_and_labels(spark):
    texts = [None, "", generate_text(100_000, 1), "same", "same", "x"]
    sites = ["a", "a", None, "b", "b", "b"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, doc_id=[0, 1, 2, 3, 3, None], site=sites), "score"
    )

    def collect_scores(df, labels_df):
        scored_df = QualityClassifier().classify(
            df, labels_df, F.col("site"), F.lit(None).cast("string")
        )
        return [row.score for row in scored_df.orderBy("doc_id").collect()]

    scores = collect_scores(
        docs_df, labels(spark, [0, None, 1, 0, 1, 1], doc_id=[0, 1, 2, 3, 3, None])
    )
    assert (
        len(scores) == 6
        and all(0 <= score <= 1 for score in scores)
        and scores[1] == scores[2] < scores[3]
    )
    assert collect_scores(docs_df, labels(spark, [])) == pytest.approx([0.5] * 6)
    assert collect_scores(docs_df.limit(0), labels(spark, [1, 0])) == []
