"""Pipeline that turns raw documents into training-ready token ids.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables, and runs
on the full output of the previous stage. All stages except the last preserve their input columns. Null and empty texts
pass every filter and produce no tokens, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import read_table, read_training_labels
from starloom.llm.decontamination import remove_contaminated
from starloom.llm.jaccard import JaccardJoin
from starloom.llm.pieces import PieceTokenizer
from starloom.llm.queries import TOXICITY_THRESHOLD
from starloom.llm.secret_scan import SecretLedger
from starloom.llm.set_overlap import SimilarityConfig
from starloom.llm.steps import apply_in_steps
from starloom.llm.toxicity import ToxicityTrainer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    model = ToxicityTrainer().fit(docs, read_training_labels(spark, sf_dir, "toxic"))
    return model.remove_toxic(docs, TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster connected by a 5-word shingle similarity of 0.8 or more.

    Rows with the same id are deduplicated to one. Rows with a null id are all kept.
    """
    return JaccardJoin(SimilarityConfig(shingle_words=5, percent=80)).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that contains a benchmark item."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents, and recompute ``n_chars`` if present."""
    redacted = SecretLedger(spark).redact(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids``, their byte ``offsets``, ``n_tokens`` and ``lossless`` (whether the ids decode to the text).

    Existing columns with these names are overwritten, and any ``decoded`` column is dropped.
    """
    encoded = PieceTokenizer().encode(docs, decode=True)
    summary = {
        "n_tokens": F.size("ids").cast("bigint"),
        "lossless": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    return encoded.withColumns(summary).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage for the next stage."""
    stage_fns = [stage_fn for _, stage_fn in STAGES]
    return apply_in_steps(
        read_table(spark, sf_dir, "documents"),
        lambda docs, stage: stage(spark, docs, sf_dir),
        stage_fns,
    )
