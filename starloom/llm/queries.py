"""Queries that run the corpus operators with production settings on a directory of ``NAME.parquet`` tables.

Each query returns one row per document, with counts and digests in place of the operator's text output. Where a query
can be expressed in SQL, it is followed by the equivalent DuckDB statement.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import host_rules, secret_scan
from starloom.llm.corpus import (
    HOLDOUT_CONDITION,
    text_as_binary,
    read_table,
    table_path,
    read_training_labels,
)
from starloom.llm.decontamination import with_benchmark_matches
from starloom.llm.jaccard import JaccardJoin
from starloom.llm.pieces import PieceTokenizer
from starloom.llm.quality import QualityClassifier
from starloom.llm.set_overlap import SimilarityConfig
from starloom.llm.sharding import ShardAssigner
from starloom.llm.substrings import remove_repeated_substrings
from starloom.llm.toxicity import ToxicityTrainer

TOXICITY_THRESHOLD = 0.3


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a 3-word shingle Jaccard similarity of at least 0.9."""
    return JaccardJoin(SimilarityConfig(shingle_words=3, percent=90)).components(
        _read_documents(spark, data_dir)
    )


JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS n FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT source, target FROM common JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * n >= 90 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rules' findings.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name. The minimum length
    applies to the value alone.
    """
    base_rules = [replace(rule, whole_match=True) for rule in secret_scan.BASE_RULES]
    base_kinds = [rule.kind for rule in base_rules]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return (
        secret_scan.SecretLedger(spark, rules=[*base_rules, *secret_scan.FORMAT_RULES])
        .scan(_read_documents(spark, data_dir))
        .select(
            "doc_id",
            *(
                F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
                for kind in base_kinds
            ),
            F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
            format_spans(F.col("secrets")).alias("spans"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% ``held_out`` split."""
    docs = _read_documents(spark, data_dir)
    model = ToxicityTrainer().fit(docs, read_training_labels(spark, data_dir, "toxic"))
    prediction_expr = f"INT(score >= {TOXICITY_THRESHOLD}D) AS predicted"
    return model.score(docs).selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", prediction_expr
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents evenly into 16 shards, returning each one's position and post-shuffle size and checksum."""
    return (
        ShardAssigner(shards=16)
        .assign_table(spark, table_path(data_dir, "documents"), ["doc_id", "text"])
        .select(
            "doc_id",
            (F.length(text_as_binary()).cast("bigint") + 1).alias("size"),
            F.crc32(text_as_binary()).alias("text_crc32"),
            F.lit("rows").alias("law"),
            "shard",
            "slot",
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal counts and a digest of the remainder."""
    return remove_repeated_substrings(
        _read_documents(spark, data_dir), length=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "BIGINT(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, digests of its ids and decoded text, and source bytes spanned."""
    return (
        PieceTokenizer()
        .encode(_read_documents(spark, data_dir), decode=True)
        .selectExpr(
            "doc_id",
            "BIGINT(size(ids)) AS n_tokens",
            "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
            "sha2(decoded, 256) AS decoded_sha256",
            "BIGINT(element_at(offsets, -1) - offsets[0]) AS spanned_bytes",
        )
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules, using ``source`` as the host."""
    results_df, _ = host_rules.HostRules().judge(
        _read_documents(spark, data_dir), host=F.col("source")
    )
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(list(host_rules.BASE_RULES))
    ).alias("base_failed")
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results_df.select(
        "doc_id", *metric_cols, base_failed, "kept", "host_failure_rate"
    )


HOST_QUALITY_RULES_SQL = r"""
WITH split AS (
    SELECT doc_id, source, len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, source, coalesce(text, '') AS body FROM documents)
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id
), measured AS (
    SELECT doc_id, source, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * word_chars OR 100 * n_dup_lines > 50 * len(lines) AS failed
    FROM split LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT source, count(*) AS n, avg(failed::INT) AS rate, var_samp(failed::INT) AS variance
    FROM measured WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT avg(rate) AS mean, var_samp(rate) - avg(variance) * avg(1 / n) AS spread,
           CASE WHEN spread > 0 THEN least(greatest(avg(variance) / spread, 1), 1000) ELSE 1000 END AS strength
    FROM hosts
), shrunk AS (
    SELECT source, (rate * n + mean * strength) / (n + strength) AS host_failure_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND coalesce(host_failure_rate, 0) <= 0.5 AS kept, host_failure_rate
FROM measured LEFT JOIN shrunk USING (source)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the matching item ids and the highest similarity."""
    matches_df = with_benchmark_matches(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches_df.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "BIGINT(size(matches)) AS n_items",
        "array_join(CAST(matches.item_id AS array<string>), ',') AS item_ids",
        "coalesce(array_max(matches.similarity), 0D) AS similarity",
    )


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using ``source`` as the host and ``lang`` as the path.

    The labels of the 25% ``held_out`` split are not used.
    """
    labels = read_training_labels(spark, data_dir, "quality")
    scored_df = QualityClassifier().classify(
        _read_documents(spark, data_dir),
        labels,
        host=F.col("source"),
        path=F.col("lang"),
    )
    return scored_df.selectExpr("*", f"{HOLDOUT_CONDITION} AS held_out")
