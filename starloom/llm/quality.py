"""A quality classifier that combines a document-level score with hierarchical host and path priors.

A logistic regression on surface text features gives each document a probability of being high quality. Averaged over
all documents, these estimate the positive rate of each host and of each path within a host. A host's rate is shrunk
towards the global prior and a path's towards its host's, with prior strengths fitted to the data. The path's posterior
then replaces the classifier's base rate. Host and path estimates are leave-one-out, so a document's evidence is not
counted twice, and the only page of a site is scored against the global prior.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import RaggedArray, changes
from starloom.llm.corpus import sample_labelled_rows, map_texts, text_as_utf8
from starloom.llm.logistic import fit_dense
from starloom.llm.shrinkage import fit_prior, moment_aggregates, posterior_mean
from starloom.llm.steps import store
from starloom.llm.words import tokenize_without_punctuation, text_bytes
from starloom.operators.joins import skew_join

# Byte classes whose relative frequencies are features; all remaining bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
_MAX_WORD_LENGTH = 12


def _histogram(
    row_indices: np.ndarray, bins: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    counts = np.bincount(
        row_indices * shape[1] + bins, minlength=shape[0] * shape[1]
    ).reshape(shape)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def form_features(texts: pa.Array) -> pa.ListArray:
    """Extract a vector of surface features from each text.

    The features are the square roots of the relative frequencies of byte classes, word lengths, consecutive duplicate
    words and repeated trigrams, followed by the log-scaled word count.
    """
    byte_arrays = text_bytes(texts)
    words = tokenize_without_punctuation(texts)
    hashes = words.hashes()
    trigrams = words.shingles(3)
    row_indices = hashes.owners
    frequencies = [
        _histogram(
            byte_arrays.owners,
            _BYTE_TO_CLASS[byte_arrays.values],
            (len(texts), len(_BYTE_CLASSES) + 1),
        ),
        _histogram(
            row_indices,
            np.minimum(words.lengths, _MAX_WORD_LENGTH) - 1,
            (len(texts), _MAX_WORD_LENGTH),
        ),
        _histogram(
            row_indices,
            ~(changes(hashes.values) | changes(row_indices)),
            (len(texts), 2),
        )[:, 1],
        (trigrams.lengths - trigrams.sorted_sets().lengths)
        / np.maximum(trigrams.lengths, 1),
    ]
    features = np.column_stack(
        [*map(np.sqrt, frequencies), np.log1p(hashes.lengths)]
    ).astype(np.float32)
    return RaggedArray(
        features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
    ).to_arrow()


def _logit(probability: Column) -> Column:
    clipped = F.least(F.greatest(probability, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(clipped / (1 - clipped))


def _sigmoid(logit: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(logit / 2)


@dataclass(frozen=True)
class QualityClassifier:
    """Trains the document model on at most ``max_examples`` labelled rows, and host and path priors on all rows."""

    max_examples: int = 50_000
    threshold: float = 0.5

    def classify(
        self, docs: DataFrame, labels: DataFrame, host: Column, path: Column
    ) -> DataFrame:
        """Return ``doc_id, host, path, document_score, host_posterior, path_posterior, score, kept`` for every row.

        ``labels`` has ``doc_id`` and ``label``, which is 1 for a high-quality document. Unless both classes are
        present, text features are ignored and every row scores the smoothed positive rate (0.5 without labels). Null
        text is treated as empty. Rows with null or duplicate ids are scored normally. Other columns are ignored.
        Texts are read once.
        """
        features = map_texts(form_features, "array<float>", text_as_utf8()).alias(
            "features"
        )
        with store(
            docs.select("doc_id", host.alias("host"), path.alias("path"), features)
        ) as features_df:
            evidence, base_rate = self._fit(features_df, labels)
            scored_df = store(
                features_df.select("doc_id", "host", "path", evidence.alias("evidence"))
            ).rows
        return pool_evidence(scored_df, base_rate).withColumn(
            "kept", F.col("score") >= self.threshold
        )

    def _fit(self, features_df: DataFrame, labels: DataFrame) -> tuple[Column, float]:
        """Fit the document model and return its log-likelihood ratio expression and the smoothed positive rate."""
        sample_df = sample_labelled_rows(
            features_df, "features", labels, self.max_examples
        )
        examples = sample_df.toArrow().sort_by("doc_id")
        targets = examples["label"].to_numpy()
        base_rate = float(targets.sum() + 1) / (len(targets) + 2)
        if targets.all() or not targets.any():
            return F.lit(0.0), base_rate
        feature_matrix = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(targets), -1)
        )
        weights, bias = fit_dense(feature_matrix.astype(np.float64), targets)
        terms = F.zip_with(
            "features", F.lit(weights.tolist()), lambda value, weight: value * weight
        )
        offset = bias - math.log(base_rate / (1 - base_rate))
        return (
            F.aggregate(terms, F.lit(offset), lambda total, term: total + term),
            base_rate,
        )


def pool_evidence(df: DataFrame, base_rate: float) -> DataFrame:
    """Compute posteriors from ``doc_id, host, path`` and ``evidence``, a log-likelihood ratio from any classifier.

    A document with a null host gets the global prior. Null paths form their own group within a host.
    """
    df = df.withColumn(
        "document_score", _sigmoid(F.col("evidence") + _logit(F.lit(base_rate)))
    )
    doc_score = F.col("document_score")
    keyed_df = df.withColumn(
        "section", F.coalesce(F.concat(F.lit("/"), "path"), F.lit(""))
    )
    path_stats = store(
        keyed_df.filter("host IS NOT NULL")
        .groupBy("host", "section")
        .agg(*moment_aggregates(doc_score))
    ).rows
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares"))
    )
    global_mean, host_strength = fit_prior(host_stats, default=base_rate)
    _, path_strength = fit_prior(path_stats, "host")

    totals_df = skew_join(
        path_stats,
        host_stats.selectExpr("host", "n AS host_n", "total AS host_total"),
        "host",
    )
    host_posterior = posterior_mean(
        F.col("host_total") - doc_score, F.col("host_n") - 1, global_mean, host_strength
    )
    path_posterior = posterior_mean(
        F.col("total") - doc_score, F.col("n") - 1, host_posterior, path_strength
    )
    prior = F.coalesce(path_posterior, F.lit(global_mean))
    return skew_join(keyed_df, totals_df, ["host", "section"]).select(
        "doc_id",
        "host",
        "path",
        "document_score",
        F.coalesce(host_posterior, F.lit(global_mean)).alias("host_posterior"),
        prior.alias("path_posterior"),
        _sigmoid(F.col("evidence") + _logit(prior)).alias("score"),
    )
