"""A toxicity classifier trained to reduce identity term bias.

When abusive text often names a group, a naive classifier learns the name and flags neutral mentions of it. Here every
labelled sentence with an identity term is paired with copies that name another group in the same category, and the
loss penalises the difference between their scores (counterfactual logit pairing; Garg et al., 2019).

The model is a sparse logistic regression on the unigrams, word stems and bigrams of the whole text. Few weights are
nonzero, so long benign texts do not accumulate score. Weights are non-negative, so benign padding cannot mask abuse.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import RaggedArray, lengths_to_offsets, iter_text_slices
from starloom.llm.corpus import sample_labelled_rows, map_texts, text_as_utf8
from starloom.llm.logistic import SparseMatrix, fit_with_logit_pairing, sigmoid
from starloom.llm.steps import store
from starloom.llm.words import hash_ranges, hash_ngrams, tokenize_without_punctuation

Batches = Iterator[pa.RecordBatch]

# Neutral English words for groups of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "indian",
        "chinese",
        "mexican",
        "american",
    ),
    (
        "asians",
        "africans",
        "europeans",
        "hispanics",
        "arabs",
        "indians",
        "mexicans",
        "americans",
        "immigrants",
    ),
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "straight",
        "heterosexual",
        "homosexual",
    ),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("male", "female", "nonbinary"),
    ("he", "she"),
)

STEM_BYTES = (4, 5, 6, 7, 8)
MIN_EVIDENCE = 15.1  # Critical value of the likelihood-ratio test at p = 0.0001.
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_FILTER_BITS = 20
_SPARSE_ROW_SCHEMA = "columns array<int>, values array<float>"


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all feature occurrences, one feature type at a time."""
    words = tokenize_without_punctuation(texts)
    hashes = words.hashes()
    row_idx = hashes.owners
    yield row_idx, hashes.values
    same_row = row_idx[1:] == row_idx[:-1]
    yield row_idx[1:][same_row], hash_ngrams(hashes.values, 2)[same_row]
    for size in STEM_BYTES:
        word_idx = np.flatnonzero(words.lengths >= size)
        yield row_idx[word_idx], ~hash_ranges(
            words.data, words.starts[word_idx], np.full(len(word_idx), size)
        )


def _build_feature_matrix(texts: pa.Array, vocabulary: np.ndarray) -> SparseMatrix:
    """Build a document-term matrix over a sorted vocabulary. Values are 1 for a single occurrence and saturate at 2."""
    prefilter = np.zeros(2**_FILTER_BITS, dtype=bool)
    prefilter[vocabulary >> (64 - _FILTER_BITS)] = True
    width, cells = max(len(vocabulary), 1), []
    for row_idx, hashes in _extract_features(texts):
        candidates = np.flatnonzero(
            prefilter[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        columns = np.searchsorted(vocabulary, hashes[candidates]) % width
        cells.append(
            (row_idx[candidates] * width + columns)[
                vocabulary[columns] == hashes[candidates]
            ]
        )
    cells, counts = np.unique(np.concatenate(cells), return_counts=True)
    return SparseMatrix(
        cells // width,
        cells % width,
        2 * counts / (counts + 1),
        (len(texts), len(vocabulary)),
    )


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                _build_feature_matrix(texts, self.vocabulary).times(self.weights)
                + self.bias
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``score`` column with values from 0 to 1, computed from ``text`` alone.

        Null or empty text gets the same score as text with no known features.
        """
        return docs.withColumn(
            "score", map_texts(self.probabilities, "double", text_as_utf8())
        )

    def remove_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.filter(
            map_texts(self.probabilities, "double", text_as_utf8()) < threshold
        )


@dataclass(frozen=True)
class IdentityTermAugmenter:
    """Generates ``copies`` counterfactuals for each sentence that contains one of the lowercase ``terms``."""

    terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    copies: int = 3

    def counterfactuals(self, texts: Sequence[str]) -> Iterator[tuple[str, str]]:
        """Pair each sentence containing an identity term with copies that swap in terms from the same category."""
        alternatives = {
            term: [other for other in group if other != term]
            for group in self.terms
            for term in group
        }
        term_pattern = re.compile(
            rf"\b({'|'.join(map(re.escape, sorted(alternatives, key=len, reverse=True)))})\b"
        )
        for text in texts:
            for sentence in _SENTENCE_PATTERN.findall(text.lower()):
                parts = term_pattern.split(sentence)
                if len(parts) == 1:
                    continue
                terms, seed = parts[1::2], zlib.crc32(sentence.encode())
                for choice in range(seed, seed + self.copies):
                    parts[1::2] = [
                        alternatives[term][choice % len(alternatives[term])]
                        for term in terms
                    ]
                    yield sentence, "".join(parts)

    def differences(self, vocabulary: np.ndarray, batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                if pairs := list(
                    self.counterfactuals(batch["text"][chunk].to_pylist())
                ):
                    original, swapped = (
                        _build_feature_matrix(pa.array(texts), vocabulary)
                        for texts in zip(*pairs, strict=True)
                    )
                    yield pa.record_batch(_sparse_to_arrow(original.minus(swapped)))


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a :class:`ToxicityModel` on at most ``max_examples`` labelled documents and ``max_features`` features.

    Feature counting and selection run on the cluster. The driver collects only the examples' feature vectors and up to
    ``max_examples`` of the most frequent differences between a sentence and a counterfactual. ``fairness`` weights the
    logit pairing penalty relative to the loss; 0 disables it.
    """

    max_examples: int = 20_000
    max_features: int = 4096
    fairness: float = 1.0
    swaps: IdentityTermAugmenter = IdentityTermAugmenter()

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model to ``labels`` (``doc_id, label``). If either class is missing, all texts get the same score."""
        sample = sample_labelled_rows(docs, "text", labels, self.max_examples)
        with store(
            sample.select("doc_id", "label", text_as_utf8().alias("text"))
        ) as examples:
            vocabulary = self._vocabulary(examples)
            vectors = examples.mapInArrow(
                partial(_vectorize_examples, vocabulary),
                f"doc_id bigint, label int, {_SPARSE_ROW_SCHEMA}",
            )
            rows = vectors.toArrow().sort_by("doc_id")
            diffs = examples.mapInArrow(
                partial(self.swaps.differences, vocabulary), _SPARSE_ROW_SCHEMA
            )
            diff_counts = (
                diffs.filter("size(columns) > 0").groupBy("columns", "values").count()
            )
            top_diffs = (
                diff_counts.orderBy(F.desc("count"), "columns", "values")
                .limit(self.max_examples)
                .toArrow()
            )
        weights, bias = fit_with_logit_pairing(
            _sparse_from_arrow(rows, len(vocabulary)),
            rows["label"].to_numpy(),
            _sparse_from_arrow(top_diffs, len(vocabulary)),
            self.fairness / self.swaps.copies * top_diffs["count"].to_numpy(),
        )
        return ToxicityModel(vocabulary[weights != 0], weights[weights != 0], bias)

    def _vocabulary(self, examples: DataFrame) -> np.ndarray:
        """Select the features most strongly associated with toxicity, using a likelihood-ratio test (G-test)."""
        base_rate = examples.agg(F.avg("label")).first()[0]
        if base_rate in (None, 0, 1):
            return np.zeros(0, dtype=np.uint64)
        grouped = examples.mapInArrow(
            _count_features, "feature bigint, seen bigint, toxic bigint"
        ).groupBy("feature")
        totals = grouped.agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
        candidates = totals.filter(F.col("toxic") > base_rate * F.col("seen"))
        g_stat = sum(
            F.when(
                count > 0, 2 * count * F.log(count / (F.col("seen") * prior))
            ).otherwise(0)
            for count, prior in (
                (F.col("toxic"), base_rate),
                (F.col("seen") - F.col("toxic"), 1 - base_rate),
            )
        )
        significant = candidates.select("feature", g_stat.alias("evidence")).filter(
            F.col("evidence") >= MIN_EVIDENCE
        )
        top_features = (
            significant.orderBy(F.desc("evidence"), "feature")
            .limit(self.max_features)
            .toArrow()
        )
        return np.sort(top_features["feature"].to_numpy().view(np.uint64))


def _count_features(batches: Batches) -> Batches:
    """Count each feature's document frequency, overall and among toxic examples."""
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            labels = batch["label"][chunk].to_numpy()
            for row_idx, hashes in _extract_features(batch["text"][chunk]):
                feature_sets = RaggedArray(
                    hashes,
                    lengths_to_offsets(np.bincount(row_idx, minlength=len(labels))),
                ).sorted_sets()
                features, inverse, doc_counts = np.unique(
                    feature_sets.values, return_inverse=True, return_counts=True
                )
                toxic_counts = np.bincount(inverse, labels[feature_sets.owners]).astype(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "feature": features.view(np.int64),
                        "seen": doc_counts,
                        "toxic": toxic_counts,
                    }
                )


def _vectorize_examples(vocabulary: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            rows = batch[chunk]
            vectors = _sparse_to_arrow(_build_feature_matrix(rows["text"], vocabulary))
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].cast("int64"),
                    "label": rows["label"],
                    **vectors,
                }
            )


def _sparse_to_arrow(matrix: SparseMatrix) -> dict[str, pa.Array]:
    offsets = lengths_to_offsets(np.bincount(matrix.rows, minlength=matrix.shape[0]))
    return {
        "columns": RaggedArray(matrix.columns.astype(np.int32), offsets).to_arrow(),
        "values": RaggedArray(matrix.values.astype(np.float32), offsets).to_arrow(),
    }


def _sparse_from_arrow(table: pa.Table, num_features: int) -> SparseMatrix:
    columns, values = (
        RaggedArray.from_arrow(table[name].combine_chunks())
        for name in ("columns", "values")
    )
    return SparseMatrix(
        columns.owners, columns.values, values.values, (table.num_rows, num_features)
    )
