"""Detect benchmark contamination in documents, tolerating changes to case, punctuation or a few words.

A passage is a sliding window with the same word count as the item, clipped at the text boundaries. It is scored by the
weighted Jaccard similarity between its shingles and the item's. Words are weighted by length so that stop words do not
make unrelated passages look similar.

The search has no false negatives. A passage that reaches the threshold must contain at least that fraction of the
item's shingle weight, so an inverted index prunes all other positions and the candidate windows are scored exactly.
Documents are never shuffled: the benchmark is sent to the executors in chunks of bounded size.

A benchmark has ``item_id`` and ``text`` columns. Items with no words never match, and duplicate items count once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import RaggedArray, changes, lengths_to_offsets, concat_ranges
from starloom.llm.corpus import map_texts, text_as_utf8
from starloom.llm.steps import apply_in_steps
from starloom.llm.words import hash_ngrams, tokenize_without_punctuation

_MAX_WORD_WEIGHT = 7
_HITS_AT_ONCE = 2**19


@dataclass(frozen=True)
class MatchConfig:
    """Settings for benchmark matching.

    A passage matches an item if the similarity of their ``shingle_words``-word shingles is at least ``threshold``.
    Each pass over the documents searches for about ``part_bytes`` of benchmark text, which bounds memory per task.
    """

    threshold: float = 0.6
    shingle_words: int = 3
    part_bytes: int = 8 * 2**20


def with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add or overwrite a ``matches`` column listing the benchmark items found in each row, based only on ``text``.

    Each matching item appears once, sorted by ``item_id``, with the zero-based ``first_word`` and the ``similarity``
    of its best passage. Ties go to the earliest passage. Null or empty text has no matches.
    """

    def append_matches(df: DataFrame, chunk: DataFrame) -> DataFrame:
        return df.withColumn(
            "matches",
            F.sort_array(F.concat("matches", _build_matches_column(chunk, config))),
        )

    initial_df = docs.withColumn("matches", F.array().cast(_matches_schema(benchmark)))
    return apply_in_steps(
        initial_df, append_matches, _parts(benchmark, config.part_bytes)
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that match any benchmark item, leaving the remaining rows unchanged."""

    def drop_matching_rows(df: DataFrame, chunk: DataFrame) -> DataFrame:
        return df.filter(F.size(_build_matches_column(chunk, config)) == 0)

    return apply_in_steps(
        docs, drop_matching_rows, _parts(benchmark, config.part_bytes)
    )


def _parts(benchmark: DataFrame, chunk_bytes: int) -> list[DataFrame]:
    items = (
        benchmark.select("item_id", text_as_utf8().alias("text"))
        .filter("text <> ''")
        .distinct()
    )
    num_chunks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / chunk_bytes
    )
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks)) == i)
        for i in range(num_chunks)
    ]


def _matches_schema(items: DataFrame) -> str:
    id_type = items.schema["item_id"].dataType.simpleString()
    return f"array<struct<item_id: {id_type}, first_word: bigint, similarity: double>>"


def _build_matches_column(items: DataFrame, config: MatchConfig) -> Column:
    return map_texts(
        ItemIndex(items.toArrow(), config).matches,
        _matches_schema(items),
        text_as_utf8(),
    )


class _WeightedWords:
    def __init__(self, texts: pa.Array):
        words = tokenize_without_punctuation(texts)
        self.hashes, self.offsets = words.hashes()
        self._weight_before = lengths_to_offsets(
            np.minimum(words.lengths, _MAX_WORD_WEIGHT)
        )

    def weights(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return the total weight of the ``size`` words beginning at each start position."""
        return self._weight_before[starts + size] - self._weight_before[starts]


class _ShingleIndex:
    """Inverted index from shingles to benchmark items, for the items compared using ``size``-word shingles."""

    def __init__(
        self,
        words: _WeightedWords,
        item_indices: np.ndarray,
        size: int,
        threshold: float,
    ):
        self._members = item_indices
        self._size = size
        self._threshold = threshold
        self._spans = np.diff(words.offsets)[item_indices] - size + 1
        positions = concat_ranges(words.offsets[item_indices], self._spans)
        hashes = hash_ngrams(words.hashes, size)[positions]
        self._known, first_indices, shingles = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        shingle_sets = RaggedArray(
            shingles, lengths_to_offsets(self._spans)
        ).sorted_sets()
        self._wanted = RaggedArray(
            self._known[shingle_sets.values], shingle_sets.offsets
        )

        # Shingles shared by many items would produce a hit for each of them. Prune each item's most frequent shingles
        # from the index, up to half the weight a match requires. The search assumes pruned shingles are always present.
        freqs = np.bincount(shingle_sets.values)
        items = shingle_sets.owners
        starts = shingle_sets.offsets[:-1]
        shingles = shingle_sets.values[np.lexsort((-freqs[shingle_sets.values], items))]
        weights = words.weights(positions[first_indices[shingles]], size)
        cumsum = lengths_to_offsets(weights)
        self._totals = np.diff(cumsum[shingle_sets.offsets])
        is_pruned = (freqs[shingles] > 1) & (
            cumsum[1:] - cumsum[starts[items]] <= threshold / 2 * self._totals[items]
        )
        self._unlisted_weights = np.add.reduceat(weights * is_pruned, starts)
        self._entries = np.sort((shingles * len(item_indices) + items)[~is_pruned])

        # Prefilter on the leading hash bits so that most document shingles skip the binary search.
        prefix_bits = max((4 * len(self._known)).bit_length(), 18)
        self._shift = 64 - prefix_bits
        self._filled = np.zeros(2**prefix_bits, dtype=bool)
        self._filled[self._known >> self._shift] = True

    def passages(self, words: _WeightedWords) -> Iterator[tuple[int, int, int, float]]:
        """Return (document index, item index, first word, similarity) for the best passage of each matching pair."""
        hashes = hash_ngrams(words.hashes, self._size)
        best_matches = {}
        for positions, items in self._hits(
            *self._known_shingles(hashes), 0, len(self._members)
        ):
            for doc, item, low, high in self._stretches(words, positions, items):
                _, best_similarity = best_matches.get((doc, item), (0, 0.0))
                if best_similarity < 1:
                    first_word, similarity = self._best_passage(
                        words, hashes, doc, item, low, high
                    )
                    if similarity > best_similarity and similarity >= self._threshold:
                        best_matches[doc, item] = first_word, similarity
        return (
            (doc, self._members[item], *passage)
            for (doc, item), passage in best_matches.items()
        )

    def _known_shingles(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and shingle ids of the hashes that occur in any benchmark item."""
        positions = np.flatnonzero(
            self._filled.take((hashes >> self._shift).view(np.int64))
        )
        shingles = np.searchsorted(self._known, hashes[positions])
        is_known = self._known.take(shingles, mode="clip") == hashes[positions]
        return positions[is_known], shingles[is_known]

    def _hits(
        self, positions: np.ndarray, shingles: np.ndarray, low: int, high: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (positions, items) index hits for items in ``range(low, high)``, never splitting an item."""
        starts, ends = (
            np.searchsorted(self._entries, shingles * len(self._members) + item)
            for item in (low, high)
        )
        counts = ends - starts
        if counts.sum() > _HITS_AT_ONCE and high - low > 1:
            mid, has_hits = (low + high) // 2, counts > 0
            yield from self._hits(positions[has_hits], shingles[has_hits], low, mid)
            yield from self._hits(positions[has_hits], shingles[has_hits], mid, high)
        else:
            yield np.repeat(positions, counts), self._entries[
                concat_ranges(starts, counts)
            ] % len(self._members)

    def _stretches(
        self, words: _WeightedWords, positions: np.ndarray, items: np.ndarray
    ) -> list[list[int]]:
        """Return [document, item, first start, last start] per run of candidate windows, in word order per item."""
        keys = np.sort(items * len(words.hashes) + positions)
        items, positions = np.divmod(keys, len(words.hashes))
        docs = np.searchsorted(words.offsets, positions, "right") - 1
        spans = np.minimum(
            self._spans[items], words.offsets[docs + 1] - self._size + 1 - positions
        )
        cumsum = lengths_to_offsets(words.weights(positions, self._size))
        # A window's overlap with the item is bounded above by that of the window starting at its first hit.
        max_overlap = (
            cumsum[np.searchsorted(keys, keys + spans)]
            - cumsum[:-1]
            + self._unlisted_weights[items]
        )
        is_candidate = (spans > 0) & (
            max_overlap / self._totals[items] >= self._threshold
        )
        docs = docs[is_candidate]
        items = items[is_candidate]
        highs = positions[is_candidate]
        lows = highs - self._spans[items] + 1
        is_start = changes(docs) | changes(items) | (lows > np.roll(highs, 1))
        return np.column_stack(
            [
                docs[is_start],
                items[is_start],
                lows[is_start],
                highs[np.roll(is_start, -1)],
            ]
        ).tolist()

    def _best_passage(
        self,
        words: _WeightedWords,
        hashes: np.ndarray,
        doc: int,
        item: int,
        low: int,
        high: int,
    ) -> tuple[int, float]:
        """Return the first word index and similarity of the best window starting in ``[low, high]``."""
        span = self._spans[item]
        doc_start = words.offsets[doc]
        doc_end = words.offsets[doc + 1] - self._size + 1
        positions = np.arange(max(low, doc_start), min(high + span, doc_end))
        positions = positions[hashes[positions].argsort(kind="stable")]
        # Count each shingle once per window: a position contributes only where it is the first occurrence.
        prev_positions = np.where(
            changes(hashes[positions]), low - 1, np.roll(positions, 1)
        )
        starts = np.maximum(prev_positions, positions - span) + 1 - low
        ends = positions + 1 - low

        def sum_by_window(weights: np.ndarray) -> np.ndarray:
            count = high - low + 1
            return np.cumsum(
                np.bincount(starts, weights, count)[:count]
                - np.bincount(ends, weights, count)[:count]
            )

        weights = words.weights(positions, self._size)
        overlap = sum_by_window(
            weights * np.isin(hashes[positions], self._wanted.row(item))
        )
        similarities = overlap / (self._totals[item] + sum_by_window(weights) - overlap)
        best_window = similarities.argmax()
        return int(max(low + best_window - doc_start, 0)), float(
            similarities[best_window]
        )


class ItemIndex:
    """Search index for one benchmark chunk, used inside tasks. An item shorter than a shingle is a single shingle."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self._ids = items["item_id"].combine_chunks()
        words = _WeightedWords(items["text"].combine_chunks())
        shingle_sizes = np.minimum(np.diff(words.offsets), config.shingle_words)
        self._indexes = [
            _ShingleIndex(
                words, np.flatnonzero(shingle_sizes == size), size, config.threshold
            )
            for size in np.unique(shingle_sizes[shingle_sizes > 0]).tolist()
        ]

    def matches(self, texts: pa.Array) -> pa.ListArray:
        words = _WeightedWords(texts)
        matches_by_doc = [[] for _ in range(len(texts))]
        for index in self._indexes:
            for doc, item, first_word, similarity in index.passages(words):
                matches_by_doc[doc].append(
                    (self._ids[item].as_py(), first_word, similarity)
                )
        fields = [
            ("item_id", self._ids.type),
            ("first_word", pa.int64()),
            ("similarity", pa.float64()),
        ]
        return pa.array(matches_by_doc, pa.list_(pa.struct(fields)))
