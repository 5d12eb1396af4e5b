"""Executor-side logic for the Jaccard join: shingling, prefix filtering, and comparing the sets within a tile."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.arrays import (
    RaggedArray,
    splitmix64_mix,
    iter_text_slices,
    rebatch_by_group,
)
from starloom.llm.words import tokenize_on_whitespace

Batches = Iterator[pa.RecordBatch]

TILE_KEY = ("block", "low", "high")
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching sets of ``shingle_words``-word shingles at a Jaccard threshold of ``percent`` / 100.

    ``orders`` is the number of additional random token orderings; a candidate pair must share a prefix token in each.
    """

    shingle_words: int = 5
    percent: int = 80
    orders: int = 2

    def __post_init__(self):
        if self.shingle_words < 1 or self.orders < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "shingle_words and orders must be positive, and percent between 1 and 100."
            )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum overlap with any matching set, which is also the matching set's minimum size."""
        return -(-sizes * self.percent // 100)

    def lead(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of each set's extended prefix, and its minimum overlap with that of any matching set.

        The extended prefix (``lead``) is the standard prefix plus a margin. The j-th common token of two matching sets
        follows at most ``size - least_overlap`` unshared tokens in either, so their extended prefixes overlap by at
        least the smaller margin.
        """
        min_overlap = self.least_overlap(sizes)
        return np.minimum(sizes, sizes - min_overlap + _margin(sizes)), np.minimum(
            min_overlap, _margin(min_overlap)
        )

    def _sets(self, batches: Batches) -> Iterator[tuple[pa.Array, RaggedArray]]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                shingles = tokenize_on_whitespace(batch["text"][row_slice]).shingles(
                    self.shingle_words
                )
                yield batch["id"][row_slice], RaggedArray(
                    shingles.values.view(np.int64), shingles.offsets
                ).sorted_sets()

    def leads(self, batches: Batches) -> Batches:
        """Yield batches of ``id, size, spare, lead``, where ``lead`` is the set's extended prefix.

        A set cannot have a match if more than ``spare`` of those tokens appear in no other extended prefix.
        """
        for ids, sets in self._sets(batches):
            length, min_overlap = self.lead(sets.lengths)
            yield pa.record_batch(
                {
                    "id": ids,
                    "size": sets.lengths,
                    "spare": length - min_overlap,
                    "lead": sets.leading(length).to_arrow(),
                }
            )

    def whole_sets(self, batches: Batches) -> Batches:
        """Yield ``id, size, digest, lead_length, lead_shared, tokens, prefixes``, with one prefix per extra ordering."""
        for ids, sets in self._sets(batches):
            length, min_overlap = self.lead(sets.lengths)
            digests = [
                hashlib.sha256(sets.row(index)).digest() for index in range(len(ids))
            ]
            yield pa.record_batch(
                {
                    "id": ids,
                    "size": sets.lengths,
                    "digest": pa.array(digests, pa.binary()),
                    "lead_length": length,
                    "lead_shared": min_overlap,
                    "tokens": sets.to_arrow(),
                    "prefixes": self._prefixes(sets),
                }
            )

    def _prefixes(self, sets: RaggedArray) -> pa.ListArray:
        lengths = np.minimum(
            sets.lengths, sets.lengths - self.least_overlap(sets.lengths) + 1
        )
        prefixes_by_order = []
        for order in range(1, self.orders + 1):
            ranks = RaggedArray(
                splitmix64_mix(sets.values.view(np.uint64) + np.uint64(order)),
                sets.offsets,
            )
            prefix = ranks.sorted_sets().leading(lengths)
            # 32 bits of the hash are enough for filtering: a collision only sends an extra pair to verification.
            prefixes_by_order.append(
                RaggedArray(prefix.values.astype(np.int32), prefix.offsets).to_arrow()
            )
        indices_by_set = (
            np.arange(self.orders * len(lengths)).reshape(self.orders, -1).T.ravel()
        )
        offsets = np.arange(len(lengths) + 1, dtype=np.int32) * self.orders
        return pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(prefixes_by_order).take(indices_by_set)
        )

    def _candidates(self, left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the pairs that pass the size filter and every prefix filter, and share no earlier block."""
        left_sizes = left["size"].to_numpy()[:, None]
        right_sizes = right["size"].to_numpy()
        is_candidate = 100 * np.minimum(
            left_sizes, right_sizes
        ) >= self.percent * np.maximum(left_sizes, right_sizes)
        if left is right:
            is_candidate &= left["id"].to_numpy()[:, None] < right["id"].to_numpy()
        for order in range(self.orders):
            if is_candidate.any():
                is_candidate &= (
                    _intersection_sizes(
                        *(
                            pc.list_element(side["prefixes"], order)
                            for side in (left, right)
                        )
                    )
                    > 0
                )
        if is_candidate.any():
            is_candidate &= _intersection_sizes(left["earlier"], right["earlier"]) == 0
        return is_candidate

    def candidate_members(self, batches: Batches) -> Batches:
        """Yield the rows of each tile that appear in at least one candidate pair."""
        for batch, bounds in rebatch_by_group(batches, *TILE_KEY):
            row_mask = np.zeros(batch.num_rows, dtype=bool)
            for start, end in pairwise(bounds):
                is_candidate = self._candidates(*_split_tile(batch[start:end]))
                row_mask[start : start + is_candidate.shape[0]] |= is_candidate.any(
                    axis=1
                )
                row_mask[end - is_candidate.shape[1] : end] |= is_candidate.any(axis=0)
            yield batch.filter(row_mask)

    def verified_links(self, batches: Batches, spanning: bool) -> Batches:
        """Yield ``source, target`` edges for the candidate pairs that meet the similarity threshold.

        With ``spanning``, dense tiles are reduced to fewer edges with the same connected components.
        """
        for batch, bounds in rebatch_by_group(batches, *TILE_KEY):
            edges_by_tile = []
            for start, end in pairwise(bounds):
                left, right = _split_tile(batch[start:end])
                rows, columns = np.nonzero(self._candidates(left, right))
                intersection = _intersection_sizes(left["tokens"], right["tokens"])[
                    rows, columns
                ]
                union = (
                    left["size"].to_numpy()[rows]
                    + right["size"].to_numpy()[columns]
                    - intersection
                )
                pairs = np.stack(
                    [left["id"].to_numpy()[rows], right["id"].to_numpy()[columns]]
                )
                pairs = pairs[:, 100 * intersection >= self.percent * union]
                edges_by_tile.append(
                    _build_star_edges(pairs)
                    if spanning and pairs.shape[1] > end - start
                    else pairs
                )
            pairs = np.concatenate(edges_by_tile, axis=1)
            yield pa.record_batch(
                {"source": pairs.min(axis=0), "target": pairs.max(axis=0)}
            )


def _margin(sizes: np.ndarray) -> np.ndarray:
    return 32 + sizes // 10


def _split_tile(tile: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a tile, sorted by chunk, into its two chunks. A diagonal tile is returned as both sides."""
    low = tile["low"][0].as_py()
    if low == tile["high"][0].as_py():
        return tile, tile
    split_index = np.count_nonzero(tile["chunk"].to_numpy() == low)
    return tile[:split_index], tile[split_index:]


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Count the distinct values shared by each pair of left and right lists by multiplying incidence matrices."""
    sides = RaggedArray.from_arrow(left), RaggedArray.from_arrow(right)
    counts = np.zeros((len(left), len(right)), dtype=np.int64)
    if not (len(sides[0].values) and len(sides[1].values)):
        return counts
    values, columns = np.unique(
        np.concatenate([side.values for side in sides]), return_inverse=True
    )
    rows = np.concatenate([sides[0].owners, len(left) + sides[1].owners])
    width = min(len(values), max(_MATRIX_CELLS // (len(left) + len(right)), 1))
    for start in range(0, len(values), width):
        in_range = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(left) + len(right), width), dtype=np.float32)
        incidence[rows[in_range], columns[in_range] - start] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return counts


def _build_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Return an edge from each node to the smallest node in its connected component, omitting self-loops."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
