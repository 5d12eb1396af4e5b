"""NumPy and Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**19


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers that looks random: the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of every ``range(start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Marks the first of every run of equal values."""
    marks = np.ones(len(values), dtype=bool)
    marks[1:] = values[1:] != values[:-1]
    return marks


class RaggedArray(NamedTuple):
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> RaggedArray:
        offsets = lists.offsets.to_numpy()
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def leading(self, counts: np.ndarray) -> RaggedArray:
        return RaggedArray(
            self.values[concat_ranges(self.offsets[:-1], counts)],
            lengths_to_offsets(counts),
        )

    def sorted_sets(self) -> RaggedArray:
        """Each row's distinct values in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        first = changes(values)
        first[self.offsets[:-1][self.lengths > 0]] = True
        return RaggedArray(values[first], lengths_to_offsets(first)[self.offsets])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Cuts a batch into runs of whole texts of about ``SLICE_BYTES``, which keeps work arrays small."""
    begins = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    cuts = np.flatnonzero(changes(begins // SLICE_BYTES)).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(texts)]))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recuts batches, sorted by numeric keys, so that none splits a group. Yields each with its groups' bounds."""
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = np.flatnonzero(
            np.any([changes(rows[key].to_numpy()) for key in keys], axis=0)
        )
        if len(bounds) > 1:
            yield rows.slice(0, bounds[-1]), bounds
        pending = rows.slice(bounds[-1])
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])
