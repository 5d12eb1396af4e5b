"""Executor-side substring deduplication: sampling suffixes, resolving ties between them, and removing spans.

A *window* is a substring of ``length`` bytes. Each window selects one suffix that starts inside it (its *minimizer*)
based only on its own content, so equal windows select suffixes at equal offsets. The *head* of a suffix is its first
``depth`` bytes, which lie inside every window that selects it. Its *segment* (the ``stretch`` column) is the text that
those windows cover, and its *lead* is its offset within the segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.arrays import (
    RaggedArray,
    changes,
    concat_ranges,
    iter_text_slices,
    rebatch_by_group,
)
from starloom.llm.words import text_bytes

Batches = Iterator[pa.RecordBatch]

_WINDOW_BATCH_SIZE = 2**18
_SEGMENT_BATCH_SIZE = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**24 - 1)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


@dataclass(frozen=True)
class SuffixSampler:
    length: int
    depth: int

    def __post_init__(self):
        if not 8 <= self.depth <= self.length <= 2**20:
            raise ValueError("Expected 8 <= depth <= length <= 2**20.")

    @property
    def choices(self) -> int:
        """The number of candidate suffixes per window."""
        return self.length - self.depth + 1

    def suffixes(self, batches: Batches) -> Batches:
        """Yield ``head, id, start, lead, size, periodic`` for the suffixes sampled from ``id, text`` rows.

        ``start`` and ``size`` locate the segment. The first ``periodic`` bytes from ``start`` are known to repeat.
        """
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                texts = text_bytes(batch["text"][chunk])
                samples = [
                    self._elect(
                        texts.values[
                            offset : min(
                                end, offset + _WINDOW_BATCH_SIZE + self.length - 1
                            )
                        ],
                        offset,
                    )
                    for begin, end in pairwise(texts.offsets.tolist())
                    for offset in range(
                        begin, end - self.length + 1, _WINDOW_BATCH_SIZE
                    )
                ]
                if not samples:
                    continue
                start, lead, size, periodic = np.concatenate(samples, axis=1)
                row_idx = np.searchsorted(texts.offsets, start, "right") - 1
                heads = pa.py_buffer(
                    sliding_window_view(texts.values, self.depth)[
                        start + lead
                    ].tobytes()
                )
                yield pa.record_batch(
                    {
                        "head": pa.Array.from_buffers(
                            pa.binary(self.depth), len(start), [None, heads]
                        ).cast("binary"),
                        "id": batch["id"][chunk].take(row_idx),
                        "start": start - texts.offsets[row_idx],
                        "lead": lead.astype(np.int32),
                        "size": size.astype(np.int32),
                        "periodic": periodic,
                    }
                )

    def _elect(self, text: np.ndarray, base_offset: int) -> np.ndarray:
        """Select each window's minimizer: the leftmost suffix whose first eight bytes have the smallest hash."""
        count = len(text) - self.depth + 1
        scores = np.ndarray(count, "<u8", text, strides=(1,)) * _HASH_MULTIPLIER
        scores &= ~_POSITION_MASK
        scores |= np.arange(count, dtype=np.uint64)
        minimizers = _sliding_minimum(scores, self.choices)
        start = np.flatnonzero(changes(minimizers))
        lead = (minimizers[start] & _POSITION_MASK).astype(np.int64) - start
        window_counts = np.append(start[1:], len(minimizers)) - start
        segments = np.stack(
            [
                start + base_offset,
                lead,
                window_counts + self.length - 1,
                np.zeros_like(start),
            ]
        )

        # Periodic text yields a minimizer in every period. Collapse each run of identical segments into the first one.
        is_run_start = changes(minimizers[start] & ~_POSITION_MASK) | changes(
            window_counts
        )
        if is_run_start.all():
            return segments
        keep_mask = np.ones(len(start), dtype=bool)
        bounds = np.append(np.flatnonzero(is_run_start), len(start))
        for run in np.flatnonzero(np.diff(bounds) > 1):
            first, last = bounds[run], bounds[run + 1] - 1
            period = window_counts[first]
            size = segments[2, first]
            run_bytes = text[start[first] : start[last] + size]
            match_length = np.append(
                run_bytes[period:] != run_bytes[:-period], True
            ).argmax()
            if match_length >= size:
                copies = (match_length - size) // period + 1
                segments[3, first] = size + copies * period
                keep_mask[first + 1 : first + 1 + copies] = False
        return segments[:, keep_mask]

    def repeated_parts(self, batches: Batches) -> Batches:
        """Yield the byte ranges ``digest, first, last`` that repeated windows cover in each distinct segment.

        Input rows ``tie, digest, lead, stretch, copies`` must be sorted by ``tie``, the key that equal windows share.
        """
        for batch, bounds in rebatch_by_group(batches, "tie"):
            split_points = bounds[:-1][changes(bounds[:-1] // _SEGMENT_BATCH_SIZE)]
            for begin, end in pairwise([*split_points, batch.num_rows]):
                rows = batch[begin:end]
                segments = text_bytes(rows["stretch"])
                window_counts = segments.lengths - self.length + 1
                row_idx = np.repeat(np.arange(len(rows)), window_counts)
                offset = concat_ranges(0, window_counts)
                repeated = self._repeated_windows(
                    segments, rows["lead"].to_numpy(), row_idx, offset
                )
                repeated |= rows["copies"].to_numpy()[row_idx] > 1
                runs = np.append(
                    np.flatnonzero(changes(repeated) | (offset == 0)), len(offset)
                )
                first = runs[:-1][repeated[runs[:-1]]]
                last = runs[1:][repeated[runs[:-1]]] - 1
                digests = rows["digest"].take(row_idx[first])
                yield pa.record_batch(
                    {
                        "digest": digests,
                        "first": offset[first],
                        "last": offset[last] + self.length,
                    }
                )

    def _repeated_windows(
        self,
        segments: RaggedArray,
        lead: np.ndarray,
        row_idx: np.ndarray,
        offset: np.ndarray,
    ) -> np.ndarray:
        """Flag duplicate windows by comparing their bytes forward and backward from the start of the sampled suffix."""
        count, anchor = len(lead), self.choices - 1
        aligned = np.zeros((count, anchor + self.length), dtype=np.uint8)
        starts = np.arange(count) * aligned.shape[1] + anchor - lead
        aligned.ravel()[concat_ranges(starts, segments.lengths)] = segments.values
        bytes_before = lead[row_idx] - offset
        forward = _prefix_classes(
            aligned[:, anchor:], row_idx, self.length - bytes_before
        )
        backward = _prefix_classes(aligned[:, anchor::-1], row_idx, bytes_before + 1)
        _, inverse, frequency = np.unique(
            (bytes_before * count + forward) * count + backward,
            return_inverse=True,
            return_counts=True,
        )
        return frequency[inverse] > 1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every ``width`` consecutive values, using per-block running minima (van Herk, 1992)."""
    blocks = np.concatenate(
        [values, np.zeros(-len(values) % width, values.dtype)]
    ).reshape(-1, width)
    prefix_min = np.minimum.accumulate(blocks, axis=1).ravel()
    suffix_min = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(
        suffix_min[: len(values) - width + 1], prefix_min[width - 1 : len(values)]
    )


def _prefix_classes(
    strings: np.ndarray, row_idx: np.ndarray, prefix_lengths: np.ndarray
) -> np.ndarray:
    """Return a class id for each row and prefix length. At a given length, ids match exactly when the prefixes do.

    Equal prefixes are adjacent in sorted order, so a new class starts wherever the longest common prefix is too short.
    """
    count, width = strings.shape
    order = np.ascontiguousarray(strings).view(f"S{width}").ravel().argsort()
    sorted_strings = strings[order]
    mismatches = np.ones((count, width + 1), dtype=bool)
    mismatches[0, :width] = False
    mismatches[1:, :width] = sorted_strings[1:] != sorted_strings[:-1]
    classes = np.cumsum(
        mismatches.argmax(axis=1) < np.arange(width + 1)[:, None],
        axis=1,
        dtype=np.int32,
    )
    return classes[prefix_lengths, order.argsort()[row_idx]]


def cut_spans(batches: Batches) -> Batches:
    """Remove spans, which may overlap, from ``id, text, starts, ends`` rows; yield ``doc_id, n_bytes, removed, kept``."""
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            rows = batch[chunk]
            starts = RaggedArray.from_arrow(rows["starts"])
            ends = RaggedArray.from_arrow(rows["ends"])
            texts = rows["text"].to_pylist()
            sizes = [len(text) for text in texts]
            removed = [[] for _ in texts]
            for row_idx in np.flatnonzero(starts.lengths):
                begin = np.sort(starts.row(row_idx))
                end = np.sort(ends.row(row_idx))
                has_gap = begin[1:] > end[:-1]
                begin = begin[np.append(True, has_gap)].tolist()
                end = end[np.append(has_gap, True)].tolist()
                removed[row_idx] = list(zip(begin, end, strict=True))
                retained_spans = zip([0, *end], [*begin, sizes[row_idx]], strict=True)
                texts[row_idx] = b"".join(
                    [texts[row_idx][low:high] for low, high in retained_spans]
                )
            yield pa.record_batch(
                {
                    "doc_id": rows["id"],
                    "n_bytes": pa.array(sizes, pa.int64()),
                    "removed": pa.array(removed, pa.list_(_SPAN_TYPE)),
                    "kept": pa.array(texts, pa.binary()),
                }
            )
