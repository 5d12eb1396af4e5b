"""Sliding-window SimHash fingerprints (Charikar, 2002) and Hamming distance search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from starloom.llm.arrays import lengths_to_offsets, concat_ranges

MAX_WEIGHT = 7
MAX_WINDOW = 1024
BLOCKS, BLOCK_BITS = 4, 16

# Small enough that cumulative bit votes fit in 16 bits even if every word has the maximum weight.
_WORD_BATCH_SIZE = 4096
_PROBE_BATCH_SIZE = 2**15


def window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, window_sizes: Sequence[int]
) -> list[np.ndarray]:
    """Compute the 64-bit SimHash of every sliding window of weighted words, for each window size.

    Prefix sums of the per-bit votes are computed once, so a window of any size takes a single comparison.
    """
    results = [
        np.empty(max(len(hashes) - size + 1, 0), dtype=np.uint64)
        for size in window_sizes
    ]
    stride = _WORD_BATCH_SIZE - max(window_sizes, default=1) + 1
    for start in range(0, len(hashes), stride):
        chunk = slice(start, start + _WORD_BATCH_SIZE)
        bits = np.unpackbits(hashes[chunk].view(np.uint8)).reshape(-1, 64)
        chunk_weights = weights[chunk].astype(np.uint16)
        votes = np.zeros((len(bits) + 1, 64), dtype=np.uint16)
        np.multiply(bits, 2 * chunk_weights[:, None], out=votes[1:])
        packed_votes = votes.view(np.uint64)  # Sum four 16-bit counters per addition.
        np.cumsum(packed_votes, axis=0, out=packed_votes)
        votes[1:] -= np.cumsum(chunk_weights, dtype=np.uint16)[:, None]
        net_votes = votes.view(np.int16)
        for size, fingerprints in zip(window_sizes, results, strict=True):
            count = min(stride, len(fingerprints) - start)
            if count > 0:
                signs = net_votes[size : size + count] > net_votes[:count]
                fingerprints[start : start + count] = np.packbits(signs.ravel()).view(
                    np.uint64
                )
    return results


class HammingIndex:
    """Finds every fingerprint within ``radius`` bits of a probe, using multi-index hashing (Norouzi et al., 2012).

    A match differs by at most ``radius // 4`` bits in at least one of its four blocks. Each block has a table that
    indexes a fingerprint under every value within that distance, so a probe takes four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(2**BLOCK_BITS, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=len(values))
            entries = (keys.argsort(kind="stable") // len(flip_masks)).astype(np.int32)
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), entries)
            )

    def search(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of matching probes and fingerprints. A pair appears once for each block that finds it."""
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            batch = probes[start : start + _PROBE_BATCH_SIZE]
            for block, (occupied, offsets, entries) in zip(
                _split_into_blocks(batch), self._tables, strict=True
            ):
                hits = np.flatnonzero(occupied.take(block))
                keys = block[hits].astype(np.intp)
                counts = offsets[keys + 1] - offsets[keys]
                probe_idx = np.repeat(hits, counts)
                entry_idx = entries[concat_ranges(offsets[keys], counts)]
                matches = np.flatnonzero(
                    np.bitwise_count(batch[probe_idx] ^ self._fingerprints[entry_idx])
                    <= self._radius
                )
                if len(matches):
                    yield start + probe_idx[matches], entry_idx[matches]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
