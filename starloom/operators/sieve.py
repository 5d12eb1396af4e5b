"""Bitmap prefilters that avoid shuffling rows whose keys cannot have a match.

Only key hashes are shuffled. A false positive just passes an extra row to the exact join or ranking, so hash
collisions never affect results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import is_estimated_small
from starloom.sources.scratch import materialize, temporarily_materialized

MAX_PAGES = 2**15  # Pages are 4 KiB each, so a filter never exceeds 128 MiB.
_PAGE_BITS = 2**15  # The size of Spark's bitmaps.
_BITS_PER_KEY = 16
# Duplicate keys are rare, so at the default filter size false positives would outnumber true duplicates.
_DUPLICATE_CAPACITY_FACTOR = 4


def _hash(keys: Sequence[str]) -> str:
    """Build a SQL expression that hashes the keys as strings, so that integer width does not affect the hash."""
    return f"xxhash64({', '.join(f'string(`{key}`)' for key in keys)})"


def key_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.selectExpr(f"{_hash(keys)} AS _hash")


def _page_and_bit(key_hash: str, num_pages: int, seed: int) -> tuple[str, str]:
    seeded_hash = f"xxhash64({key_hash}, {seed})"
    return (
        f"shiftrightunsigned({seeded_hash}, 32) % {num_pages}",
        f"int({seeded_hash} & {_PAGE_BITS - 1})",
    )


@dataclass(frozen=True)
class BitmapFilter:
    """A single-hash Bloom filter over keys.

    It has no false negatives. The false positive rate is about 1 in 16, or higher once it reaches its maximum size.
    """

    bitmap: DataFrame
    pages: int
    seed: int

    @classmethod
    def of(
        cls, hashes: DataFrame, capacity: int | None = None, seed: int = 0
    ) -> BitmapFilter:
        """Build a filter for about ``capacity`` :func:`key_hashes`. Different seeds give different false positives."""
        num_pages = min(
            (hashes.count() if capacity is None else capacity)
            * _BITS_PER_KEY
            // _PAGE_BITS
            + 1,
            MAX_PAGES,
        )
        page, bit = _page_and_bit("_hash", num_pages, seed)
        page_bitmaps = hashes.groupBy(F.expr(page).alias("_page")).agg(
            F.expr(f"bitmap_construct_agg(bigint({bit})) AS _bits")
        )
        # Store pages as arrays of 64-bit words: a probe reads one element in place instead of copying a binary page.
        word_expr = "bigint(conv(hex(substring(_bits, 8 * n + 1, 8)), 16, -10))"
        words_expr = f"transform(sequence(0, {_PAGE_BITS // 64 - 1}), n -> {word_expr}) AS _words"
        return cls(page_bitmaps.selectExpr("_page", words_expr), num_pages, seed)

    @contextmanager
    def stored(self) -> Iterator[BitmapFilter]:
        """Materialize the filter for reuse by all queries inside a ``with`` block."""
        with temporarily_materialized(self.bitmap) as bitmap:
            yield replace(self, bitmap=bitmap)

    def divide(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by key into possible matches and definite non-matches, without shuffling either."""
        page, bit = _page_and_bit(_hash(keys), self.pages, self.seed)
        # Words are big-endian, so XOR with 56 reverses the byte order of the bit index.
        might_contain = F.expr(
            f"{page} = _page AND getbit(_words[shiftright({bit}, 6)], ({bit} & 63) ^ 56) = 1"
        )
        bitmap = F.broadcast(self.bitmap)
        return rows.join(bitmap, might_contain, "left_semi"), rows.join(
            bitmap, might_contain, "left_anti"
        )


def _find_duplicate_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        key_hashes(rows, keys)
        .groupBy("_hash")
        .count()
        .filter("count > 1")
        .select("_hash")
    )


def _build_duplicate_filter(duplicate_hashes: DataFrame) -> BitmapFilter:
    return BitmapFilter.of(
        duplicate_hashes, _DUPLICATE_CAPACITY_FACTOR * duplicate_hashes.count()
    )


def find_candidate_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a superset of the rows with duplicate keys. Large inputs require one extra scan."""
    if is_estimated_small(rows):
        return rows
    return _build_duplicate_filter(
        materialize(_find_duplicate_hashes(rows, keys))
    ).divide(rows, keys)[0]


@contextmanager
def divided_by_copies(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the candidate duplicates and the remaining rows, whose keys are known to be unique.

    Both are valid only inside the ``with`` block. See :func:`find_candidate_duplicates`.
    """
    if is_estimated_small(rows):
        yield rows, rows.limit(0)
        return
    with temporarily_materialized(
        _find_duplicate_hashes(rows, keys)
    ) as duplicate_hashes:
        with _build_duplicate_filter(duplicate_hashes).stored() as duplicate_filter:
            yield duplicate_filter.divide(rows, keys)
