"""Bloom filter pruning that drops unneeded wide rows before a shuffle, using only built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import unique_column_name

MAX_PAGES = 2**15  # Pages are 4 KiB each, which caps the filter at 128 MiB.
_PAGE_BITS = 2**15  # The size of Spark's bitmaps.
_BITS_PER_KEY = 32


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` may be in ``keys_df``, without a shuffle. An exact join must drop false positives."""
    return split_by_key_filter(df, keys_df, key)[0]


def split_by_key_filter(
    df: DataFrame, keys_df: DataFrame, key: str | Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``keys_df`` and definite non-matches.

    The keys are hashed into a broadcast bitmap. The false positive rate is at most 1 in 32 until the bitmap reaches
    its maximum size. ``keys_df`` is scanned twice, and ``df`` once for each output that is used.
    The key must have the same type in both DataFrames.
    """
    num_pages = min(
        1 << (keys_df.count() * _BITS_PER_KEY // _PAGE_BITS).bit_length(), MAX_PAGES
    )
    page = F.shiftright(F.xxhash64(key), 32).bitwiseAND(num_pages - 1)
    bit = F.xxhash64(key).bitwiseAND(_PAGE_BITS - 1)
    page_col = unique_column_name(df, "page")
    bitmap_col = unique_column_name(df, "bitmap")
    filter_df = keys_df.groupBy(page.alias(page_col)).agg(
        F.bitmap_construct_agg(bit).alias(bitmap_col)
    )
    byte = F.conv(
        F.hex(F.substring(bitmap_col, F.shiftright(bit, 3).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    is_set = F.getbit(byte, bit.bitwiseAND(7).cast("int")) == 1
    hit = (page == F.col(page_col)) & is_set
    return df.join(F.broadcast(filter_df), hit, "left_semi"), df.join(
        F.broadcast(filter_df), hit, "left_anti"
    )
