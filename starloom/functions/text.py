"""Column expressions for string defaults, row hashing and JSON serialization."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's defaults would drop null fields and truncate timestamps to milliseconds.
_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or empty strings with ``default``. Whitespace-only strings are left unchanged."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def change_hash(columns: Iterable[str]) -> Column:
    """Return the MD5 of the pipe-delimited values, treating nulls as empty strings.

    The hash is persisted, so its definition must not change.
    """
    return F.md5(
        F.concat_ws(
            "|",
            *[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns],
        )
    )


def shard_id(columns: Iterable[str], num_shards: int) -> Column:
    """Hash the columns to a deterministic shard id from 0 to ``num_shards - 1``."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_shards)).cast("int")


def row_json(columns: Iterable[str]) -> Column:
    """Serialize the columns as a JSON object, preserving null fields and microsecond precision."""
    return F.to_json(
        F.expr(f"struct({', '.join(f'`{name}`' for name in columns)})"), _LOSSLESS_JSON
    )


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse the fields in ``schema``, returning null unless the text is exactly one complete JSON object.

    ``from_json`` alone returns partial results for a truncated object and ignores trailing content. To reject both,
    the text is wrapped in an array with a sentinel element: only a single complete value gives an array of length 2.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.when(
        is_single_value, F.from_json(text, schema, {"allowSingleQuotes": "false"})
    )
