"""Compact binary encoding of ids to reduce shuffle size, since shuffle compression does not shrink hex strings.

A canonical UUID is encoded as its 16 bytes. Any other id is stored as its raw bytes, prefixed with a zero byte if it
is 16 bytes or longer. The encoding is lossless and preserves equality, but not sort order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.tables import UUID_FIELDS

_CANONICAL_UUID_PATTERN = (
    r"\\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\\z"
)
_UUID_BYTE_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))


def id_columns(df: DataFrame) -> list[str]:
    return [
        name for name, dtype in df.dtypes if name in UUID_FIELDS and dtype == "string"
    ]


def pack_ids(df: DataFrame) -> DataFrame:
    """Encode the DataFrame's :func:`id_columns` as binary."""

    def pack(name: str) -> Column:
        return F.expr(
            f"""CASE WHEN {name} RLIKE '{_CANONICAL_UUID_PATTERN}' THEN unhex(replace({name}, '-'))
                     WHEN octet_length({name}) < 16 THEN binary({name})
                     ELSE concat(X'00', binary({name})) END"""
        )

    return df.withColumns({name: pack(name) for name in id_columns(df)})


def unpack_ids(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Decode the given columns back to strings, reversing :func:`pack_ids`."""

    def unpack(name: str) -> Column:
        groups = ", ".join(
            f"hex(substring({name}, {start}, {length}))"
            for start, length in _UUID_BYTE_GROUPS
        )
        return F.expr(
            f"""CASE WHEN length({name}) = 16 THEN lower(concat_ws('-', {groups}))
                     WHEN length({name}) < 16 THEN string({name})
                     ELSE string(substring({name}, 2)) END"""
        )

    return df.withColumns({name: unpack(name) for name in columns})
