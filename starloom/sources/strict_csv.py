"""Strict CSV parsing, modeled on a database bulk loader.

The header is skipped without validation, and fields are mapped by position. Records end in LF or CRLF. Quoted fields
may contain commas, line breaks and doubled quotes. An unquoted empty field is null and ``""`` is an empty string.

Spark's CSV source drops blank lines, accepts unclosed quotes and cannot number records, so it can neither
reject a malformed file nor locate the error. This module parses CSV with built-in expressions instead.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.parsing import unreadable

# Maps each field name, in file order, to its strict parser, or to None for plain strings.
CsvLayout = Mapping[str, Callable[[Column], Column] | None]

# Longer records are treated as malformed, presumably due to unbalanced quotes, and are never loaded into memory.
MAX_RECORD_BYTES = 128 * 2**20

_RECORD_PATTERN = r'(?!\z)((?:[^"\r\n]++|"[^"]*+(?:"|\z)|\r(?!\n))*+)(?:\r?\n|\z)'
_FIELD_PATTERN = r'\G((?:[^,"]++|"[^"]*+")*+),'


def _count_occurrences(text_sql: str, substring: str) -> str:
    return f"IF(contains({text_sql}, '{substring}'), octet_length({text_sql}) - octet_length(replace({text_sql}, '{substring}')), 0)"


def _has_unclosed_quote(text_sql: str) -> str:
    return _count_occurrences(text_sql, '"') + " % 2 = 1"


def count_physical_lines(text_sql: str) -> Column:
    """Count lines in a SQL string expression. Lines end at LF, CR or CRLF (even inside quotes) or at end of input."""
    newline_chars = " + ".join(
        _count_occurrences(text_sql, char) for char in (r"\n", r"\r")
    )
    crlf_pairs = _count_occurrences(text_sql, r"\r\n") + " div 2"
    is_unterminated = rf"octet_length({text_sql}) > 0 AND NOT endswith({text_sql}, '\n') AND NOT endswith({text_sql}, '\r')"
    return F.expr(f"{newline_chars} - {crlf_pairs} + int({is_unterminated})")


def _is_corrupt_record(record_sql: str) -> str:
    return f"(octet_length({record_sql}) > {MAX_RECORD_BYTES} OR {_has_unclosed_quote(record_sql)})"


def split_into_records(files: DataFrame, record_offset: str = "0") -> DataFrame:
    """Explode ``content`` into one row per ``record``, with ``record_no`` starting at 1 after the header.

    For file blocks, ``record_offset`` names the column holding each block's first record number. The header is
    kept, as record 0, only if it is corrupt and has therefore consumed the rest of the file.
    """
    passthrough_columns = [
        name for name in files.columns if name not in ("content", record_offset)
    ]
    records = F.posexplode(
        F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 1)
    ).alias("_index", "record")
    numbered = files.select("*", records).selectExpr(
        *passthrough_columns, f"bigint({record_offset} + _index) AS record_no", "record"
    )
    return numbered.filter(f"record_no > 0 OR {_is_corrupt_record('record')}")


def with_fields(records: DataFrame, num_fields: int) -> DataFrame:
    """Split ``record`` into string columns from ``field_0`` on, plus ``field_count`` (0 for corrupt records)."""
    raw_fields = (
        F.when(F.expr(_is_corrupt_record("record")), None)
        .when(F.expr("""NOT contains(record, '"')"""), F.split("record", ","))
        .otherwise(
            F.regexp_extract_all(F.expr("record || ','"), F.lit(_FIELD_PATTERN), 1)
        )
    )

    def build_field_sql(index: int) -> str:
        field = f"get(_raw, {index})"
        unquoted = f"""replace(regexp_replace({field}, '"((?:[^"]++|"")*+)"', '$1'), '""', '"')"""
        return f"""CASE WHEN contains({field}, '"') THEN {unquoted} WHEN {field} <> '' THEN {field} END"""

    return records.withColumn("_raw", raw_fields).selectExpr(
        *[name for name in records.columns if name != "record"],
        *[f"{build_field_sql(index)} AS field_{index}" for index in range(num_fields)],
        "coalesce(array_size(_raw), 0) AS field_count",
    )


def cast_fields(layout: CsvLayout) -> list[Column]:
    """Parse and rename the columns produced by :func:`with_fields` according to ``layout``."""
    fields = {name: F.col(f"field_{index}") for index, name in enumerate(layout)}
    return [
        (parse(fields[name]) if parse else fields[name]).alias(name)
        for name, parse in layout.items()
    ]


def is_malformed(layout: CsvLayout) -> Column:
    """Return a predicate for records that are corrupt, have the wrong field count or contain an unparseable value."""
    typed_fields = [
        (F.col(f"field_{index}"), parse)
        for index, parse in enumerate(layout.values())
        if parse
    ]
    has_wrong_field_count = F.expr(f"field_count <> {len(layout)}")
    return reduce(
        operator.or_,
        [unreadable(field, parse(field)) for field, parse in typed_fields],
        has_wrong_field_count,
    )
