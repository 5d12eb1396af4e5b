import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from starloom.functions import dates, parsing, text
from starloom.sources.literals import create_literal_df
from starloom.tables import DATE, INT, TEXT, TIMESTAMP
from tests.helpers import at

ID = "0123abcd-4567-89ef-0123-456789abcdef"


def evaluate(spark, column_fn, values, data_type=TEXT):
    df = create_literal_df(
        spark, enumerate(values), dict(position=INT, value=data_type)
    )
    return [
        row[0]
        for row in df.orderBy("position").select(column_fn(F.col("value"))).collect()
    ]


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.parse_uuid,
            {
                ID: ID,
                ID.upper(): ID,
                f"{{{ID}}}": ID,
                ID.replace("-", ""): ID,
                f"-{ID}}}": ID,
            },
            [ID[1:], ID + "0", f" {ID}", f"{ID}\n", "g" + ID[1:]],
        ),
        (
            parsing.parse_date,
            {"2024-02-29": dt.date(2024, 2, 29)},
            [
                "2025-02-29",
                "2025",
                "2025-3-7",
                "2025-03-07 ",
                "2025-03-07T00",
                "0000-01-01",
                "２０２５-03-07",
            ],
        ),
        (
            parsing.parse_timestamp,
            {
                "2026-03-08 02:30:00": at(8, "02:30:00"),
                "2026-03-01 12:00:00.5": at(1, "12:00:00.500000"),
            },
            [
                "2026-03-01",
                "2026-03-01 24:00:00",
                "2026-03-01T12:00:00",
                "2026-03-01 12:00:00.1234567",
            ],
        ),
        (
            parsing.parse_iso_timestamp,
            {
                "2026-03-01T12:00:00": at(1),
                "2026-03-01T12:00:00.123456789": at(1, "12:00:00.123456"),
            },
            ["2026-03-01", "2026-03-01T12:00:00Z", "soon"],
        ),
        (
            parsing.parse_int,
            {"+7": 7, "-2147483648": -(2**31), "0000000000012": 12},
            ["2147483648", "1.0", " 1", "1e3", "-"],
        ),
    ],
)
def test_parsers_accept_one_format_only(spark, parse, readable, unreadable):
    invalid_inputs = [*unreadable, "", None]
    assert evaluate(spark, parse, [*readable, *invalid_inputs]) == [
        *readable.values(),
        *[None] * len(invalid_inputs),
    ]


def test_calendar_fields_follow_iso_8601_across_year_boundaries(spark):
    days = [
        dt.date(year, 12, 27) + dt.timedelta(days=n)
        for year in range(2019, 2028)
        for n in range(10)
    ]

    def build_calendar_struct(date_col):
        return F.struct(
            *[
                column.alias(name)
                for name, column in dates.calendar_fields(date_col).items()
            ]
        )

    for date, row in zip(
        days, evaluate(spark, build_calendar_struct, days, DATE), strict=True
    ):
        assert (row.iso_year, row.iso_week, row.day_of_week) == date.isocalendar()
        assert (row.day_name, row.is_weekend) == (f"{date:%A}", date.weekday() > 4)
        assert row.date_id == dates.date_to_key(date) == int(f"{date:%Y%m%d}")


def test_hours_and_time_buckets_ignore_dst_transitions(spark):
    times = [
        at(8, time_str)
        for time_str in (
            "01:59:59.999999",
            "02:00:00",
            "02:29:59.999999",
            "02:30:00",
            "03:00:00",
        )
    ]
    assert [
        time.hour for time in evaluate(spark, dates.start_of_hour, times, TIMESTAMP)
    ] == [1, 2, 2, 2, 3]
    buckets = evaluate(
        spark, lambda _: dates.time_bucket("value", 1800), times, TIMESTAMP
    )
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 1, 2, 3]


def test_change_hash_preserves_null_positions(spark):
    df = create_literal_df(spark, [(None, "é", "c")], dict(a=TEXT, b=TEXT, c=TEXT))
    assert (
        df.select(text.change_hash("abc")).first()[0]
        == hashlib.md5("|é|c".encode()).hexdigest()
    )


def test_row_json_preserves_nulls_and_microseconds(spark):
    df = create_literal_df(
        spark, [(None, at(1, "12:00:00.000001"))], dict(name=TEXT, seen=TIMESTAMP)
    )
    payload = df.select(text.row_json(df.columns)).first()[0]
    assert json.loads(payload) == {"name": None, "seen": "2026-03-01T12:00:00.000001"}


def test_parse_json_object_accepts_only_a_single_well_formed_object(spark):
    # All inputs except the first are intentionally invalid.
    documents = [
        ' {"a": "x"}\n',
        '{"a": "x"',
        '{"a": "x"} more',
        '{"a": "x"},{}',
        '[{"a": "x"}]',
        "{'a': 'x'}",
        "",
    ]
    parsed = evaluate(
        spark, lambda value: text.parse_json_object(value, "a STRING")["a"], documents
    )
    assert parsed == ["x", *[None] * 6]
