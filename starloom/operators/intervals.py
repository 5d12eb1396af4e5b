"""Point-in-time lookups on SCD Type 2 dimensions.

A version is valid from ``valid_from`` to ``valid_to`` inclusive; a null ``valid_to`` means open-ended. If an invalid
history has several versions covering the same day, the one with the latest start takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import prepare_for_skew_join

# Sentinel for open-ended periods. Periods use days since the Unix epoch, so no real date reaches this value.
OPEN_END_DAY = 2**31 - 2


def with_effective_periods(
    versions: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Return the versions with their effective periods, ``period_start`` to ``period_end``, in epoch days.

    The periods of a key never overlap. In a valid history they equal the versions' own intervals. An overlapped
    version is truncated where the next one starts, and resumes if it ends after the later versions do.
    """
    history_window = Window.partitionBy(key).orderBy("valid_from", surrogate_key)
    next_start = F.lead("_from", 1, OPEN_END_DAY + 1).over(history_window)
    intervals = (
        versions.selectExpr(
            "*",
            "unix_date(valid_from) AS _from",
            f"coalesce(unix_date(valid_to), {OPEN_END_DAY}) AS _to",
        )
        .filter(f"`{key}` IS NOT NULL AND _from <= _to")
        .withColumns(
            {
                "_turn_ends": next_start - 1,
                "_era": F.count_if(F.isnull("valid_to")).over(history_window),
            }
        )
    )
    initial_periods = intervals.selectExpr(
        *versions.columns,
        "_from AS period_start",
        "least(_to, _turn_ends) AS period_end",
    )

    # This joins only overlapped versions to gaps in coverage; valid histories have neither. An open-ended version
    # permanently supersedes all earlier ones, so it starts a new ``_era`` group, and matches stay within a group.
    gaps = intervals.filter("_to < _turn_ends").selectExpr(
        key, "_era", "_to + 1 AS _vacant_from", "_turn_ends AS _vacant_to"
    )
    later_versions_window = (
        Window.partitionBy(key, "_era", "_vacant_from")
        .orderBy(F.desc("valid_from"), F.desc(surrogate_key))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    resumed_periods = (
        intervals.filter("_to > _turn_ends")
        .join(gaps, [key, "_era"])
        .filter("_from < _vacant_from AND _to >= _vacant_from")
        .withColumn("_claimed_to", F.max("_to").over(later_versions_window))
        .selectExpr(
            *versions.columns,
            "greatest(_vacant_from, _claimed_to + 1) AS period_start",
            "least(_to, _vacant_to) AS period_end",
        )
    )
    return initial_periods.union(resumed_periods).filter("period_start <= period_end")


def point_in_time_join(
    df: DataFrame, versions: DataFrame, key: str, surrogate_key: str, as_of_date: Column
) -> DataFrame:
    """Left join each row to its key's version effective on ``as_of_date``, returning each row exactly once.

    Overlaps are resolved on the dimension side, so the large side needs only one equi-join, in which a hot key
    can be split, and no ranking afterwards.
    """
    periods = prepare_for_skew_join(
        with_effective_periods(versions, key, surrogate_key).withColumnRenamed(
            key, "_key"
        ),
        "_key",
    )
    join_condition = F.expr(
        f"`{key}` = _key AND _day BETWEEN period_start AND period_end"
    )
    with_day = df.withColumn("_day", F.unix_date(as_of_date))
    return with_day.join(periods, join_condition, "left").drop(
        "_key", "_day", "period_start", "period_end"
    )


def find_history_violations(versions: DataFrame, key: str) -> DataFrame:
    """Return one row per version and ``problem`` that would make lookups ambiguous or ``is_current`` misleading."""
    history_window = Window.partitionBy(key).orderBy("_from")
    preceding_window = history_window.rangeBetween(Window.unboundedPreceding, -1)
    full_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_stats = versions.selectExpr(
        "*",
        "unix_date(valid_from) AS _from",
        f"coalesce(unix_date(valid_to), {OPEN_END_DAY}) AS _to",
    ).withColumns(
        {
            "_covered_to": F.max(F.expr("IF(_from <= _to, _to, NULL)")).over(
                preceding_window
            ),
            "_current": F.count_if("is_current").over(full_window),
            "_last_start": F.max("_from").over(full_window),
        }
    )
    checks = {
        "inverted": "_to < _from",
        "overlap": "_from <= _to AND _from <= _covered_to",
        "gap": "_from <= _to AND _from > _covered_to + 1",
        "flag": "is_current = (valid_to IS NOT NULL)",
        "many_current": "is_current AND _current > 1",
        "no_current": "_current = 0 AND _from = _last_start",
    }
    violations = F.array(
        *[F.when(F.expr(condition), name) for name, condition in checks.items()]
    )
    return with_stats.select(
        *versions.columns, F.explode(violations).alias("problem")
    ).filter("problem IS NOT NULL")
