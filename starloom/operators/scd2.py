"""Type 2 slowly changing dimensions (SCD2), with one row per member version at a daily grain."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import change_hash
from starloom.operators.keys import assign_keys


@dataclass(frozen=True)
class Scd2Spec:
    """Versioning rules for a dimension with ``valid_from``, ``valid_to``, ``is_current`` and ``scd_hash`` columns.

    A change in a ``tracked`` column opens a new version. The others are updated in place: a ``filled_once``
    column only while it is null, a ``moved_forward`` column only to a greater value.
    """

    key: str
    surrogate: str
    tracked: tuple[str, ...]
    filled_once: tuple[str, ...] = ()
    moved_forward: tuple[str, ...] = ()

    def with_hash(self, members: DataFrame) -> DataFrame:
        return members.withColumn("scd_hash", change_hash(self.tracked))

    def classify(self, members: DataFrame, versions: DataFrame) -> DataFrame:
        """Compare hashed members (one row per key) with their current versions.

        Adds ``change``, which is ``new``, ``changed`` or ``unchanged``, and ``closes_version_from``, the latest
        ``valid_from`` among the versions that a merge would close. A corrupt history may have several current
        versions; the member is unchanged if any of them matches its hash.
        """
        current = versions.filter("is_current").selectExpr(
            self.key, "scd_hash AS _stored", "valid_from AS _since"
        )
        change_type = "CASE bool_or(scd_hash = _stored) WHEN true THEN 'unchanged' WHEN false THEN 'changed' ELSE 'new' END"
        return (
            members.join(current, self.key, "left")
            .groupBy(*members.columns)
            .agg(
                F.expr(f"{change_type} AS change"),
                F.expr(
                    "max(IF(scd_hash <> _stored, _since, NULL)) AS closes_version_from"
                ),
            )
        )

    def merge(
        self,
        versions: DataFrame,
        classified: DataFrame,
        effective_date: dt.date,
        last_key: int,
    ) -> DataFrame:
        """Return the dimension after merging the output of :meth:`classify` as of ``effective_date``.

        Outdated versions are closed on the previous day, and new versions get surrogate keys above ``last_key``.
        Already closed versions and members absent from ``classified`` are left unchanged.
        """
        merge_columns = ["scd_hash", *self.filled_once, *self.moved_forward]
        incoming = classified.select(self.key, F.struct(*merge_columns).alias("_new"))
        hash_differs = "scd_hash <> _new.scd_hash"
        hash_matches = "scd_hash = _new.scd_hash"
        updates = {
            "valid_to": f"IF({hash_differs}, date_sub(DATE'{effective_date}', 1), valid_to)",
            "is_current": f"IF({hash_differs}, false, is_current)",
            **{
                name: f"IF({hash_matches}, coalesce(`{name}`, _new.`{name}`), `{name}`)"
                for name in self.filled_once
            },
            **{
                name: f"IF({hash_matches}, greatest(`{name}`, _new.`{name}`), `{name}`)"
                for name in self.moved_forward
            },
        }
        current = versions.filter("is_current").join(incoming, self.key, "left")
        updated = current.selectExpr(
            *[
                f"{updates.get(name, f'`{name}`')} AS `{name}`"
                for name in versions.columns
            ]
        )
        new_versions = assign_keys(
            classified.filter("change <> 'unchanged'"),
            self.surrogate,
            [self.key],
            last_key,
        )
        new_versions = new_versions.selectExpr(
            "*",
            f"DATE'{effective_date}' AS valid_from",
            "date(NULL) AS valid_to",
            "true AS is_current",
        )
        return (
            versions.filter("NOT is_current")
            .union(updated)
            .union(new_versions.select(*versions.columns))
        )

    def history(self, snapshots: DataFrame, date_col: str) -> DataFrame:
        """Build the full history, without surrogate keys, from hashed snapshots unique by key and ``date_col``.

        Equivalent to merging each day in turn into an empty dimension, but takes a single shuffle regardless of the
        number of days. Each window partition holds at most one row per day.
        """
        key_window = Window.partitionBy(self.key).orderBy(date_col)
        starts_version = (
            ~F.lag("scd_hash").over(key_window).eqNullSafe(F.col("scd_hash"))
        )
        versions = (
            snapshots.withColumn("_start", F.when(starts_version, F.col(date_col)))
            .withColumn("valid_from", F.max("_start").over(key_window))
            .groupBy(self.key, "valid_from", "scd_hash")
            .agg(
                *[F.min_by(name, date_col).alias(name) for name in self.tracked],
                *[
                    F.min_by(name, F.when(F.isnotnull(name), F.col(date_col))).alias(
                        name
                    )
                    for name in self.filled_once
                ],
                *[F.max(name).alias(name) for name in self.moved_forward],
            )
        )
        next_start = F.lead("valid_from").over(
            Window.partitionBy(self.key).orderBy("valid_from")
        )
        return versions.withColumn("valid_to", F.date_sub(next_start, 1)).withColumn(
            "is_current", F.isnull("valid_to")
        )
