"""Convert rows that violate data quality rules into reject records with a common schema.

Rules only report violations. A row can produce several reject records, and it is not removed from its source.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import row_json
from starloom.operators.ordering import SortOrder
from starloom.operators.ranking import rank_discarded_duplicates


@dataclass(frozen=True)
class QualityRule:
    reason: str
    severity: str = "error"

    def sql(self) -> str:
        return f"struct('{self.reason}' AS reject_reason, '{self.severity}' AS reject_severity)"


@dataclass(frozen=True)
class RejectSource:
    """A source table to validate, and how its invalid rows map to reject records.

    ``key`` becomes ``record_pk``, with ``missing_key`` in place of null. The ``payload`` columns become the JSON
    ``record_payload``, which is built only for invalid rows. The ``carried`` columns are passed through unchanged.
    """

    table: str
    key: str
    payload: Sequence[str]
    carried: Sequence[str] = ()
    missing_key: str | None = None

    def reject(
        self, df: DataFrame, rule: QualityRule, details: Sequence[str] = ()
    ) -> DataFrame:
        """Return one reject record per input row. ``details`` lists extra columns for the payload."""
        return self._records(df.selectExpr("*", f"{rule.sql()} AS _rule"), details)

    def each_failure(
        self, df: DataFrame, conditions: Mapping[QualityRule, str]
    ) -> DataFrame:
        """Return one reject record for every SQL condition that each row matches, in a single pass."""
        rule_exprs = ", ".join(
            f"IF({condition}, {rule.sql()}, NULL)"
            for rule, condition in conditions.items()
        )
        violations = df.filter(_combine_with_or(conditions.values())).selectExpr(
            "*", f"explode(array({rule_exprs})) AS _rule"
        )
        return self._records(violations.filter("_rule IS NOT NULL"))

    def first_failure(
        self,
        df: DataFrame,
        conditions: Mapping[QualityRule, str],
        details: Sequence[str] = (),
    ) -> DataFrame:
        """Return one reject record per invalid row, for the first SQL condition it matches."""
        cases = " ".join(
            f"WHEN {condition} THEN {rule.sql()}"
            for rule, condition in conditions.items()
        )
        violations = df.filter(_combine_with_or(conditions.values())).selectExpr(
            "*", f"CASE {cases} END AS _rule"
        )
        return self._records(violations, details)

    def duplicates(
        self,
        df: DataFrame,
        rule: QualityRule,
        order: SortOrder,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Return a reject record for all but the first row per key by ``order``, with the rank ``rn`` in the payload."""
        return self.reject(
            rank_discarded_duplicates(df, [self.key, *within], order), rule, ["rn"]
        )

    def _records(self, violations: DataFrame, details: Sequence[str] = ()) -> DataFrame:
        return violations.select(
            F.lit(self.table).alias("source_table"),
            "_rule.*",
            F.coalesce(F.col(self.key).cast("string"), F.lit(self.missing_key)).alias(
                "record_pk"
            ),
            row_json([*self.payload, *details]).alias("record_payload"),
            *self.carried,
        )


def _combine_with_or(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions)
