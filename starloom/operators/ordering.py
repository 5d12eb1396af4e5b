"""Total orderings over rows, so that deduplication is deterministic regardless of partitioning.

A sort order lists column names, which sort ascending, and :class:`LatestFirst` terms. Nulls always sort last, and ties
are broken by the remaining columns in DataFrame column order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.dates import EPOCH


@dataclass(frozen=True)
class LatestFirst:
    """A sort term that orders a date or timestamp column descending."""

    column: str


SortOrder = Sequence[str | LatestFirst]


def _sort_column_name(term: str | LatestFirst) -> str:
    return term.column if isinstance(term, LatestFirst) else term


def total_order(
    columns: Sequence[str], keys: Sequence[str], order: SortOrder
) -> SortOrder:
    """Extend ``order`` with all remaining non-key columns as tiebreakers."""
    used_columns = {*keys, *map(_sort_column_name, order)}
    return [*order, *[name for name in columns if name not in used_columns]]


def sort_columns(order: SortOrder) -> list[Column]:
    """Convert ``order`` to sort expressions for ``orderBy``."""
    return [
        (
            F.desc_nulls_last(term.column)
            if isinstance(term, LatestFirst)
            else F.asc_nulls_last(term)
        )
        for term in order
    ]


def sortable_struct(order: SortOrder) -> Column:
    """Build a struct whose ascending order matches ``order`` and that holds the sort columns under their own names."""
    fields = []
    for position, term in enumerate(order):
        name = f"`{_sort_column_name(term)}`"
        fields.append(f"{name} IS NULL AS _missing_{position}")
        if isinstance(term, LatestFirst):
            fields.append(f"{EPOCH} - {name} AS _age_{position}")
        fields.append(name)
    return F.expr(f"struct({', '.join(fields)})")
