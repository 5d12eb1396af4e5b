"""High-water marks for allocating dimension surrogate keys."""

from __future__ import annotations

from starloom.operators.keys import get_max_key
from starloom.sources.warehouse import Draft
from starloom.tables import FACT_USAGE, Table


def get_max_issued_key(draft: Draft, dimension: Table, key_column: str) -> int:
    """Return the highest surrogate key ever issued for the dimension and update its high-water mark.

    Facts may still reference deleted dimension rows, so their keys must not be reused. The fact table is scanned
    once; after that, the high-water mark stored in the release accounts for deleted keys.
    """
    mark_name = f"{dimension.name}.{key_column}"
    issued_keys = draft.read(dimension).select(key_column)
    if mark_name not in draft.marks:
        issued_keys = issued_keys.union(draft.read(FACT_USAGE).select(key_column))
    draft.marks[mark_name] = max(
        get_max_key(issued_keys, key_column), draft.marks.get(mark_name, 0)
    )
    return draft.marks[mark_name]
