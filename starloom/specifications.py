"""Reference queries in plain DuckDB SQL that define the expected output of the jobs and reports.

The queries are in the ``sql`` folder next to each job's code. They favor clarity over speed and use different
techniques from the Spark code, and the tests compare the two. A query can reference another as ``${name}``.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path
from string import Template


def expand_template(sql: str, templates: Mapping[str, str]) -> str:
    """Recursively replace each ``${name}`` placeholder with the named template as a parenthesized subquery."""
    template = Template(sql)
    placeholders = template.get_identifiers()
    return template.substitute(
        {
            name: f"(\n{expand_template(templates[name], templates)})"
            for name in placeholders
        }
    )


def load_templates() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_specifications() -> dict[str, str]:
    """Return all expanded reference queries, ready to run against views named after a dataset's tables."""
    templates = load_templates()
    return {name: expand_template(sql, templates) for name, sql in templates.items()}
