"""Reference SQL definitions for validating the library's results with DuckDB.

Each `sql/<name>.sql` file next to a query defines its result as simply as possible, without regard
for scale. A file may select from another by name, reference a setting such as `$min_months`, and
embed another file's full statement as `$statement_<name>` to run it over substituted inputs.
"""

import re
from dataclasses import asdict
from functools import cache
from pathlib import Path
from string import Template

from shopcensus.settings import DEFAULTS, Settings, shift_month

_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)")
_EMBEDDED_STATEMENT_PATTERN = re.compile(r"\$statement_([a-z_]+)")


@cache
def _load_sql_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> list[str]:
    """Return the sorted names of all results that have a SQL definition."""
    return sorted(_load_sql_definitions())


def _to_sql_literal(value: object) -> str:
    if isinstance(value, list | tuple):
        return f"[{', '.join(map(_to_sql_literal, value))}]"
    return "NULL" if value is None else repr(value)


def _resolve_dependencies(name: str) -> list[str]:
    sources = [
        source
        for source in _SOURCE_TABLE_PATTERN.findall(_load_sql_definitions()[name])
        if source in _load_sql_definitions()
    ]
    dependencies = [
        dep
        for source in dict.fromkeys(sources)
        for dep in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_statement(name: str, settings: Settings = DEFAULTS) -> str:
    """Build a single SQL statement that computes the named result from views of the input tables."""
    ctes = ",\n".join(
        f"{table} AS (\n{_load_sql_definitions()[table]})"
        for table in _resolve_dependencies(name)
    )
    sql = f"WITH {ctes}\nSELECT * FROM {name}"
    params = asdict(settings) | {
        "months": settings.months,
        "donor_month": settings.gap_month and shift_month(settings.gap_month, 1),
    }
    literals = {field: _to_sql_literal(value) for field, value in params.items()}
    subqueries = {
        f"statement_{subquery_name}": build_statement(subquery_name, settings)
        for subquery_name in _EMBEDDED_STATEMENT_PATTERN.findall(sql)
    }
    return Template(sql).substitute(literals | subqueries)
