"""DuckDB reference queries for validating the results of the Spark jobs.

Each query is named after its job, lives in the adjacent ``sql`` directory and expects the raw datasets as views.
The queries favour clarity over performance, using brute force where needed, so they only suit small datasets.

The directive ``-- uses: a, b=c`` adds query ``a`` as a CTE of the same name, and query or dataset ``c`` as a CTE
named ``b``. An alias already bound by an enclosing query takes precedence, which allows the same query to run
against different inputs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_cross_check(name: str) -> bool:
    return name in _SQL_FILES


def build_cross_check_sql(
    name: str, bound_aliases: frozenset[str] = frozenset()
) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies inlined as CTEs."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = []
    for dependency in (
        ",".join(re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE))
        .replace(",", " ")
        .split()
    ):
        alias, _, source = dependency.partition("=")
        if alias not in bound_aliases:
            is_dataset = source and not has_cross_check(source)
            body = (
                f"FROM {source}"
                if is_dataset
                else build_cross_check_sql(source or alias, bound_aliases)
            )
            ctes.append(f"{alias} AS (\n{body}\n)")
            bound_aliases |= {alias}
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql
