"""DuckDB reference queries that the tests use to verify the jobs' results.

Each `.sql` file is stored next to the code it verifies and contains one query over the input
tables. A `-- uses: a, b` directive makes `a.sql` and `b.sql` available to it as CTEs.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _find_dependencies(query: str) -> dict[str, str]:
    dependencies = {}
    for directive in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
        for name in directive.split(", "):
            sql = _FILES[name].read_text(encoding="utf-8")
            dependencies |= _find_dependencies(sql) | {name: sql}
    return dependencies


def resolve_query(query: str) -> str:
    """Return `query` as a single statement, with its transitive dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _find_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if ctes else query


def load_statement(name: str) -> str:
    """Load the statement in `<name>.sql` and resolve its dependencies."""
    return resolve_query(_FILES[name].read_text(encoding="utf-8"))


def statement_names() -> set[str]:
    """Return the names accepted by `load_statement`."""
    return set(_FILES)
