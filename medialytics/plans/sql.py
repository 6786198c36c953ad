"""Reference SQL statements that define the expected query results."""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def names() -> list[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return list(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build the named statement with its dependencies inlined, so it references only raw tables."""
    return completed(_read_sql(name))


def completed(sql: str) -> str:
    """Inline the dependencies in a statement's ``-- uses:`` line as CTEs, including transitive ones."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    direct_dependencies = uses_match[1].split(", ") if uses_match else []
    return [
        dependency
        for name in direct_dependencies
        for dependency in (*_resolve_dependencies(_read_sql(name)), name)
    ]
