"""Reference SQL definitions that the tests use to verify query results.

Each ``sql/<name>.sql`` is one DuckDB ``SELECT`` over the input tables, written for clarity rather
than scale. A ``-- uses: a, b`` line declares the other files it depends on.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses:(.*)$", re.MULTILINE)


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(statement: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    direct_deps = " ".join(_USES_PATTERN.findall(statement)).replace(",", " ").split()
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_read_sql(name)), name]
        )
    )


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend a statement's dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})" for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def load_query_sql(name: str) -> str:
    """Load the complete SQL statement for a query, including its dependencies."""
    return prepend_dependency_ctes(_read_sql(name))
