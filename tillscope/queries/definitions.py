"""Reference SQL definitions of the predefined jobs, in the DuckDB dialect.

The queries favor clarity over performance, and tests compare job results against them. A file in
``sql/`` declares its dependencies on other files in a line that starts with ``-- uses:``.
"""

from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_USES_PREFIX = "-- uses:"


def has_definition(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def _load_with_dependencies(name: str, loaded: dict[str, str]) -> dict[str, str]:
    """Recursively add a SQL file and its dependencies to ``loaded``, dependencies first."""
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split(","):
                _load_with_dependencies(dependency.strip(), loaded)
    loaded.setdefault(name, sql)
    return loaded


def get_sql_definition(name: str) -> str:
    """Build a self-contained query over the base tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
