"""Reference DuckDB SQL that the tests use to verify query results.

A file may begin with ``-- with: a, b`` to include other files as CTEs of the same name.
``a as b`` substitutes file ``a`` for ``b`` in all subsequent references.
"""

from pathlib import Path

_WITH_DIRECTIVE = "-- with:"


def list_sql_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by query name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_sql(name: str) -> str:
    """Build a self-contained statement for ``name`` over views named after the input tables."""
    files = list_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(source: str, alias: str) -> None:
        if alias in ctes:
            return
        sql = files[source].read_text(encoding="utf-8")
        if sql.startswith(_WITH_DIRECTIVE):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(_WITH_DIRECTIVE).split(","):
                tokens = dependency.split()
                add_cte(tokens[0], tokens[-1])
        ctes[alias] = sql.strip()

    add_cte(name, name)
    clauses = ",\n".join(f"{alias} AS (\n{sql}\n)" for alias, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
