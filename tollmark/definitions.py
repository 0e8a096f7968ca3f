"""Load the reference SQL definition stored alongside each report's code.

Definitions target DuckDB and favor clarity over performance. Tests validate each report against its definition.
A first line such as ``-- uses: approved_orders`` declares dependencies, which are included as CTEs of the same name.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_find_sql_files())


def load_sql_definition(name: str) -> str:
    """Return a self-contained query over the source tables, with dependencies included as CTEs."""
    sql_files = _find_sql_files()
    statements: dict[str, str] = {}

    def add_definition(definition_name: str) -> None:
        sql = sql_files[definition_name].read_text(encoding="utf-8").strip()
        if sql.startswith(_USES_PREFIX):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(_USES_PREFIX).split(","):
                add_definition(dependency.strip())
        statements.setdefault(definition_name, sql)

    add_definition(name)
    if len(statements) == 1:
        return statements[name]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
