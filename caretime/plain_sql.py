"""DuckDB reference queries that the tests use to verify the output of the Spark jobs.

Each query lives in a ``sql`` directory next to its job and reads the raw tables as views. An
optional first line, ``-- uses: a, b``, declares the other queries it depends on.
"""

from pathlib import Path

STATEMENTS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

_USES_PREFIX = "-- uses: "


def statement(name: str) -> str:
    """Return the named query as executable SQL, with its dependencies included as CTEs."""
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = STATEMENTS[cte_name].read_text()
        if sql.startswith(_USES_PREFIX):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_PREFIX).split(", ")
            ):
                add_cte(dependency)
        sql_by_name.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
