"""DuckDB SQL reference implementations of the queries, written independently so tests can compare results.

Each file in ``sql/`` defines the relation with the same name. A ``-- uses: a, b`` line lists its dependencies,
and ``a as b`` substitutes ``a`` for ``b``, for example to run the same model on a different rates table.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str, folder: Path = SQL_FOLDER) -> str:
    """Build a self-contained SELECT for a relation, resolving SQL files from ``folder`` first, then the built-ins."""
    ctes = {}

    def add_cte(relation: str, alias: str = "") -> None:
        if (alias or relation) in ctes:
            return
        sql_file = folder / f"{relation}.sql"
        sql = (sql_file if sql_file.exists() else SQL_FOLDER / sql_file.name).read_text(
            encoding="utf-8"
        )
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(*dependency.split(" as "))
        ctes[alias or relation] = f"{alias or relation} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
