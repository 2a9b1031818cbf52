"""Reference implementations of the jobs in plain DuckDB SQL, used as a specification and a cross-check.

Each file in `sql/` contains one SELECT for the job of the same name; shared steps are in `sql/steps/`. A query
can read the input tables and reference other queries by name.
The name `a_of_b` resolves to the file `a` with `b` substituted for `$rows`. The queries favor
readability over performance and are intended for small datasets.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def find_sql_files(*extra_folders: Path) -> dict[str, Path]:
    return {
        path.stem: path
        for folder in (SQL_FOLDER, *extra_folders)
        for path in folder.rglob("*.sql")
    }


def build_sql_query(name: str, *extra_folders: Path) -> str:
    """Build the named query as one statement over the input tables, with its dependencies as CTEs."""
    sql_files = find_sql_files(*extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        stem, _, input_relation = cte_name.partition("_of_")
        if stem in sql_files and cte_name not in ctes:
            sql = (
                sql_files[stem]
                .read_text(encoding="utf-8")
                .replace("$rows", input_relation)
            )
            for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
                add_cte(dependency)
            ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    if not ctes:
        raise KeyError(f"There is no SQL for {name}")
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
