"""Reference implementations of the queries in DuckDB SQL, used to verify the Spark plans.

Each .sql file is named after its result. A line such as '-- uses: readings, parcel_link' includes other
definitions as CTEs. A placeholder such as '${state_history}' inlines a complete definition so it can run
on different input. The SQL favours obvious correctness over performance.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Build a single SQL statement that computes `name` from views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name,
            re.sub(r"\$\{(\w+)\}", lambda match: load_sql_definition(match[1]), sql),
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
