"""Reference SQL for the jobs, run on DuckDB to independently validate the Spark results.

Each file in ``sql/`` contains one query over the landed tables. A query can select from another
query by using its file name as a table name.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statement(name: str, **replacements: str) -> str:
    """Load a SQL file and its dependencies as a self-contained statement."""
    return with_dependencies(f"SELECT * FROM {name}", **replacements)


def with_dependencies(query: str, **replacements: str) -> str:
    """Prepend the SQL files a query depends on as CTEs, substituting any in ``replacements``."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _RELATION_PATTERN.findall(sql):
            path = _SQL_DIR / f"{replacements.get(name, name)}.sql"
            if name not in ctes and path.exists():
                text = path.read_text(encoding="utf-8")
                collect_dependencies(text)
                ctes[name] = text

    collect_dependencies(query)
    cte_sql = ",\n".join(f"{name} AS (\n{text})" for name, text in ctes.items())
    return f"WITH {cte_sql}\n{query}" if cte_sql else query
