"""Reference SQL queries for validating job results against another engine.

Each `.sql` file next to a job's code contains one DuckDB query over the input tables. Its first
comment describes the result. A `-- uses: a, b` line declares the other queries it reads as tables.
"""

import re
from functools import cache
from pathlib import Path


def load_statement(name: str) -> str:
    """Return the query in `<name>.sql`, with its transitive dependencies prepended as CTEs."""
    ctes = [
        f"{cte} AS MATERIALIZED (\n{_read_sql(cte)})"
        for cte in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def statement_names() -> list[str]:
    """Return the sorted names of all `.sql` files."""
    return sorted(_find_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    deps = re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)$", _read_sql(name), re.MULTILINE))
    )
    return [
        *dict.fromkeys(cte for dep in deps for cte in _resolve_dependencies(dep)),
        name,
    ]


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
