"""Reference DuckDB SQL for the jobs that have an exact result.

The queries are written for clarity rather than scale, and the tests compare the Spark jobs against them. Each
``sql/NAME.sql`` reads the project's tables by name and may use the common table expressions in ``sql/_shared.sql``.
"""

import re
from importlib.resources import files


def equivalent_sql() -> dict[str, str]:
    """Return self-contained SQL statements keyed by job name."""
    queries = {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in (files(__package__) / "sql").iterdir()
    }
    ctes = [
        (re.search(r"^\w+", cte, re.M)[0], cte)
        for cte in queries.pop("_shared").strip().split("\n\n")
    ]
    return {
        name: _prepend_required_ctes(sql, ctes) for name, sql in sorted(queries.items())
    }


def _prepend_required_ctes(statement: str, ctes: list[tuple[str, str]]) -> str:
    """Prepend the CTEs that the statement depends on. CTEs only reference earlier ones, so one reverse pass suffices."""
    required: list[str] = []
    for name, cte in reversed(ctes):
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *required)):
            required.insert(0, cte)
    return (
        "WITH " + ",\n".join(required) + f"\nSELECT * FROM (\n{statement})"
        if required
        else statement
    )
