"""DuckDB statements that state what each query returns, independently of its Spark code.

Every ``<query>.sql`` file beside this module runs over the landed tables
registered as views under their own names (``match_feed``, ``player_feed``,
``lineup_feed``, ``team_aliases``, ``date_overrides``...).  Statements that
report on the warehouse start with ``WITH {warehouse}``: the common table
expressions of ``_warehouse.sql``, which derive the tables a first load stores.
``LENIENT(expr)`` stands for the count rule (trim, finite decimal, truncate, 0
otherwise) and is expanded here, since one DuckDB query cannot define a macro.
"""

from __future__ import annotations

import re
from importlib import resources

_LENIENT = re.compile(r"LENIENT\(([^()]*)\)")
_NUMBER = r"'^\s*([+-]?\d+\.?\d*(?:[eE][+-]?\d+)?)\s*$'"


def _lenient(match: re.Match) -> str:
    value = f"TRY_CAST(NULLIF(regexp_extract({match.group(1)}, {_NUMBER}, 1), '') AS DOUBLE)"
    return (
        f"(CASE WHEN {value} > -2147483649.0 AND {value} < 2147483648.0 "
        f"THEN CAST(trunc({value}) AS INTEGER) ELSE 0 END)"
    )


def expand(sql: str, warehouse: str) -> str:
    return _LENIENT.sub(_lenient, sql.replace("{warehouse}", warehouse))


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL for every statement in this folder."""
    files = {p.name: p for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")}
    warehouse = _LENIENT.sub(_lenient, files["_warehouse.sql"].read_text())
    return {
        name[:-4]: expand(path.read_text(), warehouse)
        for name, path in sorted(files.items())
        if not name.startswith("_")
    }


def warehouse_sql(select: str) -> str:
    """A DuckDB statement running ``select`` over the first-load warehouse expressions."""
    files = {p.name: p for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")}
    return expand("WITH {warehouse}\n" + select, _LENIENT.sub(_lenient, files["_warehouse.sql"].read_text()))
