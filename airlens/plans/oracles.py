"""DuckDB statements of what each query returns, used to test the Spark jobs.

Each file in sql/ is one statement over the stored tables, registered as
views under their table names. A file can embed another as a subquery with
{{name}}, and {{number:col}} expands to the feed's number typing of col.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

_NUMBER = (
    "CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)

# Nearest non-null (position, value) before and after each row, per column:
# {{around:partition cols|col1,col2}} over a position column i.
_AROUND = (
    "last_value(CASE WHEN {c} IS NOT NULL THEN {{'i': i, 'v': {c}}} END IGNORE NULLS) OVER "
    "(PARTITION BY {p} ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_{c}, "
    "first_value(CASE WHEN {c} IS NOT NULL THEN {{'i': i, 'v': {c}}} END IGNORE NULLS) OVER "
    "(PARTITION BY {p} ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_{c}"
)
# Linear fill from those points: {{ramp:col1,col2}}.
_RAMP = "coalesce({c}, p_{c}.v + (n_{c}.v - p_{c}.v) * (i - p_{c}.i) / (n_{c}.i - p_{c}.i), p_{c}.v, n_{c}.v) AS {c}"

# The feed's reading-time text typed as a timestamp: {{ts:col}}.
_TS = (
    "coalesce(try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%d-%m-%Y %H:%M:%S'), "
    "try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%d-%m-%Y %H:%M'), "
    "try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%d-%m-%Y'), "
    "try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'), "
    "try_strptime(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d'))"
)

_INCLUDE = re.compile(r"\{\{([a-z_0-9]+)(?::([^}]*))?\}\}")


def names() -> list[str]:
    """The queries that have a statement; files that start with _ are only embedded in others."""
    return sorted(p.stem for p in SQL_DIR.glob("[!_]*.sql"))


@cache
def statement(name: str) -> str:
    """The full statement for a query, with includes expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()

    def expand(m: re.Match) -> str:
        if m.group(1) == "number":
            return _NUMBER.format(c=m.group(2))
        if m.group(1) == "ts":
            return _TS.format(c=m.group(2))
        if m.group(1) == "around":
            part, cols = m.group(2).split("|")
            return ", ".join(_AROUND.format(c=c.strip(), p=part) for c in cols.split(","))
        if m.group(1) == "ramp":
            return ", ".join(_RAMP.format(c=c.strip()) for c in m.group(2).split(","))
        return statement(m.group(1))

    return _INCLUDE.sub(expand, text)
