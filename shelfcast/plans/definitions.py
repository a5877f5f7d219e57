"""Load the reference SQL definitions stored alongside the queries."""

from __future__ import annotations

import re
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
# In the SQL files, strip(column) is a macro that trims leading and trailing Unicode whitespace.
_STRIP_MACRO_PATTERN = re.compile(r"\bstrip\(([\w.]+)\)")
_WHITESPACE_PATTERN = r"[\t-\r\x85\p{Z}]+"


def _read_sql_file(path: Path) -> str:
    def expand_strip_macro(match: re.Match) -> str:
        return f"regexp_replace({match[1]}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"

    return _STRIP_MACRO_PATTERN.sub(
        expand_strip_macro, path.read_text(encoding="utf-8")
    )


def load_sql_files() -> dict[str, str]:
    """Load all SQL definitions, keyed by name. Definitions may reference each other as tables."""
    paths = sorted(Path(__file__).parent.glob("*/*.sql"))
    return {path.stem: _read_sql_file(path) for path in paths}


def inline_sql_dependencies(statement: str) -> str:
    """Recursively inline the dependencies of ``statement`` as CTEs, down to the raw sources."""
    definitions, ctes = load_sql_files(), {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_NAME_PATTERN.findall(sql):
            if name in definitions and name not in ctes:
                collect_dependencies(definitions[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{definitions[name]})"

    collect_dependencies(statement)
    cte_sql = ",\n".join([*ctes.values(), f"result AS (\n{statement}\n)"])
    return f"WITH {cte_sql}\nSELECT * FROM result"


def get_sql_definition(name: str) -> str:
    """Return the named query's reference SQL as a single statement over the raw sources."""
    return inline_sql_dependencies(load_sql_files()[name])
