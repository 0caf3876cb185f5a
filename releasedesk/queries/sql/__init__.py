"""Reference implementations of the queries in plain DuckDB SQL, sharing no code with the Spark jobs.

The statements are written for clarity, not speed, and assume ``DEFAULT_RUN_DAY``. They omit
free-text columns. A file may select from the landing tables and from any other file by name, and
may apply the macros below to a column.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")

# Macros are expanded in order, so each may reference those defined after it.
_SQL_MACROS = {
    "html_text": r"trim(regexp_replace(untagged(@), '[\s\x{a0}]+', ' ', 'g'), ' ')",
    "untagged": r"""array_to_string(list_transform(
        regexp_extract_all(regexp_replace(@, '<[^>]*>', '', 'g'), '[^&]+|&#?\w+;|&'),
        lambda piece: CASE
            WHEN regexp_full_match(piece, '&#[0-9]+;') THEN chr(piece[3:-2]::INT)
            ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160)}[piece], piece)
        END), '')""",
    "as_number": r"try_cast(regexp_extract(@, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE)",
    "day_first": r"try_strptime(regexp_extract(@, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$'), '%d/%m/%Y')::DATE",
    "leading_date": r"try_strptime(regexp_extract(@, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), '%Y-%m-%d')::DATE",
    "finite": "CASE WHEN isfinite(@) THEN @ END",
    "snapped": "CASE WHEN abs(@) <= 1e-9 THEN 0 ELSE @ END",
}


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in Path(__file__).parent.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SELECT over the landing tables, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = _SQL_FILES[relation].read_text(encoding="utf-8")
        for dependency in _RELATION_PATTERN.findall(sql):
            if dependency in _SQL_FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in ctes.items()
    )
    return _expand_macros(f"WITH {definitions}\nSELECT * FROM {name}")


def _expand_macros(sql: str) -> str:
    for name, expansion in _SQL_MACROS.items():
        sql = re.sub(
            rf"\b{name}\(([\w.]+)\)",
            lambda match: expansion.replace("@", match[1]),
            sql,
        )
    return sql
