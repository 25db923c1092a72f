"""Reference DuckDB queries for each job, used to cross-check the Spark code.

The queries live in the ``sql`` directories next to the jobs. They favor simplicity over
scalability and read from views named after the input tables. A query can reference another SQL
file by name as a table, and use macros such as ``@money(column)`` to parse raw strings.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TRIMMED_SQL = "trim({0}, ' ' || chr(9) || chr(13) || chr(10))"
_TIME_OF_DAY_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _when_matches_sql(pattern: str, value: str) -> str:
    escaped = pattern.replace("{", "{{").replace("}", "}}")
    return f"CASE WHEN regexp_full_match({_TRIMMED_SQL}, '{escaped}') THEN {value} END"


def _parse_number_sql(data_type: str) -> str:
    return _when_matches_sql(
        r"[+-]?\d{1,12}(\.\d+)?", f"TRY_CAST({_TRIMMED_SQL} AS {data_type})"
    )


_ISO_TIMESTAMP_SQL = _when_matches_sql(
    rf"\d{{4}}-\d\d-\d\d[ T]{_TIME_OF_DAY_PATTERN}(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?",
    f"""make_timestamp(epoch_us(TRY_CAST({_TRIMMED_SQL}
        || if(regexp_matches({_TRIMMED_SQL}, 'Z$|[+-]..:..$'), '', 'Z') AS TIMESTAMPTZ)))""",
)
_DAY_FIRST_TIMESTAMP_SQL = _when_matches_sql(
    rf"\d\d/\d\d/\d{{4}} {_TIME_OF_DAY_PATTERN}",
    f"try_strptime({_TRIMMED_SQL}, '%d/%m/%Y %H:%M:%S')",
)

PARSER_TEMPLATES = {
    "blank": f"(coalesce({_TRIMMED_SQL}, '') = '')",
    "text": f"CASE WHEN {_TRIMMED_SQL} <> '' THEN {{0}} END",
    "code": f"upper(nullif({_TRIMMED_SQL}, ''))",
    "number": _parse_number_sql("DECIMAL(38,20)"),
    "money": f"CAST({_parse_number_sql('DECIMAL(38,20)')} AS DECIMAL(15,2))",
    "whole": _when_matches_sql(
        r"(\+?0{0,3}\d{1,9}|-0{1,12})(\.0+)?",
        f"CAST(TRY_CAST({_TRIMMED_SQL} AS DOUBLE) AS INTEGER)",
    ),
    "date": _when_matches_sql(r"\d{4}-\d\d-\d\d", f"TRY_CAST({_TRIMMED_SQL} AS DATE)"),
    "time": f"coalesce({_ISO_TIMESTAMP_SQL}, {_DAY_FIRST_TIMESTAMP_SQL})",
    "landed": "if(map_contains(supplied, '{0}'), supplied['{0}'], {0})",
    "utc": "make_timestamp(epoch_us({0}))",
}


@cache
def _load_sql_bodies() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def _resolve_dependencies(name: str, resolved: list[str]) -> list[str]:
    for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_bodies()[name]):
        if dependency in _load_sql_bodies() and dependency not in resolved:
            _resolve_dependencies(dependency, resolved)
    resolved.append(name)
    return resolved


def has_statement(name: str) -> bool:
    return name in _load_sql_bodies()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query, assuming the default clock."""
    cte_names = _resolve_dependencies(name, [])
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{_load_sql_bodies()[table]}\n)"
        for table in cte_names
    )
    expanded = re.sub(
        r"@(\w+)\(([^()]+)\)",
        lambda match: PARSER_TEMPLATES[match[1]].format(match[2]),
        ctes,
    )
    return f"WITH {expanded}\nSELECT * FROM {name}"
