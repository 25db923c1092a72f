"""Strict parsers for raw string columns. Each takes a column name.

Spark's casts are too lenient for financial data: they accept ``'1e3'`` and ``'NaN'`` as numbers
and ``'2025'`` as a date. These parsers validate the format first and return null for invalid
values. They never raise, regardless of the session's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(15,2)"
WHITE_SPACE = " \t\r\n"

_NUMBER = r"[+-]?\d{1,12}(?:\.\d+)?"
_WHOLE_NUMBER = r"(?:\+?0{0,3}\d{1,9}|-0{1,12})(?:\.0+)?"
_YEAR = r"(?!0000)\d{4}"
_DATE = _YEAR + r"-\d\d-\d\d"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"
_ISO_TIME = rf"{_DATE}[ T]{_TIME_OF_DAY}(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)?"
_DAY_FIRST_TIME = rf"(\d\d)/(\d\d)/({_YEAR}) ({_TIME_OF_DAY})"


def _text(name: str) -> str:
    return f"string(`{name.replace('`', '``')}`)"


def _padded_regex_literal(pattern: str) -> str:
    return rf"r'\A[ \t\r\n]*+{pattern}[ \t\r\n]*+\z'"


def _non_blank_sql(name: str) -> str:
    return f"trim(LEADING '{WHITE_SPACE}' FROM {_text(name)}) != ''"


def _cast_if_matches(name: str, pattern: str, data_type: str) -> Column:
    text = _text(name)
    regex = _padded_regex_literal(pattern)
    return F.expr(
        f"CASE WHEN {text} RLIKE {regex} THEN try_cast({text} AS {data_type}) END"
    )


def is_non_blank(name: str) -> Column:
    """Return whether the value has anything besides spaces, tabs and line breaks; never null."""
    return F.expr(f"coalesce({_non_blank_sql(name)}, false)")


def is_blank(name: str) -> Column:
    return F.expr(f"coalesce(NOT {_non_blank_sql(name)}, true)")


def blank_to_null(name: str) -> Column:
    """Replace blank strings with null, leaving other strings unchanged."""
    return F.expr(f"CASE WHEN {_non_blank_sql(name)} THEN {_text(name)} END")


def code(name: str) -> Column:
    """Trim and uppercase a status or category code, returning null if it is blank."""
    trimmed = f"btrim({_text(name)}, '{WHITE_SPACE}')"
    return F.expr(f"CASE WHEN {_non_blank_sql(name)} THEN upper({trimmed}) END")


def number(name: str, data_type: str = "decimal(38,25)") -> Column:
    """Parse a plain decimal number with at most 12 digits before the decimal point."""
    return _cast_if_matches(name, _NUMBER, data_type)


def money(name: str) -> Column:
    """Parse a monetary amount to two decimal places, rounding half away from zero."""
    return number(name, MONEY)


def whole(name: str) -> Column:
    """Parse an integer from 0 to 999,999,999, accepting spreadsheet exports such as ``328.0``."""
    return _cast_if_matches(name, _WHOLE_NUMBER, "double").cast("int")


def iso_date(name: str) -> Column:
    """Parse a date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(name, _DATE, "date")


def moment(name: str) -> Column:
    """Parse an ISO or ``dd/MM/yyyy HH:mm:ss`` timestamp. Values without an offset are UTC."""
    text = _text(name)
    day_first_regex = _padded_regex_literal(_DAY_FIRST_TIME)
    return F.expr(f"""try_cast(CASE
            WHEN {text} RLIKE {_padded_regex_literal(_ISO_TIME)} THEN {text}
            WHEN {text} RLIKE {day_first_regex} THEN regexp_replace({text}, {day_first_regex}, '$3-$2-$1 $4')
        END AS timestamp)""")
