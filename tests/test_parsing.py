from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from loanlake import Clock
from loanlake.functions import parsing
from loanlake.session import create_local_df
from tests.compare import collect_by_key


def read(spark, parser, raw_values) -> list:
    df = create_local_df(spark, list(enumerate(raw_values)), "n int, text string")
    parsed = collect_by_key(df.withColumn("value", parser("text")), "n", "value")
    return [parsed[n] for n in range(len(raw_values))]


# The malformed values are synthetic.
CASES = {
    parsing.money: {
        " 12.345\t": Decimal("12.35"),
        "-12.345": Decimal("-12.35"),
        "+7": Decimal("7.00"),
        "999999999999.995": Decimal("1000000000000.00"),
        **dict.fromkeys(
            ["1000000000000", "1e3", "NaN", "12,500.00", ".5", "5.", "٣", "", None]
        ),
    },
    parsing.whole: {
        "328.0": 328,
        "-0": 0,
        "000999999999": 999_999_999,
        **dict.fromkeys(["1000000000", "-1", "1.5", "2y", "7\u2028", None]),
    },
    parsing.iso_date: {
        "\n2024-02-29 ": date(2024, 2, 29),
        **dict.fromkeys(
            ["2025-02-29", "2025", "2025-1-1", "2025-01-01 00:00:00", "0000-01-01"]
        ),
    },
    parsing.moment: {
        "2025-01-02 03:04:05": datetime(2025, 1, 2, 3, 4, 5),
        " 2025-01-02T03:04:05.25Z\t": datetime(2025, 1, 2, 3, 4, 5, 250_000),
        "2025-01-02T03:04:05+05:30": datetime(2025, 1, 1, 21, 34, 5),
        "02/01/2025 03:04:05": datetime(2025, 1, 2, 3, 4, 5),
        **dict.fromkeys(
            ["2025-01-02", "2025-01-02 24:00:00", "31/02/2025 03:04:05", "soon"]
        ),
    },
    parsing.code: {" no_Answer\t": "NO_ANSWER", " \r\n": None, "": None, None: None},
    parsing.blank_to_null: {" a ": " a ", "\u00a0": "\u00a0", "\t": None},
    parsing.is_blank: {"NA": False, " \t": True, "": True, None: True},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_parsers_accept_only_valid_formats(spark, settings, reader, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    assert read(spark, reader, list(CASES[reader])) == list(CASES[reader].values())


@examples(max_examples=5, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**11), 10**11, places=4), min_size=30))
def test_money_parser_matches_decimal_half_up_rounding(spark, amounts):
    expected = [amount.quantize(Decimal("0.01"), ROUND_HALF_UP) for amount in amounts]
    assert read(spark, parsing.money, [f"{amount:f}" for amount in amounts]) == expected


@examples(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), min_size=30),
    st.integers(-720, 840),
)
def test_timestamp_parser_normalizes_offsets_to_utc(spark, timestamps, offset_minutes):
    tz = timezone(timedelta(minutes=offset_minutes))
    iso_strings = [Clock(ts).now.astimezone(tz).isoformat() for ts in timestamps]
    assert read(spark, parsing.moment, iso_strings) == timestamps


def test_reporting_period_spans_year_boundary():
    clock = Clock(datetime.fromisoformat("2025-03-01T02:00:00+05:30"))
    assert clock.today == date(2025, 2, 28)
    assert clock.period_start == date(2024, 9, 1)
    assert clock.previous_month_end == date(2025, 1, 31)
