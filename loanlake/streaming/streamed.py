"""Row-level transforms that cast streaming inputs and select only the columns a view stores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from loanlake.operators import silver
from loanlake.operators.versions import LOADED_AT

Inputs = dict[str, Callable[[DataFrame], DataFrame]]
LOANS = "loans_raw"
PAYMENTS = "payments_raw"
CALLS = "calls_raw"
DATE_COLUMN_BY_TABLE = {PAYMENTS: "payment_date", CALLS: "call_date"}


def loans(*columns: str) -> Inputs:
    return {
        LOANS: lambda df: silver.typed_loans(df).select("loan_id", *columns, LOADED_AT)
    }


def payments(*columns: str) -> Inputs:
    return {
        PAYMENTS: lambda df: silver.typed_payments(df).select(
            "payment_id", *columns, LOADED_AT
        )
    }


def calls(*columns: str) -> Inputs:
    return {
        CALLS: lambda df: silver.typed_calls(df).select("call_id", *columns, LOADED_AT)
    }
