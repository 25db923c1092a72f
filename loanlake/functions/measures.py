"""Measures shared across reports. Arguments can be columns, column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(25,2)"

Expression = Column | str


def _to_column(expr: Expression) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr


def or_else(expr: Expression, default: object) -> Column:
    return F.coalesce(_to_column(expr), F.lit(default))


def sum_or_zero(expr: Expression, where: Expression | None = None) -> Column:
    """Sum ``expr``, optionally filtered by ``where``, returning 0 instead of null."""
    filtered_col = (
        _to_column(expr)
        if where is None
        else F.when(_to_column(where), _to_column(expr))
    )
    return or_else(F.sum(filtered_col), 0)


def sum_money(amount: Expression, where: Expression | None = None) -> Column:
    """Sum monetary amounts exactly, in a fixed decimal type that re-aggregation won't widen."""
    return sum_or_zero(amount, where).cast(MONEY_TOTAL)


def ratio(numerator: Expression, denominator: Expression) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(numerator: Expression, denominator: Expression) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or 0 if the denominator is 0."""
    return or_else(ratio(_to_column(numerator) * 100, denominator), 0.0)
