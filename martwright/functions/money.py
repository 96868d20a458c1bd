"""Price, discount and margin expressions. Amounts are exact decimals; only ratios are doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, try_divide, when

from martwright.functions import ColumnOrName, as_column

MONEY_TOTAL = "decimal(38,2)"


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null where the denominator is zero or null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def sum_money(amount: ColumnOrName) -> Column:
    """Sum amounts as an exact decimal, treating nulls as 0."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def sum_units(quantity: ColumnOrName) -> Column:
    """Sum quantities as integers, treating nulls as 0."""
    return coalesce(F.sum(as_column(quantity).cast("bigint")), lit(0))


def discount_at(gross_amount: ColumnOrName, percent: int) -> Column:
    """Return the discount for an integer percentage, rounded to cents with ties away from zero."""
    return F.round(as_column(gross_amount) * lit(Decimal(percent).scaleb(-2)), 2)


def gross_margin(
    line_total: ColumnOrName, unit_cost: ColumnOrName, quantity: ColumnOrName
) -> Column:
    """Return the line total minus the cost of goods sold."""
    return as_column(line_total) - as_column(unit_cost) * as_column(quantity)


def margin_ratio(
    line_total: ColumnOrName, unit_cost: ColumnOrName, quantity: ColumnOrName
) -> Column:
    """Return gross margin as a fraction of the line total."""
    return safe_divide(gross_margin(line_total, unit_cost, quantity), line_total)


def is_ratio_in_unit_interval(numerator: Column, denominator: Column) -> Column:
    """Return whether the exact quotient is in [0, 1], or null where it is undefined."""
    lower_bound = least(denominator, lit(0))
    upper_bound = greatest(denominator, lit(0))
    return when(denominator != 0, numerator.between(lower_bound, upper_bound))
