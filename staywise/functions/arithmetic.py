"""Expressions for counts, monetary amounts, ratios and percentages, safe against division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(28,2)"


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0, e.g. after an outer join or a sum over no rows."""
    return F.coalesce(value, F.lit(0))


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to :data:`MONEY_TYPE`, replacing null with 0."""
    return coalesce_zero(amount).cast(MONEY_TYPE)


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def drop_off_pct(previous: Column, current: Column) -> Column:
    """Return the drop-off percentage from the previous funnel stage, or 0 if that stage is empty or missing."""
    return coalesce_zero(safe_divide((previous - current) * 100, previous))


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``100 * (value - base) / base`` to two decimal places (ties away from zero), or null if ``base`` is 0.

    Inputs are counts or monetary amounts. Decimal division already rounds its result, so integer
    arithmetic is used to avoid a double-rounding error in the last digit.
    """
    delta_cents = ((as_column(value) - as_column(base)) * 100).cast("decimal(32,0)")
    base_cents = (as_column(base) * 100).cast("decimal(32,0)")
    dividend = F.abs(delta_cents) * 20_000 + F.abs(base_cents)
    divisor = F.abs(base_cents) * 2
    percent = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor * 100)
    return (
        F.when((delta_cents < 0) == (base_cents < 0), percent)
        .otherwise(-percent)
        .cast(MONEY_TYPE)
    )
