"""UTC date and time expressions, independent of the session and system time zones."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions import ColumnOrName

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
_EPOCH = date(1970, 1, 1)


def day_start(day: date | ColumnOrName) -> Column:
    """Return midnight UTC on a date. A Python date yields a constant, which allows predicate pushdown."""
    if isinstance(day, date):
        return F.timestamp_seconds(F.lit((day - _EPOCH).days * DAY_SECONDS))
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS) * HOUR_SECONDS
    )


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), DAY_SECONDS) / HOUR_SECONDS).cast("int")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of a date's ISO week."""
    return F.trunc(day, "week")


def iso_year_and_week(day: ColumnOrName) -> list[Column]:
    """Return the ISO ``year`` and ``week`` columns, e.g. 2024-12-30 is in week 1 of 2025."""
    return [
        F.extract(F.lit("YEAROFWEEK"), day).alias("year"),
        F.weekofyear(day).alias("week"),
    ]


def month_index(day: date | ColumnOrName) -> Column:
    """Return the number of months since January 1970, so ages and gaps can use integer arithmetic."""
    day = F.lit(day) if isinstance(day, date) else day
    return (F.year(day) - _EPOCH.year) * 12 + F.month(day) - 1


def utc_month_index(timestamp: ColumnOrName) -> Column:
    """Return the :func:`month_index` of a timestamp's UTC date."""
    return month_index(utc_day(timestamp))


def month_start(index: ColumnOrName) -> Column:
    """Return the first day of the month for a :func:`month_index` value."""
    return F.add_months(F.lit(_EPOCH), index)
