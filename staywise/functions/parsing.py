"""Strict parsers for client-supplied id and timestamp strings. Invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions import ColumnOrName, as_column

# Accepted formats. Each pattern must match the entire untrimmed string.
ISO_TIME = (
    r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
EPOCH_MILLIS = r"\A\d{1,13}\z"
INTEGER = r"\A-?\d+\z"
DECIMAL_NUMBER = r"\A-?\d+(?:\.\d+)?\z"


def event_time(text: ColumnOrName) -> Column:
    """Parse an ISO date, ISO timestamp or epoch milliseconds. Values without an offset are treated as UTC."""
    text = as_column(text)
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    with_offset = (
        F.when(
            F.octet_length(text) == len("yyyy-MM-dd"),
            F.concat(text, F.lit("T00:00:00Z")),
        )
        .when(has_offset, text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(text.rlike(ISO_TIME), with_offset.try_cast("timestamp")).when(
        text.rlike(EPOCH_MILLIS), F.timestamp_millis(text.try_cast("long"))
    )


def whole_number(text: ColumnOrName) -> Column:
    """Parse a 64-bit id, truncating any fractional part: '007' and '7.0' both become 7."""
    return F.when(
        as_column(text).rlike(DECIMAL_NUMBER),
        F.substring_index(text, ".", 1).try_cast("long"),
    )
