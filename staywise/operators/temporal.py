"""Temporal joins that union and sort both sides into one timeline per key instead of pairing rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.functions.utc import DAY_SECONDS
from staywise.operators.rows import union_tables
from staywise.operators.windows import latest, with_window_columns, running_sum


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    valid_from_col: str,
    *,
    ties: Sequence[str] = (),
    strict: bool = False,
    spread: bool,
) -> DataFrame:
    """Join each row to its key's latest version with ``valid_from_col`` at or before ``time_col``.

    Version columns are null if no version matches. With ``strict``, the version must be strictly earlier
    than the row. Versions with the same timestamp are resolved by the highest ``ties`` values. Rows and
    versions with a null key or timestamp are dropped. The inputs must share no column name except ``key``.
    """
    version_columns = [name for name in versions.columns if name != key]
    query_rows = df.dropna(subset=[key, time_col]).withColumn("_turn", F.lit(0))
    version_rows = versions.dropna(subset=[key, valid_from_col]).select(
        key,
        F.col(valid_from_col).alias(time_col),
        F.lit(1 if strict else -1).alias("_turn"),
        F.struct(*version_columns).alias("_version"),
    )
    order_by = [time_col, "_turn", *(F.col("_version")[name] for name in ties)]
    timeline = with_window_columns(
        union_tables([query_rows, version_rows]),
        [key],
        order_by,
        {"_held": latest("_version")},
        spread=spread,
    )
    return timeline.filter("_turn = 0").select(*df.columns, "_held.*")


def with_trailing_count(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    event_time_col: str,
    *,
    days: int,
    name: str,
    spread: bool,
) -> DataFrame:
    """Add a count of the key's events in the trailing ``days`` up to ``time_col``, both bounds inclusive.

    Each event increments a running sum at its timestamp and decrements it just after ``days`` have
    passed, so the cost is linear even for keys with many rows and many events. Rows with a null key or
    timestamp are dropped.
    """
    events = events.dropna(subset=[key, event_time_col])
    if spread:
        events = events.groupBy(key, event_time_col).agg(F.count("*").alias("_events"))
    weight = F.col("_events") if spread else F.lit(1)

    def build_delta(delay_days: int, sign: int) -> Column:
        micros = F.unix_micros(event_time_col) + delay_days * DAY_SECONDS * 1_000_000
        return F.struct(micros.alias("_micros"), (weight * sign).alias("_step"))

    deltas = events.select(
        key, F.inline(F.array(build_delta(0, 1), build_delta(days, -1)))
    )
    query_rows = df.dropna(subset=[key, time_col]).withColumns(
        {"_micros": F.unix_micros(time_col), "_step": F.lit(0)}
    )
    timeline = with_window_columns(
        union_tables([query_rows, deltas]),
        [key],
        ["_micros", F.desc("_step")],
        {name: running_sum("_step")},
        spread=spread,
    )
    return timeline.filter("_step = 0").select(*df.columns, name)


def fill_periods(
    df: DataFrame, keys: Sequence[str], period_col: str, through: Column | None = None
) -> DataFrame:
    """Fill gaps in each key's series of numbered periods with rows whose other columns are 0.

    ``df`` must have one row per key and period, so a series is bounded by the number of calendar periods.
    Each series runs from its first period to ``through``, or to its last period if ``through`` is omitted.
    """
    if through is not None:
        df = df.filter(F.col(period_col) <= through)
    gap_end = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col)) - 1
    spans = df.withColumn(
        "_until", F.coalesce(gap_end, period_col if through is None else through)
    )
    filled = spans.withColumn("_period", F.explode(F.sequence(period_col, "_until")))
    value_columns = [name for name in df.columns if name not in (*keys, period_col)]
    is_original_row = F.col("_period") == F.col(period_col)
    return filled.select(
        *keys,
        F.col("_period").alias(period_col),
        *(
            F.coalesce(F.when(is_original_row, F.col(name)), F.lit(0)).alias(name)
            for name in value_columns
        ),
    )
