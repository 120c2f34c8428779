"""Session metrics per ISO week."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.arithmetic import finite, coalesce_zero, safe_divide
from staywise.functions.utc import iso_year_and_week, week_start
from staywise.operators.quantiles import exact_quantiles
from staywise.operators.skew import run_with_skew_handling
from staywise.plans.activity.log import (
    read_activity,
    with_customer,
    with_time,
    with_user,
)
from staywise.vocabulary import QUARTILES

WEEK_KEYS = ["customer_id", "monday"]
PERCENTILES = tuple(QUARTILES.values())


def weekly_sessions(
    logs: DataFrame, percentiles: Sequence[float] = PERCENTILES
) -> DataFrame:
    """Compute session counts and exact duration percentiles (0 if no durations) per customer and week.

    Percentiles are given as fractions and determine the column names: 0.25 becomes ``p25`` and 0.995 ``p99_5``.
    """
    customer_logs = with_customer(logs)
    summarize = partial(summarize_weeks, percentiles=percentiles)
    return run_with_skew_handling(
        summarize,
        "customer_id",
        extract_weekly_session_durations(customer_logs),
        counted_on=[customer_logs],
    )


def extract_weekly_session_durations(customer_logs: DataFrame) -> DataFrame:
    """Select the weekly summary inputs, ``customer_id, monday, duration``, from rows with a valid timestamp."""
    return with_time(customer_logs).select(
        "customer_id",
        week_start("event_date").alias("monday"),
        finite("session_duration_sec").alias("duration"),
    )


def summarize_weeks(
    sessions: DataFrame, spread: bool, percentiles: Sequence[float] = PERCENTILES
) -> DataFrame:
    """Aggregate the output of :func:`extract_weekly_session_durations` by customer and week."""
    if not all(0 <= fraction <= 1 for fraction in percentiles):
        raise ValueError("percentiles are fractions from 0 to 1")
    quantiles = {
        f"p{100 * fraction:g}".replace(".", "_"): fraction for fraction in percentiles
    }
    return exact_quantiles(
        sessions, WEEK_KEYS, "duration", quantiles, spread=spread
    ).select(
        "customer_id",
        *iso_year_and_week("monday"),
        F.col("rows").alias("sessions"),
        *(coalesce_zero(name).alias(name) for name in quantiles),
    )


def weekly_sessions_per_user(logs: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum session count per active user for each week."""
    user_counts = (
        with_time(with_user(logs))
        .groupBy(week_start("event_date").alias("monday"), "user_id")
        .count()
    )
    # The median buffers one counter per distinct count, and n sessions yield fewer than sqrt(2n) distinct counts.
    weekly_stats = user_counts.groupBy("monday").agg(
        F.count("*").alias("users"),
        F.sum("count").alias("sessions"),
        F.median("count").alias("median_sessions"),
        F.max("count").alias("max_sessions"),
    )
    return weekly_stats.select(
        *iso_year_and_week("monday"),
        "users",
        "sessions",
        safe_divide("sessions", "users").alias("avg_sessions"),
        "median_sessions",
        "max_sessions",
    )


def run_weekly_sessions(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[float] = PERCENTILES,
    normalized_log: str | None = None,
) -> DataFrame:
    """Report session counts and duration percentiles (quartiles by default) per customer and ISO week."""
    return weekly_sessions(read_activity(spark, data_dir, normalized_log), percentiles)


def run_weekly_sessions_per_user(
    spark: SparkSession, data_dir: str, normalized_log: str | None = None
) -> DataFrame:
    """Report mean, median and maximum sessions per active user in each ISO week."""
    return weekly_sessions_per_user(read_activity(spark, data_dir, normalized_log))
