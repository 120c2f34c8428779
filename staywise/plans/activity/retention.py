"""Active user and retention metrics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.functions.arithmetic import safe_divide
from staywise.functions.utc import week_start
from staywise.plans.activity.log import (
    collect_active_periods,
    read_activity,
    with_feature,
    with_time,
    with_user,
)
from staywise.vocabulary import DEFAULT_AS_OF

# A user who returns within this many days counts as retained.
RETENTION_DAYS = 7

# Trailing window length in days for each active user metric.
ACTIVE_USER_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}

MASK_KEYS = ["feature", "user_id", "first_day"]
_MASK_DAYS = 64


def extract_feature_usage(logs: DataFrame) -> DataFrame:
    """Return ``feature, user_id, event_date`` for rows where all three are present."""
    return with_time(with_user(with_feature(logs))).select(
        "feature", "user_id", "event_date"
    )


def feature_retention(logs: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """Count each feature's daily active users and those who use it again within ``days`` (at most 63).

    The most recent dates are included even though their retention window is incomplete.
    """
    return count_retained_users(day_masks(extract_feature_usage(logs), days), days)


def day_masks(usage: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """Return ``feature, user_id, first_day, mask``, where bit i marks activity i days after ``first_day``.

    Consecutive bitmasks overlap by ``days``, so a date and its full retention window fit in one mask.
    The bitwise OR deduplicates before the shuffle and avoids sorting and pairwise date comparisons.
    """
    if not 0 < days < _MASK_DAYS:
        raise ValueError(
            f"the retention horizon must be 1 to {_MASK_DAYS - 1} days, not {days}"
        )
    stride = _MASK_DAYS - days
    epoch_day = F.unix_date("event_date")
    mask_starts = F.sequence(
        epoch_day - days - F.pmod(epoch_day - days, stride), epoch_day, F.lit(stride)
    )
    return (
        usage.withColumn("start", F.explode(mask_starts))
        .groupBy(
            "feature", "user_id", F.date_from_unix_date("start").alias("first_day")
        )
        .agg(
            F.expr("bit_or(shiftleft(1L, unix_date(event_date) - start))").alias("mask")
        )
    )


def count_retained_users(
    masks: DataFrame, days: int = RETENTION_DAYS, weight: Column | int = 1
) -> DataFrame:
    """Count daily active and retained users from :func:`day_masks` output, weighting each mask by ``weight``."""
    is_retained = F.expr(f"shiftrightunsigned(mask, bit + 1) & {2**days - 1} != 0")
    return (
        masks.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(_MASK_DAYS - days - 1)))
        )
        .filter(F.bit_get("mask", "bit") == 1)
        .groupBy("feature", F.date_add("first_day", "bit").alias("date"))
        .agg(
            F.sum(F.lit(weight)).alias("dau"),
            F.sum(is_retained.cast("int") * weight).alias(f"retention_{days}d"),
        )
        .withColumn("date", F.col("date").cast("string"))
    )


def first_use_retention(
    logs: DataFrame, as_of: date, days: int = RETENTION_DAYS
) -> DataFrame:
    """Compute the share of each feature's users who return within ``days`` of first use.

    Users whose retention window extends past ``as_of`` are not eligible.
    """
    first_date = F.get("periods", 0)
    second_date = F.get("periods", 1)
    is_eligible = first_date <= as_of - timedelta(days=days)
    return (
        collect_active_periods(
            extract_feature_usage(logs), ["feature", "user_id"], F.col("event_date")
        )
        .groupBy("feature")
        .agg(
            F.count("*").alias("users"),
            F.count_if(is_eligible).alias("eligible_users"),
            F.count_if(
                is_eligible & (F.datediff(second_date, first_date) <= days)
            ).alias("retained_users"),
        )
        .withColumn("retention_rate", safe_divide("retained_users", "eligible_users"))
    )


def activity_cohort_retention(logs: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by their first active week."""
    cohort_counts = (
        collect_active_periods(
            with_time(with_user(logs)), ["user_id"], week_start("event_date")
        )
        .select(
            F.get("periods", 0).alias("cohort_week"),
            F.explode("periods").alias("monday"),
        )
        .groupBy(
            "cohort_week",
            (F.datediff("monday", "cohort_week") / 7).cast("int").alias("age_weeks"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    cohort_size = F.first("active_users").over(
        Window.partitionBy("cohort_week").orderBy("age_weeks")
    )
    return cohort_counts.select(
        "cohort_week", "age_weeks", cohort_size.alias("cohort_size"), "active_users"
    ).withColumn("retention_rate", safe_divide("active_users", "cohort_size"))


def rolling_active_users(logs: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active user counts for each date with activity.

    Each visit opens an interval that ends after the window length or at the user's next visit, whichever
    is first. A user's intervals never overlap, so a running sum of +1/-1 deltas gives the distinct count.
    """

    def build_delta(metric: str, day: Column, sign: int) -> Column:
        return F.struct(
            F.lit(metric).alias("span"),
            day.alias("event_date"),
            (F.col("count") * sign).alias("step"),
        )

    deltas = []
    for metric, days in ACTIVE_USER_WINDOW_DAYS.items():
        deltas.append(build_delta(metric, F.col("event_date"), 1))
        deltas.append(
            build_delta(
                metric, F.date_add("event_date", F.least("gap", F.lit(days))), -1
            )
        )
    days_to_next = F.datediff(F.get("periods", F.col("visit") + 1), "event_date")
    daily_deltas = (
        collect_active_periods(
            with_time(with_user(logs)), ["user_id"], F.col("event_date")
        )
        .select("periods", F.posexplode("periods").alias("visit", "event_date"))
        .groupBy(
            "event_date",
            F.least(days_to_next, F.lit(max(ACTIVE_USER_WINDOW_DAYS.values()))).alias(
                "gap"
            ),
        )
        .count()
        .select(F.inline(F.array(*deltas)))
        .groupBy("event_date")
        .agg(
            *(
                F.sum(F.when(F.col("span") == metric, F.col("step"))).alias(metric)
                for metric in ACTIVE_USER_WINDOW_DAYS
            )
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("event_date")
    return (
        daily_deltas.select(
            "event_date",
            *(
                F.sum(metric).over(cumulative_window).alias(metric)
                for metric in ACTIVE_USER_WINDOW_DAYS
            ),
        )
        .filter("dau > 0")
        .withColumn("stickiness", safe_divide("dau", "mau"))
    )


def run_feature_retention_7d(
    spark: SparkSession, data_dir: str, normalized_log: str | None = None
) -> DataFrame:
    """Report daily active users per feature and how many return within seven days."""
    return feature_retention(read_activity(spark, data_dir, normalized_log))


def run_first_use_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    normalized_log: str | None = None,
) -> DataFrame:
    """Report the share of users who return to a feature within seven days of first use."""
    return first_use_retention(read_activity(spark, data_dir, normalized_log), as_of)


def run_activity_cohort_retention(
    spark: SparkSession, data_dir: str, normalized_log: str | None = None
) -> DataFrame:
    """Report retention for each weekly user cohort by weeks since first activity."""
    return activity_cohort_retention(read_activity(spark, data_dir, normalized_log))


def run_rolling_active_users(
    spark: SparkSession, data_dir: str, normalized_log: str | None = None
) -> DataFrame:
    """Report exact daily, 7-day and 30-day active user counts, and stickiness (DAU/MAU)."""
    return rolling_active_users(read_activity(spark, data_dir, normalized_log))
