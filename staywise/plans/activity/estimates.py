"""Sketch-based estimates whose shuffle size does not grow with the number of users or customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.plans.activity.leaders import DEFAULT_TOP_K
from staywise.plans.activity.log import (
    read_activity,
    with_customer,
    with_time,
    with_user,
)
from staywise.plans.activity.retention import (
    ACTIVE_USER_WINDOW_DAYS,
    extract_feature_usage,
)
from staywise.sources.scratch import materialize

# HyperLogLog with 2^14 buckets takes at most 16 KB and has a standard error of 0.8%.
HLL_BITS = 14

# With this many counters, the frequent-items sketch's error is below 0.003% of its input row count.
TRACKED_CUSTOMERS = 90_000

# Each tier's customers are sharded across this many sketches so that merging runs in parallel.
_SKETCHES_PER_TIER = 16

# A saturated sketch may miss a customer whose count is at most this factor times (input rows / counters).
_SKETCH_ERROR_FACTOR = 6


def approx_feature_active_users(logs: DataFrame) -> DataFrame:
    """Return exact event counts and approximate distinct user counts per feature and month."""
    return (
        extract_feature_usage(logs)
        .groupBy("feature", F.trunc("event_date", "month").alias("month"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_BITS)).alias(
                "approx_users"
            ),
        )
    )


def daily_user_sketches(logs: DataFrame) -> DataFrame:
    """Return ``event_date, users``, where ``users`` is a mergeable HyperLogLog sketch of that day's users."""
    return (
        with_time(with_user(logs))
        .groupBy("event_date")
        .agg(F.hll_sketch_agg("user_id", HLL_BITS).alias("users"))
    )


def approx_rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, 7-day and 30-day active users using only the output of :func:`daily_user_sketches`."""
    day_offsets = F.explode(
        F.sequence(F.lit(0), F.lit(max(ACTIVE_USER_WINDOW_DAYS.values()) - 1))
    )
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("users")))
        ).alias(f"approx_{metric}")
        for metric, days in ACTIVE_USER_WINDOW_DAYS.items()
    )
    return (
        sketches.withColumn("age", day_offsets)
        .withColumn("event_date", F.date_add("event_date", "age"))
        .join(sketches, "event_date", "left_semi")
        .groupBy("event_date")
        .agg(*estimates)
    )


def approx_top_engaged_customers(
    logs: DataFrame, k: int = DEFAULT_TOP_K, tracked: int = TRACKED_CUSTOMERS
) -> DataFrame:
    """Estimate each tier's top ``k`` customers by event count, using a fixed number of counters per tier.

    A sketch reports only customers whose count exceeds its error bound. If a tier's distribution is so
    uniform that fewer than ``k`` customers exceed that bound, the tier falls back to exact counts.
    """
    events = (
        with_customer(logs)
        .filter("plan_tier IS NOT NULL")
        .select("plan_tier", "customer_id")
    )
    sketches = materialize(
        events.groupBy(
            "plan_tier",
            F.pmod(F.hash("customer_id"), F.lit(_SKETCHES_PER_TIER)).alias("sketch"),
        ).agg(
            F.call_function(
                "approx_top_k", F.col("customer_id"), F.lit(k), F.lit(tracked)
            ).alias("leaders"),
            F.when(
                F.count("*") > tracked, F.count("*") * _SKETCH_ERROR_FACTOR / tracked
            )
            .otherwise(0)
            .alias("unnoticed"),
        )
    )
    tier_error_bound = F.max("unnoticed").over(Window.partitionBy("plan_tier"))
    sketch_top_k = sketches.withColumn("unnoticed", tier_error_bound).select(
        "plan_tier",
        "unnoticed",
        F.inline_outer("leaders").alias("customer_id", "approx_events"),
    )
    heavy_hitter_count = F.count_if(F.col("approx_events") > F.col("unnoticed")).alias(
        "outstanding"
    )
    fallback_tiers = (
        sketch_top_k.filter("unnoticed > 0")
        .groupBy("plan_tier")
        .agg(heavy_hitter_count)
        .filter(F.col("outstanding") < k)
    )

    candidates = sketch_top_k.drop("unnoticed")
    if not fallback_tiers.isEmpty():
        fallback_tiers = materialize(fallback_tiers)
        exact_counts = events.groupBy("plan_tier", "customer_id").agg(
            F.count("*").alias("approx_events")
        )
        fallback_counts = exact_counts.join(fallback_tiers, "plan_tier").drop(
            "outstanding"
        )
        candidates = candidates.join(
            fallback_tiers, "plan_tier", "left_anti"
        ).unionByName(fallback_counts)

    rank_window = Window.partitionBy("plan_tier").orderBy(
        F.desc("approx_events"), "customer_id"
    )
    return candidates.select(
        "plan_tier",
        F.row_number().over(rank_window).alias("position"),
        "customer_id",
        "approx_events",
    ).filter(F.col("position") <= k)


def run_approx_feature_active_users(
    spark: SparkSession, data_dir: str, normalized_log: str | None = None
) -> DataFrame:
    """Estimate monthly active users per feature."""
    return approx_feature_active_users(read_activity(spark, data_dir, normalized_log))


def run_approx_top_engaged_customers(
    spark: SparkSession, data_dir: str, normalized_log: str | None = None
) -> DataFrame:
    """Estimate each tier's top 20 customers by event count in bounded memory."""
    return approx_top_engaged_customers(read_activity(spark, data_dir, normalized_log))
