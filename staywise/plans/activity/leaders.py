"""Top customers and users by event count, using the plan tier recorded on each log row."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.plans.activity.log import read_activity, raw_customer_id, with_user
from staywise.vocabulary import FREE_TIER

DEFAULT_TOP_K = 20


def engagement_scores(logs: DataFrame, tier: str = FREE_TIER) -> DataFrame:
    """Count a tier's events per raw ``customer_id``. '7' and '7.0' are distinct keys, and null is its own group."""
    tier_logs = logs.filter(F.col("plan_tier") == tier)
    return tier_logs.groupBy(raw_customer_id(logs)).agg(
        F.count("*").alias("engagement_score")
    )


def get_top_scores(scores: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` rows of :func:`engagement_scores`, breaking ties by ID in lexicographic order."""
    return scores.orderBy(
        F.desc("engagement_score"), F.asc_nulls_last("customer_id")
    ).limit(k)


def top_engaged_customers(
    logs: DataFrame, tier: str = FREE_TIER, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return a tier's top ``k`` customers by event count. On the free tier, these are the upsell leads."""
    return get_top_scores(engagement_scores(logs, tier), k)


def top_engaged_users_per_tier(logs: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` users by event count in each tier."""
    rank_window = Window.partitionBy("plan_tier").orderBy(
        F.desc("engagement_score"), "user_id"
    )
    # Spark applies the rank limit in every task before the shuffle, so no task has to receive an entire tier.
    return (
        with_user(logs)
        .filter("plan_tier IS NOT NULL")
        .groupBy("plan_tier", "user_id")
        .agg(F.count("*").alias("engagement_score"))
        .select(
            "plan_tier",
            F.row_number().over(rank_window).alias("rank_in_tier"),
            "user_id",
            "engagement_score",
        )
        .filter(F.col("rank_in_tier") <= k)
    )


def run_top_engaged_free_customers(
    spark: SparkSession,
    data_dir: str,
    tier: str = FREE_TIER,
    length: int = DEFAULT_TOP_K,
    normalized_log: str | None = None,
) -> DataFrame:
    """Report the customers with the most events (by default, the top 20 on the free tier)."""
    return top_engaged_customers(
        read_activity(spark, data_dir, normalized_log), tier, length
    )


def run_top_engaged_users_per_tier(
    spark: SparkSession,
    data_dir: str,
    length: int = DEFAULT_TOP_K,
    normalized_log: str | None = None,
) -> DataFrame:
    """Report the most active users in each tier (by default, the top 20)."""
    return top_engaged_users_per_tier(
        read_activity(spark, data_dir, normalized_log), length
    )
