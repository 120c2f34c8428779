"""Feature adoption trends and audience overlap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.functions.arithmetic import safe_divide
from staywise.functions.text import null_if_empty
from staywise.operators.sets import set_overlaps
from staywise.plans.activity.log import (
    read_activity,
    with_customer,
    with_feature,
    with_time,
    with_user,
)


def feature_adoption_trend(logs: DataFrame) -> DataFrame:
    """Compute monthly customer counts, new and cumulative adopters, and adoption rate per feature.

    The adoption rate is relative to all active customers, including those whose events have no feature.
    """
    usage = with_time(with_customer(logs)).select(
        "customer_id",
        null_if_empty("event_type").alias("feature"),
        F.trunc("event_date", "month").alias("month"),
    )
    # After deduplication a customer has at most one row per feature and month, so partitioning by customer is safe.
    is_first_use = (
        F.row_number().over(
            Window.partitionBy("customer_id", "feature").orderBy("month")
        )
        == 1
    )
    is_first_in_month = (
        F.row_number().over(
            Window.partitionBy("customer_id", "month").orderBy("feature")
        )
        == 1
    )
    monthly_counts = (
        usage.distinct()
        .repartition("customer_id")
        .withColumns({"first_use": is_first_use, "first_in_month": is_first_in_month})
        .groupBy("feature", "month")
        .agg(
            F.count("*").alias("using_customers"),
            F.count_if("first_use").alias("new_adopters"),
            F.count_if("first_in_month").alias("active_customers"),
        )
    )
    return monthly_counts.select(
        "feature",
        "month",
        "using_customers",
        "new_adopters",
        F.sum("new_adopters")
        .over(Window.partitionBy("feature").orderBy("month"))
        .alias("cumulative_adopters"),
        safe_divide(
            "using_customers",
            F.sum("active_customers").over(Window.partitionBy("month")),
        ).alias("adoption_rate"),
    ).filter("feature IS NOT NULL")


def feature_audience_overlap(logs: DataFrame) -> DataFrame:
    """Compute user intersection size, union size and Jaccard similarity per feature pair, including disjoint pairs."""
    return (
        set_overlaps(with_user(with_feature(logs)), "feature", "user_id")
        .filter("feature_1 != feature_2")
        .selectExpr(
            "feature_1",
            "feature_2",
            "shared AS users_both",
            "size_1 + size_2 - shared AS users_either",
        )
        .withColumn("jaccard", safe_divide("users_both", "users_either"))
    )


def run_feature_adoption_trend(
    spark: SparkSession, data_dir: str, normalized_log: str | None = None
) -> DataFrame:
    """Report monthly adoption of each feature among active customers."""
    return feature_adoption_trend(read_activity(spark, data_dir, normalized_log))


def run_feature_audience_overlap(
    spark: SparkSession, data_dir: str, normalized_log: str | None = None
) -> DataFrame:
    """Report user overlap for each pair of features."""
    return feature_audience_overlap(read_activity(spark, data_dir, normalized_log))
