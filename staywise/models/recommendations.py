"""Recommend unused product features to each account using item-based collaborative filtering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.functions.arithmetic import safe_divide
from staywise.models.training import report
from staywise.operators.rows import union_tables
from staywise.operators.sets import set_overlaps
from staywise.plans.activity.log import with_customer, with_feature, with_time
from staywise.session import run_concurrently, get_shuffle_partitions
from staywise.sources.files import write_table
from staywise.sources.scratch import materialize, resolve_output_folder
from staywise.sources.snapshot import read_validated_tables
from staywise.vocabulary import ONBOARDING_STAGES

# Usage before this date is training data; usage on or after it is held out for evaluation.
DEFAULT_CUTOFF = date(2025, 1, 1)


def summarize_feature_usage(logs: DataFrame, cutoff: date) -> DataFrame:
    """Return ``used_before`` and ``used_after`` flags per customer and feature, excluding onboarding stages."""
    before_cutoff = F.col("event_date") < cutoff
    return (
        with_time(
            with_customer(
                with_feature(logs).filter(~F.col("feature").isin(*ONBOARDING_STAGES))
            )
        )
        .groupBy("customer_id", "feature")
        .agg(
            F.bool_or(before_cutoff).alias("used_before"),
            F.bool_or(~before_cutoff).alias("used_after"),
        )
    )


def compute_feature_affinities(history: DataFrame) -> DataFrame:
    """Compute each ordered pair's ``affinity``: the fraction of ``feature``'s customers who use ``candidate``."""
    overlaps = set_overlaps(history, "feature", "customer_id")
    directed_pairs = (
        overlaps.select(
            F.col(f"feature_{source}").alias("feature"),
            F.col(f"feature_{target}").alias("candidate"),
            # Decimal sums are order-independent, so ties between scores are deterministic.
            safe_divide("shared", f"size_{source}")
            .cast("decimal(8,7)")
            .alias("affinity"),
            F.col(f"size_{target}").alias("popularity"),
        )
        for source, target in ((1, 2), (2, 1))
    )
    return union_tables(directed_pairs)


def rank_unused_features(history: DataFrame, affinities: DataFrame) -> DataFrame:
    """Rank each customer's unused features by ``score``, their mean affinity to the features it uses.

    ``position`` is the rank by score and ``popular_position`` is the baseline rank by customer count.
    Work per customer is bounded by the feature catalogue size and needs no shuffle after repartitioning.
    """
    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), F.desc("popularity"), "candidate"
    )
    popularity_window = Window.partitionBy("customer_id").orderBy(
        F.desc("popularity"), "candidate"
    )
    # The join fans out, so set the partition count to stop Spark from coalescing small partitions before it.
    return (
        history.repartition(get_shuffle_partitions(history.sparkSession), "customer_id")
        .join(affinities, "feature")
        .groupBy("customer_id", "candidate", "popularity")
        .agg(
            F.avg("affinity").cast("double").alias("score"),
            F.bool_or(F.expr("feature = candidate")).alias("is_used"),
        )
        .filter("NOT is_used")
        .select(
            "customer_id",
            F.row_number().over(score_window).alias("position"),
            F.col("candidate").alias("feature"),
            "score",
            F.row_number().over(popularity_window).alias("popular_position"),
        )
    )


def run_feature_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    count: int = 3,
) -> DataFrame:
    """Write each account's top feature recommendations and report hits against a popularity baseline."""
    usage = materialize(
        summarize_feature_usage(
            *read_validated_tables(spark, data_dir, "user_activity_logs"), cutoff
        )
    )
    history = usage.filter("used_before").select("customer_id", "feature")
    is_recommended = F.col("position") <= count
    is_popular = F.col("popular_position") <= count
    affinities = materialize(compute_feature_affinities(history))
    ranked = materialize(
        rank_unused_features(history, affinities).filter(is_recommended | is_popular)
    )
    hits = ranked.join(
        usage.filter("used_after AND NOT used_before"),
        ["customer_id", "feature"],
        "left_semi",
    ).agg(
        F.count_if(is_recommended).alias("hits"),
        F.count_if(is_popular).alias("hits_of_most_used"),
    )
    folder = resolve_output_folder(spark, output_dir)
    recommendations, _ = run_concurrently(
        spark,
        [
            lambda: write_table(
                ranked.filter(is_recommended).drop("popular_position"),
                f"{folder}/feature_recommendations",
            ),
            lambda: report(hits, f"{folder}/recommendation_quality"),
        ],
    )
    return recommendations
