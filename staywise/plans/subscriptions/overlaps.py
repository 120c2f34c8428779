"""Detection of overlapping subscriptions for the same customer, which inflate metrics in other reports."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.operators.pairs import suffix_columns
from staywise.operators.skew import balanced_join
from staywise.sources.snapshot import read_table
from staywise.vocabulary import DEFAULT_AS_OF

_BUCKET_DAYS = 32


def find_overlapping_subscriptions(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Find each pair of a customer's subscriptions that overlap by at least one day, up to ``as_of``.

    Two intervals overlap if one starts within the other. A bucketed range join therefore compares each
    interval only with those starting in a bucket it touches, so cost scales with the number of overlaps.
    """
    intervals = subscriptions.select(
        "customer_id",
        F.col("subscription_id").alias("id"),
        F.col("start_date").alias("start"),
        F.least("end_date", F.lit(as_of + timedelta(days=1))).alias("stop"),
    ).filter("customer_id IS NOT NULL AND start < stop")
    covered_buckets = intervals.withColumn(
        "period",
        F.explode(F.sequence(_period(F.col("start")), _period(F.col("stop") - 1))),
    )
    start_buckets = intervals.withColumn("period", _period(F.col("start")))
    join_keys = ["customer_id", "period"]
    return (
        balanced_join(
            suffix_columns(covered_buckets, 1, join_keys),
            suffix_columns(start_buckets, 2, join_keys),
            join_keys,
        )
        .filter(
            "start_2 < stop_1 AND (start_1 < start_2 OR (start_1 = start_2 AND id_1 < id_2))"
        )
        .select(
            "customer_id",
            F.least("id_1", "id_2").alias("subscription_1"),
            F.greatest("id_1", "id_2").alias("subscription_2"),
            F.col("start_2").alias("first_day"),
            F.datediff(F.least("stop_1", "stop_2"), "start_2").alias("overlap_days"),
        )
    )


def _period(date_col: Column) -> Column:
    return F.floor(F.unix_date(date_col) / _BUCKET_DAYS)


def run_overlapping_subscriptions(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report pairs of overlapping subscriptions for each customer."""
    return find_overlapping_subscriptions(
        read_table(spark, data_dir, "subscriptions"), as_of
    )
