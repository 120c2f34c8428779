"""Job that cleans and merges customer data, runs the churn test, segments customers and exports CSV."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staywise.functions.arithmetic import coalesce_zero
from staywise.operators.rows import union_tables
from staywise.plans.engagement.churn_tests import SIGNIFICANCE_LEVEL, feature_churn_test
from staywise.plans.engagement.cleaning import clean_events
from staywise.plans.engagement.merge import (
    ACCOUNT_SCHEMA,
    account_rows,
    event_totals,
    merge_customer_events,
    subscription_counts,
    with_usage,
)
from staywise.plans.engagement.segments import SEGMENT_COLUMNS, with_segment
from staywise.session import run_concurrently
from staywise.sources.files import write_csv, write_table
from staywise.sources.scratch import materialize, resolve_output_folder
from staywise.sources.snapshot import read_validated_tables
from staywise.vocabulary import KEY_FEATURE, SEGMENTS

log = logging.getLogger(__name__)

_SEGMENT_COUNTS = dict(
    zip(("low_customers", "medium_customers", "high_customers"), SEGMENTS, strict=True)
)


def wrangle_customer_data(
    accounts: DataFrame,
    events: DataFrame,
    base_dir: str,
    feature: str = KEY_FEATURE,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Write ``merged_customer_data`` and ``customer_segments`` as CSV, and return a one-row summary.

    The summary contains the row counts after loading, cleaning and merging, the segment sizes and the churn
    test result. Output counts reflect the rows actually written. The summary is saved as ``run_summary``.
    """
    clean_df = materialize(clean_events(events))

    def write_merged() -> list[DataFrame]:
        observation = Observation()
        merged_df = merge_customer_events(accounts, clean_df, feature).observe(
            observation, F.count("*").alias("rows")
        )
        write_csv(merged_df, f"{base_dir}/merged_customer_data")
        merged_count = F.lit(observation.get["rows"]).cast("long")
        return [
            events.agg(
                F.count("*").alias("event_rows"), merged_count.alias("merged_rows")
            )
        ]

    def write_segments() -> list[DataFrame]:
        usage_df = with_segment(
            with_usage(subscription_counts(accounts), event_totals(clean_df, feature))
        )
        segments_df = write_csv(
            usage_df.select(*SEGMENT_COLUMNS), f"{base_dir}/customer_segments"
        )
        count_exprs = (
            F.count_if(F.col("segment") == label).alias(name)
            for name, label in _SEGMENT_COUNTS.items()
        )
        return [
            usage_df.agg(coalesce_zero(F.sum("subscriptions")).alias("account_rows")),
            clean_df.agg(F.count("*").alias("cleaned_rows")),
            segments_df.agg(*count_exprs),
            feature_churn_test(usage_df, alpha).select("p_value", "verdict"),
        ]

    merge_metrics, segment_metrics = run_concurrently(
        accounts.sparkSession, [write_merged, write_segments]
    )
    columns = [
        "account_rows",
        "event_rows",
        "cleaned_rows",
        "merged_rows",
        *_SEGMENT_COUNTS,
        "p_value",
        "verdict",
    ]
    metrics_df = union_tables(merge_metrics + segment_metrics).agg(
        *(F.max(name).alias(name) for name in columns)
    )
    summary_df = write_table(metrics_df, f"{base_dir}/run_summary")
    log.info("wrote %s: %s", base_dir, summary_df.first().asDict())
    return summary_df


def run_customer_wrangling_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account_extract: str | None = None,
    feature: str = KEY_FEATURE,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run cleaning, merging, the churn test and segmentation, and export the merged rows and segments as CSV.

    Accounts are read from the snapshot unless ``account_extract`` points to the output of ``extract_accounts``.
    """
    if account_extract:
        accounts = spark.read.schema(ACCOUNT_SCHEMA).parquet(account_extract)
    else:
        accounts = account_rows(
            *read_validated_tables(spark, data_dir, "customers", "subscriptions")
        )
    (events,) = read_validated_tables(spark, data_dir, "product_events")
    return wrangle_customer_data(
        accounts, events, resolve_output_folder(spark, output_dir), feature, alpha
    )
