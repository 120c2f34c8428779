"""Clean raw product events and audit the resulting changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.parsing import event_time
from staywise.operators.rows import ensure_columns
from staywise.sources.snapshot import read_table, read_tables
from staywise.vocabulary import MAX_SESSION_SECONDS

CLEAN_COLUMNS = [
    "user_id",
    "customer_id",
    "event_type",
    "timestamp",
    "session_duration",
]

_RAW_COLUMNS = {
    "user_id": "bigint",
    "customer_id": "string",
    "event_type": "string",
    "raw_timestamp": "string",
    "session_duration": "double",
}


def clean_events(
    events: DataFrame, max_seconds: float = MAX_SESSION_SECONDS
) -> DataFrame:
    """Parse timestamps, fill missing durations with 0, drop outliers and return distinct ``CLEAN_COLUMNS`` rows.

    Events that differ only in a dropped field or in timestamp format are deduplicated. Missing input
    columns are treated as null. Rows with unparseable timestamps or negative durations are kept.
    """
    return filter_valid_events(events, max_seconds).dropDuplicates()


def filter_valid_events(
    events: DataFrame, max_seconds: float = MAX_SESSION_SECONDS
) -> DataFrame:
    """Apply every step of :func:`clean_events` except deduplication, avoiding a shuffle."""
    return (
        _conform_to_schema(events)
        .select(*CLEAN_COLUMNS)
        .filter(F.col("session_duration") < max_seconds)
    )


def event_cleaning_audit(
    events: DataFrame, max_seconds: float = MAX_SESSION_SECONDS
) -> DataFrame:
    """Count the raw rows that :func:`clean_events` fills, deduplicates, drops and keeps per event type."""
    deduplicated = (
        _conform_to_schema(events)
        .groupBy(*CLEAN_COLUMNS)
        .agg(F.count("*").alias("copies"), F.count_if("was_filled").alias("filled"))
    )
    is_valid = F.col("session_duration") < max_seconds
    return deduplicated.groupBy("event_type").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum("filled").alias("filled_durations"),
        F.sum(F.when(F.col("timestamp").isNull(), F.col("copies")).otherwise(0)).alias(
            "unreadable_times"
        ),
        F.sum(F.col("copies") - 1).alias("duplicates_removed"),
        F.count_if(~is_valid).alias("outliers_removed"),
        F.count_if(is_valid).alias("kept_rows"),
    )


def _conform_to_schema(events: DataFrame) -> DataFrame:
    duration = F.col("session_duration")
    is_missing = duration.isNull() | F.isnan(duration)
    return ensure_columns(events, _RAW_COLUMNS).select(
        "user_id",
        "customer_id",
        "event_type",
        event_time("raw_timestamp").alias("timestamp"),
        F.when(is_missing, 0.0).otherwise(duration).alias("session_duration"),
        is_missing.alias("was_filled"),
    )


def customer_text() -> Column:
    """Cast an account's ``customer_id`` to a string to match the join key on events."""
    return F.col("customer_id").cast("string").alias("customer_id")


def read_accounts_and_events(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return a snapshot's customers, subscriptions and cleaned events for the engagement analyses."""
    customers, subscriptions, events = read_tables(
        spark, data_dir, "customers", "subscriptions", "product_events"
    )
    return [customers, subscriptions, clean_events(events)]


def run_clean_product_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform product events to the five-column schema and remove duplicates and outliers."""
    return clean_events(read_table(spark, data_dir, "product_events"))


def run_event_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw product events each cleaning step affects, by event type."""
    return event_cleaning_audit(read_table(spark, data_dir, "product_events"))
