"""Parse customer IDs, user IDs, features and timestamps from the raw activity log.

Legacy clients send ``customerid`` and ``userid`` instead of ``customer_id`` and ``member_id``. Each
analysis validates only the fields it needs, so a row excluded from one may be included in another. All
analyses also accept the output of :func:`normalize_activity`, in which case parsing is skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.parsing import event_time, whole_number
from staywise.functions.utc import utc_day
from staywise.operators.rows import with_non_null_column
from staywise.sources.snapshot import read_table

# Raw values retained in the normalized log alongside the parsed fields.
RAW_LOG_COLUMNS = ["sent_customer_id", "received_at"]

_NORMALIZED_SCHEMA = (
    "log_id bigint, customer_id bigint, user_id bigint, event_time timestamp, event_date date, event_type string,"
    " session_duration_sec double, plan_tier string, problem string, sent_customer_id string, received_at timestamp"
)


def read_activity(
    spark: SparkSession, data_dir: str, normalized_log: str | None = None
) -> DataFrame:
    """Read the saved :func:`normalize_activity` output if its path is given, otherwise the snapshot's raw log."""
    if normalized_log:
        return spark.read.schema(_NORMALIZED_SCHEMA).parquet(normalized_log)
    return read_table(spark, data_dir, "user_activity_logs")


def raw_customer_id(logs: DataFrame) -> Column:
    """Return the unparsed ``customer_id`` string sent by the client."""
    return F.col("sent_customer_id" if _is_normalized(logs) else "customer_id").alias(
        "customer_id"
    )


def parse_customer_id() -> Column:
    """Parse the first non-null customer ID field as an integer, returning null if it is malformed."""
    return whole_number(F.coalesce("customer_id", "customerid"))


def parse_user_id() -> Column:
    """Return the first non-null user ID field, mapping 0 (anonymous visitor) to null."""
    return F.nullif(F.coalesce("member_id", "userid"), F.lit(0))


def with_customer(logs: DataFrame) -> DataFrame:
    """Return rows with a valid ``customer_id``, parsed as an integer."""
    if _is_normalized(logs):
        return logs.filter("customer_id IS NOT NULL")
    return with_non_null_column(logs, "customer_id", parse_customer_id())


def with_user(logs: DataFrame) -> DataFrame:
    """Return rows with an identified user, adding ``user_id`` if needed."""
    parsed = (
        logs if _is_normalized(logs) else logs.withColumn("user_id", parse_user_id())
    )
    return parsed.filter("user_id IS NOT NULL")


def with_feature(logs: DataFrame) -> DataFrame:
    """Return rows with a non-empty ``event_type``, renamed to ``feature``."""
    return logs.filter("event_type != ''").withColumnRenamed("event_type", "feature")


def with_time(logs: DataFrame) -> DataFrame:
    """Return rows with a valid timestamp, adding ``event_time`` and its UTC ``event_date`` if needed."""
    if _is_normalized(logs):
        return logs.filter("event_date IS NOT NULL")
    parsed = with_non_null_column(logs, "event_time", event_time("raw_timestamp"))
    return parsed.withColumn("event_date", utc_day("event_time"))


def collect_active_periods(
    df: DataFrame, keys: Sequence[str], period: Column
) -> DataFrame:
    """Collect each key's distinct active days, weeks or months into a sorted ``periods`` array.

    Array size is bounded by the number of calendar periods, and values are deduplicated before the only shuffle.
    """
    return df.groupBy(*keys).agg(F.sort_array(F.collect_set(period)).alias("periods"))


def normalize_activity(logs: DataFrame) -> DataFrame:
    """Parse every row's IDs and timestamp, recording its first validation error, if any, in ``problem``."""
    parsed = logs.withColumn("sent_customer_id", F.col("customer_id")).withColumns(
        {
            "customer_id": parse_customer_id(),
            "user_id": parse_user_id(),
            "event_time": event_time("raw_timestamp"),
        }
    )
    return parsed.select(
        "log_id",
        "customer_id",
        "user_id",
        "event_time",
        utc_day("event_time").alias("event_date"),
        "event_type",
        "session_duration_sec",
        "plan_tier",
        _first_validation_error(
            F.col("event_time"), F.col("customer_id"), F.col("user_id")
        ).alias("problem"),
        *RAW_LOG_COLUMNS,
    )


def get_invalid_rows(logs: DataFrame) -> DataFrame:
    """Return raw rows without a valid timestamp, customer or user, with the validation error in ``problem``."""
    return with_non_null_column(
        logs,
        "problem",
        _first_validation_error(
            event_time("raw_timestamp"), parse_customer_id(), parse_user_id()
        ),
    )


def _is_normalized(logs: DataFrame) -> bool:
    return {"event_time", "problem"} <= set(logs.columns)


def _first_validation_error(
    timestamp: Column, customer_id: Column, user_id: Column
) -> Column:
    return (
        F.when(timestamp.isNull(), "no_time")
        .when(customer_id.isNull(), "no_customer")
        .when(user_id.isNull(), "no_user")
    )
