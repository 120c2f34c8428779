"""Jobs that update tables incrementally by writing only changed rows."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.utc import day_start, utc_day
from staywise.jobs.tables import (
    SegmentsTable,
    SubscriptionsTable,
    UserSketchesTable,
    WeeklySessionsTable,
    load_checksum,
)
from staywise.plans.activity.estimates import approx_rolling_active_users
from staywise.plans.engagement.segments import segment_movements
from staywise.plans.subscriptions.history import subscription_status_history
from staywise.sources.arrivals import ProcessedFileLog
from staywise.sources.files import write_table
from staywise.sources.scratch import resolve_output_folder
from staywise.sources.snapshot import read_validated_tables
from staywise.vocabulary import DEFAULT_AS_OF


def run_weekly_sessions_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert weekly sessions from the activity log, in one batch per quarter of arrival time.

    Subsequent runs reload only the quarters that have new rows, regardless of their age.
    """
    (logs,) = read_validated_tables(spark, data_dir, "user_activity_logs")
    table = WeeklySessionsTable(spark, resolve_output_folder(spark, output_dir))
    stored_checksums = table.checksums()
    quarter_checksums_df = logs.groupBy(F.trunc(utc_day("received_at"), "quarter")).agg(
        load_checksum()
    )
    for start, checksum in sorted(quarter_checksums_df.collect()):
        if stored_checksums.get(start.isoformat()) != checksum:
            received_at = F.col("received_at")
            end = F.add_months(F.lit(start), 3)
            table.load(
                start.isoformat(),
                logs.filter(
                    (received_at >= day_start(start)) & (received_at < day_start(end))
                ),
            )
    return table.read()


def run_approx_rolling_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily HyperLogLog sketches and estimate rolling active users from them."""
    base_dir = resolve_output_folder(spark, output_dir)
    table = UserSketchesTable(spark, base_dir)
    with ProcessedFileLog(spark, f"{base_dir}/sketched_files").new_rows(
        data_dir, "user_activity_logs"
    ) as logs:
        table.update(logs)
    return approx_rolling_active_users(table.read())


def run_subscriptions_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Apply the change feed to the subscriptions table in batches covering equal time intervals."""
    subscriptions, changes = read_validated_tables(
        spark, data_dir, "subscriptions", "subscription_changes"
    )
    table = SubscriptionsTable(spark, resolve_output_folder(spark, output_dir))
    table.start_from(subscriptions)
    min_ts, max_ts = changes.agg(
        F.unix_micros(F.min("changed_at")), F.unix_micros(F.max("changed_at"))
    ).first()
    if min_ts is not None:
        bounds = [
            F.timestamp_micros(F.lit(min_ts + (max_ts + 1 - min_ts) * i // batches))
            for i in range(batches + 1)
        ]
        for start, end in pairwise(bounds):
            table.apply(
                changes.filter(
                    (F.col("changed_at") >= start) & (F.col("changed_at") < end)
                )
            )
    return table.read()


def run_subscription_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the plan and status history of each subscription."""
    subscriptions, changes = read_validated_tables(
        spark, data_dir, "subscriptions", "subscription_changes"
    )
    history_df = subscription_status_history(subscriptions, changes)
    return write_table(
        history_df,
        f"{resolve_output_folder(spark, output_dir)}/subscription_status_history",
    )


def run_engagement_segments_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh the segments table and return the segment transitions since the previous refresh.

    A table with no prior refresh is initialized with the state at the start of the month. Subsequent
    runs read only new or modified event files.
    """
    customers, subscriptions = read_validated_tables(
        spark, data_dir, "customers", "subscriptions"
    )
    base_dir = resolve_output_folder(spark, output_dir)
    table = SegmentsTable(spark, base_dir)
    with ProcessedFileLog(spark, f"{base_dir}/segmented_files").new_rows(
        data_dir, "product_events"
    ) as events:
        if not table.refreshed_on():
            month_start = as_of.replace(day=1)
            prior_subscriptions = subscriptions.filter(
                F.col("created_at") < day_start(month_start)
            )
            prior_events = events.filter(F.col("received_at") < day_start(month_start))
            table.refresh(
                month_start - timedelta(days=1),
                customers,
                prior_subscriptions,
                prior_events,
            )
        table.refresh(as_of, customers, subscriptions, events)
    return segment_movements(table.read(before=as_of), table.read())
