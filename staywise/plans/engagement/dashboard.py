"""Aggregate tables for the engagement and churn dashboard."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.functions.arithmetic import coalesce_zero, safe_divide
from staywise.functions.utc import hour_of_day, day_start, utc_day
from staywise.operators.quantiles import exact_quantiles
from staywise.operators.rows import literal_table, repeat_rows, union_tables
from staywise.operators.skew import balanced_join
from staywise.plans.engagement.cleaning import (
    customer_text,
    read_accounts_and_events,
    run_clean_product_events,
)
from staywise.plans.engagement.merge import (
    subscriber_usage,
    subscribers,
    with_feature_flag,
)
from staywise.plans.engagement.segments import with_segment
from staywise.sources.scratch import materialize
from staywise.sources.snapshot import read_table
from staywise.vocabulary import ACTIVE_STATUS, KEY_FEATURE, QUARTILES, SEGMENTS

FILTER_DIMENSIONS = ("plan_name", "status", "segment")


@dataclass(frozen=True)
class Filters:
    """Dashboard filters on tier, status, segment and UTC date range. ``None`` disables a filter."""

    tiers: Sequence[str] | None = None
    statuses: Sequence[str] | None = None
    segments: Sequence[str] | None = None
    first_day: date | None = None
    last_day: date | None = None


def segment_summary(customer_segments: DataFrame) -> DataFrame:
    """Return the size, share and mean session count of each segment, largest first."""
    segment_stats = customer_segments.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.avg("session_count").alias("avg_session_count"),
    )
    share = safe_divide("customers", F.sum("customers").over(Window.partitionBy()))
    summary = segment_stats.select(
        "segment", "customers", share.alias("share"), "avg_session_count"
    )
    return summary.orderBy(F.desc("customers"), "segment")


def churn_by_segment(customer_segments: DataFrame) -> DataFrame:
    """Compute churn per segment under two definitions: any ended subscription, and a non-null ``churned_at``."""
    counts = customer_segments.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("ended") > 0).alias("ended_customers"),
        F.count("churned_at").alias("churned_customers"),
    )
    return counts.withColumns(
        {
            "ended_rate": safe_divide("ended_customers", "customers"),
            "churn_rate": safe_divide("churned_customers", "customers"),
        }
    )


def churn_by_feature_use(flagged_subscribers: DataFrame) -> DataFrame:
    """Compute the share of customers with an ended subscription among users and non-users of the key feature."""
    counts = flagged_subscribers.groupBy("used_feature_x").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("ended") > 0).alias("churned_customers"),
    )
    return counts.withColumn(
        "churn_rate", safe_divide("churned_customers", "customers")
    )


def daily_activity_patterns(cleaned_events: DataFrame) -> DataFrame:
    """Count events and distinct customer IDs per UTC day and event type."""
    return cleaned_events.groupBy(
        utc_day("timestamp").alias("event_date"), "event_type"
    ).agg(
        F.count("*").alias("events"), F.count_distinct("customer_id").alias("customers")
    )


def activity_by_weekday_and_hour(cleaned_events: DataFrame) -> DataFrame:
    """Return event count, distinct customer count and mean duration for all 168 hours of the week.

    Weekdays are numbered from Monday = 1.
    """
    hour_of_week = F.weekday(utc_day("timestamp")) * 24 + hour_of_day("timestamp")
    hourly_activity = cleaned_events.groupBy(hour_of_week.cast("long").alias("id")).agg(
        F.count("*").alias("events"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg("session_duration").alias("avg_duration"),
    )
    all_hours = cleaned_events.sparkSession.range(7 * 24, numPartitions=1)
    return all_hours.join(hourly_activity, "id", "left").select(
        F.expr("int(id div 24 + 1)").alias("weekday"),
        F.expr("int(id % 24)").alias("hour"),
        coalesce_zero("events").alias("events"),
        coalesce_zero("customers").alias("customers"),
        "avg_duration",
    )


def duration_counts(cleaned_events: DataFrame) -> DataFrame:
    """Count all events, and those with a non-null event type, per customer and session duration."""
    return cleaned_events.groupBy("customer_id", "session_duration").agg(
        F.count("*").alias("events"), F.count("event_type").alias("typed_events")
    )


def duration_by_segment(
    durations: DataFrame, customer_segments: DataFrame
) -> DataFrame:
    """Compute the mean and exact quartiles of :func:`duration_counts` per segment. Each event counts once."""
    segment_durations = _join_durations_with_segments(durations, customer_segments)
    stats = exact_quantiles(
        segment_durations,
        ["segment"],
        "session_duration",
        QUARTILES,
        spread=True,
        copies="events",
    )
    return stats.withColumnsRenamed({"rows": "events", "mean": "avg_duration"})


def approx_duration_by_segment(
    durations: DataFrame, customer_segments: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Compute approximate quartiles of :func:`duration_counts` per segment.

    Avoids a sort at the cost of a relative rank error of ``1 / accuracy``.
    """
    quartiles = F.percentile_approx(
        "session_duration", list(QUARTILES.values()), accuracy
    )
    grouped = _join_durations_with_segments(durations, customer_segments).groupBy(
        "segment", "session_duration"
    )
    return (
        repeat_rows(grouped.agg(F.sum("events").alias("events")), F.col("events"))
        .groupBy("segment")
        .agg(
            F.count("*").alias("events"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        )
    )


def _join_durations_with_segments(
    durations: DataFrame, customer_segments: DataFrame
) -> DataFrame:
    return balanced_join(
        durations, customer_segments.select("customer_id", "segment"), ["customer_id"]
    )


def _segment_subscribers(
    customers: DataFrame, subscriptions: DataFrame, totals: DataFrame
) -> DataFrame:
    """Left join subscribers to ``totals`` and assign segments. ``totals`` must include ``typed_events``."""
    subscriber_counts = subscribers(customers, subscriptions).select(
        "customer_id", "subscriptions"
    )
    return with_segment(
        subscriber_counts.join(totals, "customer_id", "left").fillna(
            {"typed_events": 0}
        )
    )


def dashboard_slice(
    customers: DataFrame,
    subscriptions: DataFrame,
    cleaned_events: DataFrame,
    plans: DataFrame,
    filters: Filters,
) -> DataFrame:
    """Compute dashboard metrics per segment with ``filters`` applied.

    Segments are assigned on the unfiltered data. A customer is included if a single subscription matches
    both the tier and status filters; the date range applies only to events. One aggregation over the
    events feeds both the segmentation and the filtered metrics.
    """
    in_date_range = F.lit(True)
    if filters.first_day is not None:
        in_date_range &= F.col("timestamp") >= day_start(filters.first_day)
    if filters.last_day is not None:
        in_date_range &= F.col("timestamp") < day_start(
            filters.last_day + timedelta(days=1)
        )
    totals = cleaned_events.groupBy("customer_id").agg(
        F.count("event_type").alias("typed_events"),
        F.count_if(in_date_range).alias("events"),
        F.sum(F.when(in_date_range, F.col("session_duration"))).alias("duration"),
        F.bool_or(in_date_range & (F.col("event_type") == KEY_FEATURE)).alias(
            "used_feature_x"
        ),
    )
    customer_segments = _segment_subscribers(customers, subscriptions, totals)

    if filters.tiers is not None:
        subscriptions = subscriptions.join(
            plans.filter(F.col("plan_tier").isin(*filters.tiers)),
            "plan_id",
            "left_semi",
        )
    if filters.statuses is not None:
        subscriptions = subscriptions.filter(F.col("status").isin(*filters.statuses))
    if filters.segments is not None:
        customer_segments = customer_segments.filter(
            F.col("segment").isin(*filters.segments)
        )

    matching_customers = subscriptions.groupBy(customer_text()).agg(
        F.count("end_date").alias("ended")
    )
    return (
        customer_segments.join(matching_customers, "customer_id")
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            F.count_if("used_feature_x").alias("feature_x_customers"),
            F.count_if(F.col("ended") > 0).alias("churned_customers"),
            coalesce_zero(F.sum("events")).alias("events"),
            safe_divide(F.sum("duration"), F.sum("events")).alias("avg_duration"),
        )
    )


def dashboard_filter_totals(
    customer_segments: DataFrame, subscriptions: DataFrame, plans: DataFrame
) -> DataFrame:
    """Count subscriptions and distinct customers for every combination of plan, status and segment filters.

    ``level`` is a bitmask of the unfiltered dimensions: plan = 4, status = 2, segment = 1. Distinct counts
    are not additive, so the data is aggregated to one row per customer and combination before counting.
    """
    grouping_sets = [
        ["customer_id", *subset]
        for size in range(4)
        for subset in combinations(FILTER_DIMENSIONS, size)
    ]
    grouping_id = (
        F.grouping("plan_name") * 4 + F.grouping("status") * 2 + F.grouping("segment")
    )
    per_customer = (
        subscriptions.join(plans, "plan_id", "left")
        .groupBy(customer_text(), "plan_name", "status")
        .agg(F.count("*").alias("held"), F.count("end_date").alias("ended"))
        .join(
            customer_segments.select("customer_id", "segment", "used_feature_x"),
            "customer_id",
        )
        .groupingSets(grouping_sets, "customer_id", *FILTER_DIMENSIONS)
        .agg(
            grouping_id.alias("level"),
            F.sum("held").alias("held"),
            F.sum("ended").alias("ended"),
            F.bool_or("used_feature_x").alias("used_feature_x"),
        )
    )
    grand_total = literal_table(customer_segments.sparkSession, [(7,)], "level int")
    return (
        union_tables([per_customer, grand_total])
        .groupBy("level", *FILTER_DIMENSIONS)
        .agg(
            coalesce_zero(F.sum("held")).alias("subscriptions"),
            F.count("customer_id").alias("customers"),
            F.count_if(F.col("ended") > 0).alias("churned_customers"),
            F.count_if("used_feature_x").alias("feature_x_customers"),
        )
    )


def _read_segmented_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_segment(subscriber_usage(*read_accounts_and_events(spark, data_dir)))


def _read_durations_and_segments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    customers, subscriptions, cleaned_events = read_accounts_and_events(spark, data_dir)
    durations = materialize(duration_counts(cleaned_events))
    totals = durations.groupBy("customer_id").agg(
        F.sum("typed_events").alias("typed_events")
    )
    return durations, _segment_subscribers(customers, subscriptions, totals)


def run_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, share and mean session count of each engagement segment."""
    return segment_summary(_read_segmented_subscribers(spark, data_dir))


def run_churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn per engagement segment under both churn definitions."""
    return churn_by_segment(_read_segmented_subscribers(spark, data_dir))


def run_churn_by_feature_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn between users and non-users of the key feature."""
    customers, subscriptions, cleaned_events = read_accounts_and_events(spark, data_dir)
    return churn_by_feature_use(
        with_feature_flag(subscribers(customers, subscriptions), cleaned_events)
    )


def run_daily_activity_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and customers per day and event type."""
    return daily_activity_patterns(run_clean_product_events(spark, data_dir))


def run_activity_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and customers for each hour of the week."""
    return activity_by_weekday_and_hour(run_clean_product_events(spark, data_dir))


def run_duration_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact quartiles of session duration per engagement segment."""
    return duration_by_segment(*_read_durations_and_segments(spark, data_dir))


def run_approx_duration_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of session duration per engagement segment."""
    return approx_duration_by_segment(*_read_durations_and_segments(spark, data_dir))


def run_dashboard_slice(
    spark: SparkSession,
    data_dir: str,
    tiers: Sequence[str] | None = ("pro", "enterprise"),
    statuses: Sequence[str] | None = (ACTIVE_STATUS,),
    segments: Sequence[str] | None = SEGMENTS[1:],
    first_day: date | None = date(2025, 1, 1),
    last_day: date | None = date(2025, 3, 31),
) -> DataFrame:
    """Compute filtered dashboard metrics, by default for engaged, active pro and enterprise accounts."""
    filters = Filters(tiers, statuses, segments, first_day, last_day)
    return dashboard_slice(
        *read_accounts_and_events(spark, data_dir),
        read_table(spark, data_dir, "plans"),
        filters,
    )


def run_dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers for every combination of dashboard filters."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    plans = read_table(spark, data_dir, "plans")
    return dashboard_filter_totals(
        _read_segmented_subscribers(spark, data_dir), subscriptions, plans
    )
