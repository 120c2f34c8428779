"""Customer segmentation into low, medium and high engagement."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.arithmetic import to_money, coalesce_zero
from staywise.functions.utc import day_start
from staywise.operators.windows import with_global_row_number
from staywise.plans.engagement.cleaning import read_accounts_and_events
from staywise.plans.engagement.merge import subscriber_usage
from staywise.sources.scratch import materialize
from staywise.sources.snapshot import read_tables
from staywise.vocabulary import ACTIVE_STATUS, DEFAULT_AS_OF, SEGMENTS

SEGMENT_COLUMNS = ["customer_id", "session_count", "avg_session_duration", "segment"]


def session_count() -> Column:
    """Return a customer's post-join count of rows with an event type. Each event counts once per subscription."""
    return F.col("typed_events") * F.col("subscriptions")


def with_segment(usage: DataFrame, labels: Sequence[str] = SEGMENTS) -> DataFrame:
    """Add ``session_count`` and ``segment`` to the output of ``subscriber_usage``.

    Customers are ranked by session count, with ties broken by string ID, then bucketed by rank quantile.
    Equal counts can therefore fall into different segments, and five customers split 2/1/2.
    """
    ranked = with_global_row_number(
        usage.withColumn("session_count", session_count()),
        ["session_count", "customer_id"],
    )
    bucket = F.expr(
        f"least({len(labels)} * (position - 1) div greatest(out_of - 1, 1), {len(labels) - 1})"
    )
    return ranked.withColumn(
        "segment", F.get(F.lit(list(labels)), bucket.cast("int"))
    ).drop("position", "out_of")


def engagement_segments(
    customers: DataFrame, subscriptions: DataFrame, cleaned_events: DataFrame
) -> DataFrame:
    """Return the session count, mean duration and segment of each customer with a subscription."""
    return with_segment(
        subscriber_usage(customers, subscriptions, cleaned_events)
    ).select(*SEGMENT_COLUMNS)


def approx_engagement_segments(
    customers: DataFrame, subscriptions: DataFrame, cleaned_events: DataFrame
) -> DataFrame:
    """Segment customers by approximate session count tertiles.

    The two cutoffs can be reused, and customers with equal counts always share a segment.
    """
    usage = subscriber_usage(customers, subscriptions, cleaned_events)
    counts = materialize(
        usage.select("customer_id", session_count().alias("session_count"))
    )
    cutoffs = counts.agg(F.percentile_approx("session_count", [1 / 3, 2 / 3])).first()[
        0
    ]
    low, high = (F.lit(cutoff).cast("long") for cutoff in cutoffs or (None, None))
    sessions = F.col("session_count")
    segment = (
        F.when(sessions <= low, SEGMENTS[0])
        .when(sessions <= high, SEGMENTS[1])
        .otherwise(SEGMENTS[2])
    )
    return counts.withColumns(
        {"low_cutoff": low, "high_cutoff": high, "segment": segment}
    )


def segment_movements(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare each current customer's segment with its previous one: 'new', 'up', 'down' or 'same'."""
    rank, prev_rank = (
        F.array_position(F.lit(list(SEGMENTS)), F.col(name))
        for name in ("segment", "previous_segment")
    )
    movement = (
        F.when(rank > prev_rank, "up")
        .when(rank < prev_rank, "down")
        .when(rank == prev_rank, "same")
        .otherwise("new")
    )
    return current.join(
        previous.selectExpr("customer_id", "segment AS previous_segment"),
        "customer_id",
        "left",
    ).select(
        "customer_id",
        "session_count",
        "segment",
        "previous_segment",
        movement.alias("movement"),
    )


def low_engagement_targets(
    customers: DataFrame,
    subscriptions: DataFrame,
    cleaned_events: DataFrame,
    plans: DataFrame,
    tickets: DataFrame,
    as_of: date,
    lookback_days: int = 30,
) -> DataFrame:
    """Return active customers in the lowest segment, with their revenue at risk and recent ticket count."""
    low_engagement = (
        with_segment(subscriber_usage(customers, subscriptions, cleaned_events))
        .filter((F.col("segment") == SEGMENTS[0]) & F.col("churned_at").isNull())
        .select(F.col("customer_id").cast("long").alias("customer_id"), "last_event_at")
    )
    revenue = (
        subscriptions.filter(F.col("status") == ACTIVE_STATUS)
        .join(plans, "plan_id", "left")
        .groupBy("customer_id")
        .agg(to_money(F.sum("monthly_price_usd")).alias("monthly_revenue"))
    )
    recent_tickets = tickets.filter(
        F.col("created_at") >= day_start(as_of - timedelta(days=lookback_days))
    )
    return (
        customers.join(low_engagement, "customer_id")
        .join(revenue, "customer_id")
        .join(recent_tickets.groupBy("customer_id").count(), "customer_id", "left")
        .select(
            "customer_id",
            "company_name",
            "contact_email",
            "monthly_revenue",
            coalesce_zero("count").alias("recent_tickets"),
            "last_event_at",
        )
    )


def run_engagement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into tertiles by session count."""
    return engagement_segments(*read_accounts_and_events(spark, data_dir))


def run_approx_engagement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by approximate session count tertiles."""
    return approx_engagement_segments(*read_accounts_and_events(spark, data_dir))


def run_low_engagement_targets(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build an outreach list of active customers with low engagement."""
    return low_engagement_targets(
        *read_accounts_and_events(spark, data_dir),
        *read_tables(spark, data_dir, "plans", "support_tickets"),
        as_of,
    )
