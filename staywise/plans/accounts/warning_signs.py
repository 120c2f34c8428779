"""Early churn indicators: stalled onboarding, inactive seats and declining usage."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.arithmetic import safe_divide
from staywise.functions.utc import day_start
from staywise.plans.activity.funnel import onboarding_progress, stage_events
from staywise.plans.activity.log import (
    read_activity,
    with_customer,
    with_time,
    with_user,
)
from staywise.sources.snapshot import read_tables
from staywise.vocabulary import DEFAULT_AS_OF, ONBOARDING_STAGES

# Compare usage over whole weeks so that every period has the same number of weekend days.
PERIOD_DAYS = 28


def churn_by_onboarding_stage(
    customers: DataFrame,
    members: DataFrame,
    logs: DataFrame,
    stages: Sequence[str] = ONBOARDING_STAGES,
) -> DataFrame:
    """Return account counts and churn by the furthest onboarding stage that any member reached in order.

    Accounts with no member signup in the log are excluded.
    """
    progress = onboarding_progress(stage_events(logs, stages), stages)
    return (
        members.join(progress.withColumnRenamed("user_id", "member_id"), "member_id")
        .groupBy("customer_id")
        .agg(F.max("stage_index").alias("stage_index"))
        .join(customers, "customer_id")
        .groupBy(
            "stage_index",
            F.element_at(F.lit(list(stages)), F.col("stage_index")).alias("stage"),
        )
        .agg(
            F.count("*").alias("customers"),
            F.count("churned_at").alias("churned_customers"),
        )
        .withColumn("churn_rate", safe_divide("churned_customers", "customers"))
    )


def seat_utilization(
    customers: DataFrame,
    members: DataFrame,
    logs: DataFrame,
    as_of: date,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Return each current account's seat count and how many of those seats were active in the last ``days``."""
    active_users = (
        _filter_recent_logs(with_user(logs), as_of, days).select("user_id").distinct()
    )
    return (
        members.join(active_users, F.col("member_id") == F.col("user_id"), "left")
        .groupBy("customer_id")
        .agg(F.count("*").alias("seats"), F.count("user_id").alias("active_seats"))
        .join(_get_current_customer_ids(customers, as_of), "customer_id")
        .withColumn("utilization", safe_divide("active_seats", "seats"))
    )


def usage_drop_alerts(
    customers: DataFrame,
    logs: DataFrame,
    as_of: date,
    baseline_periods: int = 3,
    min_baseline_sessions: int = 10,
    threshold_ratio: float = 0.5,
) -> DataFrame:
    """Return current accounts whose sessions in the last four weeks are below ``threshold_ratio`` of baseline.

    The baseline is the mean of the preceding ``baseline_periods`` four-week periods. Accounts with a
    baseline under ``min_baseline_sessions`` raise no alert, because a drop at that volume is mostly noise.
    """
    is_recent = F.col("event_date") > as_of - timedelta(days=PERIOD_DAYS)
    baseline = F.col("usual_sessions")
    return (
        _filter_recent_logs(
            with_customer(logs), as_of, PERIOD_DAYS * (baseline_periods + 1)
        )
        .groupBy("customer_id")
        .agg(
            F.count_if(is_recent).alias("recent_sessions"),
            (F.count_if(~is_recent) / baseline_periods).alias("usual_sessions"),
            F.max("event_date").alias("last_active_on"),
        )
        .filter(
            (baseline >= min_baseline_sessions)
            & (F.col("recent_sessions") < baseline * threshold_ratio)
        )
        .join(_get_current_customer_ids(customers, as_of), "customer_id")
    )


def _filter_recent_logs(logs: DataFrame, as_of: date, days: int) -> DataFrame:
    return with_time(logs).filter(
        F.col("event_date").between(as_of - timedelta(days=days - 1), as_of)
    )


def _get_current_customer_ids(customers: DataFrame, as_of: date) -> DataFrame:
    churned_after_as_of = F.col("churned_at") >= day_start(as_of + timedelta(days=1))
    return customers.filter(F.col("churned_at").isNull() | churned_after_as_of).select(
        "customer_id"
    )


def run_churn_by_onboarding_stage(
    spark: SparkSession, data_dir: str, normalized_log: str | None = None
) -> DataFrame:
    """Compute account churn by the furthest onboarding stage that any member reached."""
    logs = read_activity(spark, data_dir, normalized_log)
    return churn_by_onboarding_stage(
        *read_tables(spark, data_dir, "customers", "team_members"), logs
    )


def run_seat_utilization(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    normalized_log: str | None = None,
) -> DataFrame:
    """Compute the share of each current account's seats that were active in the last four weeks."""
    logs = read_activity(spark, data_dir, normalized_log)
    return seat_utilization(
        *read_tables(spark, data_dir, "customers", "team_members"), logs, as_of
    )


def run_usage_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    normalized_log: str | None = None,
) -> DataFrame:
    """Find current accounts whose usage has dropped below half of their baseline."""
    logs = read_activity(spark, data_dir, normalized_log)
    return usage_drop_alerts(*read_tables(spark, data_dir, "customers"), logs, as_of)
