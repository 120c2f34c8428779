"""Reconcile client-reported plan tiers against subscription history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.operators.skew import run_with_skew_handling
from staywise.operators.temporal import asof_join
from staywise.plans.activity.log import read_activity, with_customer, with_time
from staywise.sources.snapshot import read_tables


def event_tier_audit(
    logs: DataFrame, subscriptions: DataFrame, plans: DataFrame
) -> DataFrame:
    """Count events and customers by reported tier and the latest subscription's tier as of the event time."""

    def count_per_customer(
        events: DataFrame, subscription_history: DataFrame, spread: bool
    ) -> DataFrame:
        events_with_plan = asof_join(
            events,
            subscription_history,
            "customer_id",
            "event_time",
            "created_at",
            ties=["subscription_id"],
            spread=spread,
        )
        return (
            events_with_plan.join(plans, "plan_id", "left")
            .groupBy("customer_id", "event_tier", F.col("plan_tier").alias("held_tier"))
            .count()
        )

    customer_logs = with_customer(logs)
    events = with_time(customer_logs).selectExpr(
        "log_id", "customer_id", "event_time", "plan_tier AS event_tier"
    )
    subscription_history = subscriptions.select(
        "customer_id", "created_at", "subscription_id", "plan_id"
    )
    return (
        run_with_skew_handling(
            count_per_customer,
            "customer_id",
            events,
            subscription_history,
            counted_on=[customer_logs, subscription_history],
        )
        .groupBy("event_tier", "held_tier")
        .agg(F.sum("count").alias("events"), F.count("*").alias("customers"))
    )


def run_event_tier_audit(
    spark: SparkSession, data_dir: str, normalized_log: str | None = None
) -> DataFrame:
    """Compare the tier reported on events with the customer's subscription tier at the time."""
    logs = read_activity(spark, data_dir, normalized_log)
    return event_tier_audit(
        logs, *read_tables(spark, data_dir, "subscriptions", "plans")
    )
