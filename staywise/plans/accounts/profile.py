"""Denormalized customer profiles, with one row per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.arithmetic import to_money, coalesce_zero
from staywise.plans.activity.log import with_customer, with_time
from staywise.plans.revenue.lifetime_value import compute_customer_lifetime_values
from staywise.plans.subscriptions.lifetimes import creation_sort_key
from staywise.sources.schemas import BUSINESS_TABLES
from staywise.sources.snapshot import read_tables


def customer_profile(
    plans: DataFrame,
    customers: DataFrame,
    subscriptions: DataFrame,
    invoices: DataFrame,
    tickets: DataFrame,
    members: DataFrame,
    logs: DataFrame,
) -> DataFrame:
    """Return plan, billing, support, team and usage metrics per customer.

    Each source is aggregated to one row per customer before joining to avoid fan-out.
    """
    aggregates = [
        subscriptions.groupBy("customer_id").agg(
            F.count("*").alias("subscriptions"),
            F.max(creation_sort_key())["plan_id"].alias("plan_id"),
        ),
        compute_customer_lifetime_values(subscriptions, invoices),
        tickets.groupBy("customer_id").agg(F.count("*").alias("tickets")),
        members.groupBy("customer_id").agg(F.count("*").alias("members")),
        with_time(with_customer(logs))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct("event_date").alias("active_days"),
            F.max("event_time").alias("last_active_at"),
        ),
    ]
    profile = customers
    for aggregate in aggregates:
        profile = profile.join(aggregate, "customer_id", "left")
    return profile.join(plans, "plan_id", "left").select(
        "customer_id",
        F.col("churned_at").isNotNull().alias("churned"),
        coalesce_zero("subscriptions").alias("subscriptions"),
        F.col("plan_tier").alias("latest_tier"),
        to_money("lifetime_value").alias("lifetime_value"),
        *(
            coalesce_zero(name).alias(name)
            for name in ("tickets", "members", "sessions", "active_days")
        ),
        "last_active_at",
    )


def run_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per customer with plan, billing, support, team and usage metrics."""
    return customer_profile(
        *read_tables(spark, data_dir, *BUSINESS_TABLES, "user_activity_logs")
    )
