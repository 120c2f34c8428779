"""Customer sign-up months, churn months and plan intervals. Months are represented as month indexes."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.functions.utc import month_index, utc_month_index


def creation_sort_key() -> Column:
    """Return a struct that orders subscriptions by creation time (nulls first), then ID, and includes the plan."""
    return F.struct("created_at", "subscription_id", "plan_id")


def get_signup_cohorts(subscriptions: DataFrame) -> DataFrame:
    """Return the sign-up cohort (``customer_id, first_month``) of each customer with a dated subscription."""
    return (
        subscriptions.dropna(subset=["customer_id", "created_at"])
        .groupBy("customer_id")
        .agg(utc_month_index(F.min("created_at")).alias("first_month"))
    )


def customer_lifetimes(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return ``customer_id, first_month, churn_month`` for known customers; ``churn_month`` is null if not churned."""
    return get_signup_cohorts(subscriptions).join(
        _get_churn_months(customers), "customer_id"
    )


def build_plan_intervals(
    customers: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Build intervals of consecutive months that a known, not yet churned customer started on the same subscription.

    Each month uses the customer's latest subscription created before the month starts. An interval has a
    ``plan_id`` and runs from ``first_month`` to ``last_month``, capped at the month of ``as_of``. ``churned``
    is true if the customer churned in ``last_month``; otherwise ``next_plan_id`` is the next month's plan.
    """
    monthly_plans = (
        subscriptions.dropna(subset=["created_at"])
        .groupBy(
            "customer_id", (utc_month_index("created_at") + 1).alias("first_month")
        )
        .agg(F.max(creation_sort_key())["plan_id"].alias("plan_id"))
    )
    # Each customer has at most one row per month here, regardless of subscription count.
    customer_window = Window.partitionBy("customer_id").orderBy("first_month")
    month_before_successor = F.col("successor.first_month") - 1
    return (
        monthly_plans.withColumn(
            "successor",
            F.lead(F.struct("first_month", "plan_id")).over(customer_window),
        )
        .join(_get_churn_months(customers), "customer_id")
        .withColumn(
            "last_month",
            F.least(month_before_successor, "churn_month", month_index(as_of)),
        )
        .filter("first_month <= last_month")
        .select(
            "customer_id",
            "plan_id",
            "first_month",
            "last_month",
            F.col("last_month").eqNullSafe(F.col("churn_month")).alias("churned"),
            F.when(
                F.col("last_month") == month_before_successor,
                F.col("successor.plan_id"),
            )
            .otherwise(F.col("plan_id"))
            .alias("next_plan_id"),
        )
    )


def _get_churn_months(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", utc_month_index("churned_at").alias("churn_month")
    )
