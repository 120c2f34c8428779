"""Invoiced customer lifetime value (LTV): ranked by tier, ranked overall and aggregated by sign-up cohort."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.functions.arithmetic import MONEY_TYPE, percent_change, safe_divide
from staywise.functions.utc import month_index, month_start
from staywise.operators.rows import union_tables
from staywise.operators.skew import join_group_aggregates
from staywise.operators.temporal import fill_periods
from staywise.operators.windows import (
    group_sum,
    with_window_columns,
    running_sum,
    with_rank,
)
from staywise.plans.subscriptions.lifetimes import get_signup_cohorts
from staywise.sources.snapshot import read_tables
from staywise.vocabulary import DEFAULT_AS_OF


def invoiced_subscriptions(subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return subscriptions that have invoices, with their total as ``invoiced`` (null if all amounts are null)."""
    totals = invoices.groupBy("subscription_id").agg(
        F.sum("total_usd").alias("invoiced")
    )
    return subscriptions.join(totals, "subscription_id")


def compute_customer_lifetime_values(
    subscriptions: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return ``customer_id, lifetime_value`` for each customer with at least one non-null invoice amount."""
    return (
        invoiced_subscriptions(
            subscriptions.dropna(subset=["customer_id"]),
            invoices.dropna(subset=["total_usd"]),
        )
        .groupBy("customer_id")
        .agg(F.sum("invoiced").cast(MONEY_TYPE).alias("lifetime_value"))
    )


def ltv_rank_in_tier(
    subscriptions: DataFrame, plans: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Rank customers by invoiced total within each tier, with the percent difference from the tier mean.

    Ties share a rank. Null totals rank first and are excluded from the mean.
    """
    ltv = F.col("lifetime_value")
    totals = (
        invoiced_subscriptions(subscriptions, invoices)
        .join(plans, "plan_id")
        .groupBy("customer_id", "plan_tier")
        .agg(F.sum("invoiced").cast(MONEY_TYPE).alias("lifetime_value"))
    )
    ranked = with_rank(
        totals,
        ["plan_tier"],
        [ltv.desc_nulls_first()],
        totals={"tier_value": ltv, "tier_customers": ltv.isNotNull().cast("int")},
    )
    # Multiply LTV by the customer count instead of dividing the tier total, to keep the comparison exact.
    return ranked.select(
        "customer_id",
        "plan_tier",
        "lifetime_value",
        F.col("rank").alias("rank_in_tier"),
        percent_change(ltv * F.col("tier_customers"), "tier_value").alias(
            "pct_diff_from_tier_avg"
        ),
    )


def revenue_concentration(subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Rank customers by descending lifetime value, with the cumulative revenue share at each rank."""
    window_cols = {
        "value_rank": running_sum(F.lit(1)),
        "cumulative_value": running_sum("lifetime_value"),
        "total": group_sum("lifetime_value"),
    }
    order_by = [F.desc("lifetime_value"), "customer_id"]
    return with_window_columns(
        compute_customer_lifetime_values(subscriptions, invoices),
        [],
        order_by,
        window_cols,
        spread=True,
    ).select(
        "customer_id",
        "lifetime_value",
        "value_rank",
        F.col("cumulative_value").cast("decimal(38,2)").alias("cumulative_value"),
        safe_divide("cumulative_value", "total").alias("cumulative_share"),
    )


def cohort_lifetime_value(
    subscriptions: DataFrame, invoices: DataFrame, as_of: date
) -> DataFrame:
    """Compute revenue and cumulative revenue per customer by sign-up cohort and age in months."""
    cohorts = get_signup_cohorts(subscriptions)
    signups = cohorts.select(
        "first_month", F.col("first_month").alias("month"), F.lit(1).alias("joined")
    )
    invoices_by_month = invoices.groupBy(
        "subscription_id", month_index("invoice_date").alias("month")
    )
    cohort_revenue = (
        join_group_aggregates(subscriptions, cohorts, ["customer_id"])
        .join(
            invoices_by_month.agg(F.sum("total_usd").alias("total_usd")),
            "subscription_id",
        )
        .select("first_month", "month", "total_usd")
        .filter("month >= first_month")
    )
    monthly_totals = (
        union_tables([signups, cohort_revenue])
        .groupBy("first_month", "month")
        .agg(F.sum("joined").alias("joined"), F.sum("total_usd").alias("billed"))
    )
    cumulative_window = Window.partitionBy("first_month").orderBy("month")
    cohort_size = F.sum("joined").over(cumulative_window)
    return fill_periods(
        monthly_totals, ["first_month"], "month", through=month_index(as_of)
    ).select(
        month_start("first_month").alias("cohort_month"),
        (F.col("month") - F.col("first_month")).alias("age_months"),
        cohort_size.alias("cohort_size"),
        F.col("billed").cast(MONEY_TYPE).alias("revenue"),
        safe_divide(F.sum("billed").over(cumulative_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def run_ltv_rank_in_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by lifetime value within each tier and compare them with the tier mean."""
    return ltv_rank_in_tier(
        *read_tables(spark, data_dir, "subscriptions", "plans", "billing_invoices")
    )


def run_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of total revenue that comes from the largest customers."""
    return revenue_concentration(
        *read_tables(spark, data_dir, "subscriptions", "billing_invoices")
    )


def run_cohort_lifetime_value(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute invoiced value per customer by sign-up cohort and age."""
    return cohort_lifetime_value(
        *read_tables(spark, data_dir, "subscriptions", "billing_invoices"), as_of
    )
