"""Plan health metrics and support ticket volume relative to the customer base."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.functions.arithmetic import coalesce_zero, safe_divide
from staywise.functions.utc import day_start, month_start, utc_month_index
from staywise.operators.rows import union_tables
from staywise.operators.temporal import fill_periods
from staywise.plans.subscriptions.lifetimes import customer_lifetimes
from staywise.sources.snapshot import read_tables
from staywise.vocabulary import ACTIVE_STATUS, DEFAULT_AS_OF


def plan_health(
    subscriptions: DataFrame,
    plans: DataFrame,
    tickets: DataFrame,
    as_of: date,
    lookback_months: int = 6,
) -> DataFrame:
    """Compute active customers, average list price and recent tickets per customer for each plan name.

    A ticket counts once per active subscription of its customer, and the average price is weighted the
    same way. Both sides are pre-aggregated by customer to avoid a many-to-many join.
    """
    recent_tickets = (
        tickets.filter(
            F.col("created_at")
            >= day_start(F.add_months(F.lit(as_of), -lookback_months))
        )
        .groupBy("customer_id")
        .agg(F.count("*").alias("tickets"))
    )
    customer_plan_totals = (
        subscriptions.filter(F.col("status") == ACTIVE_STATUS)
        .join(plans, "plan_id")
        .groupBy("customer_id", "plan_name")
        .agg(
            F.count("*").alias("held"),
            F.count("monthly_price_usd").alias("priced"),
            F.sum("monthly_price_usd").alias("prices"),
        )
    )
    weight = F.coalesce("tickets", F.lit(1))
    customer_count = F.count("customer_id")
    return (
        customer_plan_totals.join(recent_tickets, "customer_id", "left")
        .groupBy("plan_name")
        .agg(
            customer_count.alias("active_customers"),
            safe_divide(
                F.sum(F.col("prices") * weight), F.sum(F.col("priced") * weight)
            ).alias("avg_monthly_revenue"),
            safe_divide(
                F.sum(F.col("held") * coalesce_zero("tickets")), customer_count
            ).alias("tickets_per_customer"),
        )
        .orderBy(F.asc_nulls_last("plan_name"))
    )


def support_ticket_trend(
    tickets: DataFrame, customers: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Compute monthly ticket and customer counts, from the first through the last month with tickets."""
    monthly_tickets = (
        tickets.dropna(subset=["created_at"])
        .groupBy(utc_month_index("created_at").alias("month"))
        .agg(
            F.count("*").alias("tickets"),
            F.count_distinct("customer_id").alias("ticketing_customers"),
        )
    )
    lifecycle_events = F.array(
        F.struct(F.col("first_month").alias("month"), F.lit(1).alias("gained")),
        F.struct((F.col("churn_month") + 1).alias("month"), F.lit(-1).alias("gained")),
    )
    customer_deltas = (
        customer_lifetimes(customers, subscriptions)
        .filter("churn_month IS NULL OR churn_month >= first_month")
        .select(F.inline(lifecycle_events))
        .dropna(subset=["month"])
    )
    monthly_totals = (
        union_tables([monthly_tickets, customer_deltas])
        .groupBy("month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("tickets", "ticketing_customers", "gained")
            )
        )
    )
    # The data is now one row per month, so unpartitioned windows are safe.
    month_window = Window.orderBy("month")
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ticket_month = F.when(F.col("tickets") > 0, F.col("month"))
    time_series = fill_periods(monthly_totals, [], "month").withColumns(
        {
            "customer_base": F.sum("gained").over(month_window),
            "tickets_before": F.lag("tickets").over(month_window),
            "first_month": F.min(ticket_month).over(unbounded_window),
            "last_month": F.max(ticket_month).over(unbounded_window),
        }
    )
    return time_series.filter("month BETWEEN first_month AND last_month").select(
        month_start("month").alias("month"),
        "tickets",
        "ticketing_customers",
        "customer_base",
        safe_divide("tickets", "customer_base").alias("tickets_per_customer"),
        safe_divide(
            (F.col("tickets") - F.col("tickets_before")) * 100, "tickets_before"
        ).alias("growth_pct"),
    )


def run_plan_health(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report active customers, average list price and tickets per customer (last six months) by plan."""
    return plan_health(
        *read_tables(spark, data_dir, "subscriptions", "plans", "support_tickets"),
        as_of
    )


def run_support_ticket_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly ticket volume relative to the size of the customer base."""
    return support_ticket_trend(
        *read_tables(spark, data_dir, "support_tickets", "customers", "subscriptions")
    )
