"""Growth and churn metrics by month, tier, cohort and tenure.

Window functions in this module run on aggregated data, with one row per tier or cohort and month or day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.functions.arithmetic import coalesce_zero, percent_change, safe_divide
from staywise.functions.utc import (
    day_start,
    month_index,
    month_start,
    utc_day,
    utc_month_index,
)
from staywise.operators.temporal import fill_periods
from staywise.plans.subscriptions.lifetimes import (
    creation_sort_key,
    customer_lifetimes,
    build_plan_intervals,
)
from staywise.sources.snapshot import read_tables
from staywise.vocabulary import CHURN_ALERT, CHURN_NORMAL, DEFAULT_AS_OF


def subscription_growth_and_churn(
    subscriptions: DataFrame,
    plans: DataFrame,
    customers: DataFrame,
    window_rows: int = 3,
    alert_factor: int = 2,
) -> DataFrame:
    """Compute new subscriptions and growth per month and tier, with monthly churn and an alert flag.

    Growth is relative to the tier's previous row, even if months are missing in between. Churn is counted
    across all tiers, and its rolling average covers ``window_rows`` report rows, not months; see
    :func:`churn_rate_by_tier` for rates per tier and calendar month. A row is flagged when churn exceeds
    ``alert_factor`` times the rolling average.
    """
    new_subscriptions = (
        subscriptions.join(plans, "plan_id")
        .groupBy(utc_month_index("created_at").alias("month"), "plan_tier")
        .agg(F.count("*").alias("new_subscriptions"))
    )
    monthly_churn = customers.groupBy(utc_month_index("churned_at").alias("month")).agg(
        F.count("*").alias("churned")
    )
    tier_window = Window.partitionBy("plan_tier").orderBy(F.asc_nulls_last("month"))
    report_order = [F.asc_nulls_last("month"), F.asc_nulls_last("plan_tier")]
    rolling_window = Window.orderBy(*report_order).rowsBetween(1 - window_rows, 0)
    is_high_churn = (
        F.col("churned") * F.count("*").over(rolling_window)
        > F.sum("churned").over(rolling_window) * alert_factor
    )
    return (
        new_subscriptions.join(monthly_churn, "month", "left")
        .withColumns(
            {
                "churned": coalesce_zero("churned"),
                "before": F.lag("new_subscriptions").over(tier_window),
            }
        )
        .withColumns(
            {"rolling": F.avg("churned").over(rolling_window), "unusual": is_high_churn}
        )
        .select(
            day_start(month_start("month")).alias("month"),
            "plan_tier",
            "new_subscriptions",
            F.col("before").alias("previous_month_subscriptions"),
            percent_change("new_subscriptions", "before").alias("mom_growth_percent"),
            F.col("churned").alias("churned_customers"),
            F.col("rolling").alias("rolling_3_month_churn"),
            F.when(F.col("unusual"), CHURN_ALERT)
            .otherwise(CHURN_NORMAL)
            .alias("churn_flag"),
        )
        .orderBy(*report_order)
    )


def churn_rate_by_tier(
    customers: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    as_of: date,
    window_months: int = 3,
    alert_factor: int = 2,
) -> DataFrame:
    """Compute each tier's monthly churn rate, relative to its customers at the start of the month.

    ``rolling_rate`` is the pooled rate over ``window_months`` calendar months. A row is flagged when its
    churn rate exceeds ``alert_factor`` times the rolling rate. Identical plan intervals are aggregated
    before being exploded into months.
    """
    monthly_counts = (
        build_plan_intervals(customers, subscriptions, as_of)
        .groupBy("plan_id", "first_month", "last_month")
        .agg(F.count("*").alias("customers"), F.count_if("churned").alias("leavers"))
        .join(plans, "plan_id", "left")
        .withColumn("period", F.explode(F.sequence("first_month", "last_month")))
        .groupBy("period", "plan_tier")
        .agg(
            F.sum("customers").alias("at_risk"),
            coalesce_zero(
                F.sum(F.when(F.col("period") == F.col("last_month"), F.col("leavers")))
            ).alias("churned"),
        )
    )
    rolling_window = (
        Window.partitionBy("plan_tier")
        .orderBy("period")
        .rangeBetween(1 - window_months, 0)
    )
    rolling_churned, rolling_at_risk = (
        F.sum(name).over(rolling_window).cast("decimal(19,0)")
        for name in ("churned", "at_risk")
    )
    is_high_churn = (
        rolling_at_risk * F.col("churned")
        > rolling_churned * F.col("at_risk") * alert_factor
    )
    return monthly_counts.select(
        month_start("period").alias("month"),
        "plan_tier",
        "at_risk",
        "churned",
        safe_divide("churned", "at_risk").alias("churn_rate"),
        safe_divide(rolling_churned, rolling_at_risk).alias("rolling_rate"),
        F.when(is_high_churn, CHURN_ALERT).otherwise(CHURN_NORMAL).alias("churn_flag"),
    )


def cohort_retention(
    customers: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Compute month-end retention for each monthly sign-up cohort, by cohort age in months."""

    def build_event(month_col: str, joined: int, churned: int) -> Column:
        return F.struct(
            F.col(month_col).alias("month"),
            F.lit(joined).alias("joined"),
            F.lit(churned).alias("left"),
        )

    # Churn dated before the sign-up month is attributed to the sign-up month.
    effective_churn_month = F.when(
        F.col("churn_month").isNotNull(), F.greatest("churn_month", "first_month")
    )
    cohort_changes = (
        customer_lifetimes(customers, subscriptions)
        .withColumn("leaving_month", effective_churn_month)
        .select(
            "first_month",
            F.inline(
                F.array(
                    build_event("first_month", 1, 0), build_event("leaving_month", 0, 1)
                )
            ),
        )
        .groupBy("first_month", "month")
        .agg(F.sum("joined").alias("joined"), F.sum("left").alias("left"))
    )
    cumulative_window = Window.partitionBy("first_month").orderBy("month")
    cohort_size = F.sum("joined").over(cumulative_window)
    return (
        fill_periods(
            cohort_changes, ["first_month"], "month", through=month_index(as_of)
        )
        .select(
            month_start("first_month").alias("cohort_month"),
            (F.col("month") - F.col("first_month")).alias("age_months"),
            cohort_size.alias("cohort_size"),
            (cohort_size - F.sum("left").over(cumulative_window)).alias("retained"),
        )
        .withColumn("retention_rate", safe_divide("retained", "cohort_size"))
    )


def churn_survival_curve(
    customers: DataFrame, subscriptions: DataFrame, plans: DataFrame, as_of: date
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve over tenure in days, for each starting tier.

    Customers who have not churned by ``as_of`` are right-censored at that date.
    """
    cutoff = day_start(as_of + timedelta(days=1))
    has_churned = F.coalesce(F.col("churned_at") < cutoff, F.lit(False))
    exit_date = F.when(has_churned, utc_day("churned_at")).otherwise(F.lit(as_of))
    exit_counts = (
        subscriptions.filter(F.col("created_at") < cutoff)
        .groupBy("customer_id")
        .agg(F.min(creation_sort_key()).alias("first"))
        .select("customer_id", "first.*")
        .join(customers, "customer_id")
        .join(plans, "plan_id", "left")
        .groupBy(
            F.col("plan_tier").alias("first_tier"),
            F.datediff(exit_date, utc_day("created_at")).alias("tenure_days"),
        )
        .agg(F.count("*").alias("exits"), F.count_if(has_churned).alias("churned"))
        .filter("tenure_days >= 0")
    )
    tier_window = Window.partitionBy("first_tier")
    survival = F.product(1 - safe_divide("churned", "at_risk")).over(
        tier_window.orderBy("tenure_days")
    )
    return (
        exit_counts.withColumn(
            "at_risk", F.sum("exits").over(tier_window.orderBy(F.desc("tenure_days")))
        )
        .filter("churned > 0")
        .select(
            "first_tier",
            "tenure_days",
            "at_risk",
            "churned",
            survival.alias("survival"),
        )
    )


def run_subscription_growth_and_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly growth in new subscriptions by tier, with churn and a high-churn alert."""
    return subscription_growth_and_churn(
        *read_tables(spark, data_dir, "subscriptions", "plans", "customers")
    )


def run_churn_rate_by_tier(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report monthly and rolling churn rates by tier, with a high-churn alert."""
    return churn_rate_by_tier(
        *read_tables(spark, data_dir, "customers", "subscriptions", "plans"), as_of
    )


def run_cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report monthly retention rates for each sign-up cohort."""
    return cohort_retention(
        *read_tables(spark, data_dir, "customers", "subscriptions"), as_of
    )


def run_churn_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report customer survival probability by starting tier and tenure in days."""
    return churn_survival_curve(
        *read_tables(spark, data_dir, "customers", "subscriptions", "plans"), as_of
    )
