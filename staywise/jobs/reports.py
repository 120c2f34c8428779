"""Jobs that build a set of reports from one snapshot and write one table per report."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.operators.rows import row_counts
from staywise.plans.accounts.duplicates import duplicate_accounts
from staywise.plans.accounts.integrity import integrity_summary, integrity_violations
from staywise.plans.activity.funnel import onboarding_funnel
from staywise.plans.activity.leaders import DEFAULT_TOP_K, top_engaged_customers
from staywise.plans.activity.log import normalize_activity, read_activity
from staywise.plans.activity.retention import feature_retention
from staywise.plans.activity.sessions import PERCENTILES, weekly_sessions
from staywise.plans.engagement import dashboard
from staywise.plans.engagement.cleaning import clean_events
from staywise.plans.engagement.merge import subscriber_usage
from staywise.plans.engagement.segments import with_segment
from staywise.plans.revenue.lifetime_value import ltv_rank_in_tier
from staywise.plans.subscriptions.changes import downgrades_after_tickets
from staywise.plans.subscriptions.churn import subscription_growth_and_churn
from staywise.plans.subscriptions.health import plan_health
from staywise.session import run_concurrently
from staywise.sources.files import write_table
from staywise.sources.schemas import BUSINESS_TABLES
from staywise.sources.scratch import materialize, resolve_output_folder
from staywise.sources.snapshot import read_validated_tables
from staywise.vocabulary import DEFAULT_AS_OF, FREE_TIER, ONBOARDING_STAGES

log = logging.getLogger(__name__)


def store_reports(
    spark: SparkSession,
    output_dir: str | None,
    reports: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write the reports concurrently, one subdirectory per report name, and return the written tables."""
    base_dir = resolve_output_folder(spark, output_dir)
    log.info("writing %s to %s", ", ".join(reports), base_dir)
    write_tasks = [
        lambda name=name: write_table(reports[name](), f"{base_dir}/{name}")
        for name in reports
    ]
    return dict(zip(reports, run_concurrently(spark, write_tasks), strict=True))


def preview_feature_retention(
    retention_df: DataFrame, num_features: int = 3, num_days: int = 3
) -> DataFrame:
    """Return the earliest ``num_days`` retention rows for the first ``num_features`` features alphabetically."""
    features_df = (
        retention_df.select("feature").distinct().orderBy("feature").limit(num_features)
    )
    ranked_df = retention_df.withColumn(
        "day", F.row_number().over(Window.partitionBy("feature").orderBy("date"))
    )
    first_days_df = ranked_df.filter(F.col("day") <= num_days).drop("day")
    return first_days_df.join(features_df, "feature", "left_semi").orderBy(
        "feature", "date"
    )


def run_subscription_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the five subscription reports and return their row counts."""
    plans, customers, subscriptions, invoices, tickets, members = read_validated_tables(
        spark, data_dir, *BUSINESS_TABLES
    )
    reports = {
        "plan_health": lambda: plan_health(subscriptions, plans, tickets, as_of),
        "ltv_rank_in_tier": lambda: ltv_rank_in_tier(subscriptions, plans, invoices),
        "downgrades_after_tickets": lambda: downgrades_after_tickets(
            subscriptions, plans, tickets, as_of
        ),
        "subscription_growth_and_churn": lambda: subscription_growth_and_churn(
            subscriptions, plans, customers
        ),
        "duplicate_accounts": lambda: duplicate_accounts(customers, members),
    }
    return row_counts(store_reports(spark, output_dir, reports), "report")


def run_activity_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preview: bool = True,
    percentiles: Sequence[float] = PERCENTILES,
    stages: Sequence[str] = ONBOARDING_STAGES,
    tier: str = FREE_TIER,
    length: int = DEFAULT_TOP_K,
    normalized_log: str | None = None,
) -> DataFrame:
    """Parse the log once, write the four usage reports, print short previews and return the row counts."""
    if normalized_log:
        logs = read_activity(spark, data_dir, normalized_log)
    else:
        normalized_df = normalize_activity(
            *read_validated_tables(spark, data_dir, "user_activity_logs")
        )
        logs = materialize(normalized_df.drop("log_id", "received_at"))
    reports = {
        "weekly_sessions": lambda: weekly_sessions(logs, percentiles),
        "feature_retention_7d": lambda: feature_retention(logs),
        "onboarding_funnel": lambda: onboarding_funnel(logs, stages),
        "top_engaged_free_customers": lambda: top_engaged_customers(logs, tier, length),
    }
    report_tables = store_reports(spark, output_dir, reports)
    if preview:
        report_tables["weekly_sessions"].orderBy("customer_id", "year", "week").limit(
            5
        ).show()
        preview_feature_retention(report_tables["feature_retention_7d"]).show()
    return row_counts(report_tables, "report")


def run_dashboard_refresh_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the five dashboard tables from shared cleaning and segmentation steps and return their row counts."""
    customers, subscriptions, events, plans = read_validated_tables(
        spark, data_dir, "customers", "subscriptions", "product_events", "plans"
    )
    clean_df = materialize(clean_events(events))
    segmented_df = with_segment(subscriber_usage(customers, subscriptions, clean_df))
    reports = {
        "segment_summary": lambda: dashboard.segment_summary(segmented_df),
        "churn_by_feature_use": lambda: dashboard.churn_by_feature_use(segmented_df),
        "daily_activity_patterns": lambda: dashboard.daily_activity_patterns(clean_df),
        "duration_by_segment": lambda: dashboard.duration_by_segment(
            dashboard.duration_counts(clean_df), segmented_df
        ),
        "dashboard_filter_totals": lambda: dashboard.dashboard_filter_totals(
            segmented_df, subscriptions, plans
        ),
    }
    return row_counts(store_reports(spark, output_dir, reports), "report")


def run_account_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the business table rows that fail an integrity check and return the violation count per check."""
    plans, *tables = read_validated_tables(spark, data_dir, *BUSINESS_TABLES)
    path = f"{resolve_output_folder(spark, output_dir)}/integrity_violations"
    return integrity_summary(
        write_table(integrity_violations(plans, *tables), path), *tables
    )
