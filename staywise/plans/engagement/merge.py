"""Joins between customer accounts and cleaned product events."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.arithmetic import coalesce_zero, safe_divide
from staywise.functions.parsing import whole_number
from staywise.operators.rows import literal_table, union_tables
from staywise.operators.skew import balanced_join, join_group_aggregates
from staywise.plans.engagement.cleaning import (
    clean_events,
    customer_text,
    read_accounts_and_events,
)
from staywise.sources.scratch import materialize
from staywise.sources.snapshot import read_tables
from staywise.vocabulary import KEY_FEATURE

ACCOUNT_COLUMNS = [
    "customer_id",
    "company_name",
    "contact_email",
    "plan_id",
    "status",
    "start_date",
    "end_date",
]
ACCOUNT_SCHEMA = (
    "customer_id bigint, company_name string, contact_email string,"
    " plan_id bigint, status string, start_date date, end_date date"
)
TOTALS_SCHEMA = (
    "customer_id string, events bigint, typed_events bigint, avg_session_duration double,"
    " used_feature_x boolean, last_event_at timestamp"
)

KEY_MATCH_OUTCOMES = [
    "matched",
    "missing",
    "malformed",
    "unknown_customer",
    "no_subscription",
    "repairable",
]


def account_rows(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Inner join subscriptions to customers, returning one row per subscription of a known customer."""
    return subscriptions.join(customers, "customer_id")


def subscription_counts(subscriptions: DataFrame) -> DataFrame:
    """Count all subscriptions, and those with an end date, per ``customer_id`` cast to string."""
    return subscriptions.groupBy(customer_text()).agg(
        F.count("*").alias("subscriptions"), F.count("end_date").alias("ended")
    )


def subscribers(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return :func:`subscription_counts` for known customers, with their ``churned_at``.

    This supports both churn definitions: an ended subscription, and a non-null ``churned_at``.
    """
    return subscription_counts(subscriptions).join(
        customers.select(customer_text(), "churned_at"), "customer_id"
    )


def event_totals(cleaned_events: DataFrame, feature: str = KEY_FEATURE) -> DataFrame:
    """Aggregate event counts, mean duration, feature usage and latest timestamp per ``customer_id``."""
    return cleaned_events.groupBy("customer_id").agg(
        F.count("*").alias("events"),
        F.count("event_type").alias("typed_events"),
        F.avg("session_duration").alias("avg_session_duration"),
        F.bool_or(F.col("event_type").eqNullSafe(feature)).alias("used_feature_x"),
        F.max("timestamp").alias("last_event_at"),
    )


def combine_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge the :func:`event_totals` of several disjoint sets of events into one row per customer."""
    total_duration = F.sum(F.col("avg_session_duration") * F.col("events"))
    return partial_totals.groupBy("customer_id").agg(
        F.sum("events").alias("events"),
        F.sum("typed_events").alias("typed_events"),
        safe_divide(total_duration, F.sum("events")).alias("avg_session_duration"),
        F.bool_or("used_feature_x").alias("used_feature_x"),
        F.max("last_event_at").alias("last_event_at"),
    )


def with_usage(accounts: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join :func:`event_totals` onto a table with one row per customer, filling missing counts with 0."""
    return accounts.join(totals, "customer_id", "left").fillna(
        {"events": 0, "typed_events": 0, "used_feature_x": False}
    )


def subscriber_usage(
    customers: DataFrame,
    subscriptions: DataFrame,
    cleaned_events: DataFrame,
    feature: str = KEY_FEATURE,
) -> DataFrame:
    """Join :func:`subscribers` to their :func:`event_totals`.

    Any count over :func:`merge_customer_events` can be derived by multiplying these columns, so
    downstream analyses can skip the event-level join.
    """
    return with_usage(
        subscribers(customers, subscriptions), event_totals(cleaned_events, feature)
    )


def with_feature_flag(
    accounts: DataFrame, cleaned_events: DataFrame, feature: str = KEY_FEATURE
) -> DataFrame:
    """Add ``used_feature_x`` to a table with one row per customer, reading only the feature's events."""
    feature_events = cleaned_events.filter(F.col("event_type") == feature)
    feature_users = feature_events.groupBy("customer_id").agg(
        F.lit(True).alias("used_feature_x")
    )
    return accounts.join(feature_users, "customer_id", "left").fillna(
        {"used_feature_x": False}
    )


def merge_customer_events(
    accounts: DataFrame,
    cleaned_events: DataFrame,
    feature: str = KEY_FEATURE,
    raw_events: DataFrame | None = None,
) -> DataFrame:
    """Left join each subscription to its customer's cleaned events, keeping one row if there are none.

    ``accounts`` is the output of :func:`account_rows`. ``churned`` means the subscription has an end date.
    Pass ``raw_events`` unless ``cleaned_events`` is materialized: hot keys are cheaper to detect in the raw data.
    """
    # Duplicates cannot affect the flag, so Spark skips deduplication and reads only three columns.
    usage_flags = event_totals(cleaned_events, feature).select(
        "customer_id", "used_feature_x"
    )
    string_keyed_accounts = accounts.withColumn("customer_id", customer_text())
    flagged_accounts = materialize(
        join_group_aggregates(
            string_keyed_accounts, usage_flags, ["customer_id"], "left"
        )
    )
    has_events = F.col("used_feature_x").isNotNull()
    matched = balanced_join(
        flagged_accounts.filter(has_events),
        cleaned_events,
        ["customer_id"],
        right_keys=raw_events,
    )
    return union_tables([matched, flagged_accounts.filter(~has_events)]).select(
        *ACCOUNT_COLUMNS,
        "user_id",
        "event_type",
        "timestamp",
        "session_duration",
        F.col("end_date").isNotNull().alias("churned"),
        F.coalesce("used_feature_x", F.lit(False)).alias("used_feature_x"),
    )


def event_key_match_audit(
    customers: DataFrame, subscriptions: DataFrame, cleaned_events: DataFrame
) -> DataFrame:
    """Count events and distinct join keys by outcome: matched to an account, or the reason for the mismatch.

    A key is 'repairable' if it is a subscriber's ID in a non-canonical format, such as '7.0' or '007'.
    """
    raw_key = F.col("customer_id")
    is_canonical = raw_key == F.col("number").cast("string")
    key_counts = (
        cleaned_events.groupBy("customer_id")
        .count()
        .withColumn("number", whole_number(raw_key))
        .groupBy(
            "number",
            raw_key.isNull().alias("is_missing"),
            is_canonical.alias("is_exact"),
        )
        .agg(F.sum("count").alias("events"), F.count(raw_key).alias("distinct_keys"))
    )
    subscriber_ids = subscriptions.groupBy("customer_id").agg(
        F.lit(True).alias("is_subscribed")
    )
    accounts = customers.join(subscriber_ids, "customer_id", "left").selectExpr(
        "customer_id AS number", "true AS is_known", "is_subscribed"
    )
    outcome = (
        F.when(F.col("is_missing"), "missing")
        .when(F.col("is_exact") & F.col("is_subscribed"), "matched")
        .when(F.col("number").isNull(), "malformed")
        .when(F.col("is_known").isNull(), "unknown_customer")
        .when(F.col("is_subscribed").isNull(), "no_subscription")
        .otherwise("repairable")
    )
    all_outcomes = literal_table(
        cleaned_events.sparkSession,
        [(name,) for name in KEY_MATCH_OUTCOMES],
        "outcome string",
    )
    return (
        key_counts.join(accounts, "number", "left")
        .select(outcome.alias("outcome"), "events", "distinct_keys")
        .unionByName(all_outcomes, allowMissingColumns=True)
        .groupBy("outcome")
        .agg(
            coalesce_zero(F.sum("events")).alias("events"),
            coalesce_zero(F.sum("distinct_keys")).alias("distinct_keys"),
        )
    )


def run_merge_customer_events(
    spark: SparkSession, data_dir: str, feature: str = KEY_FEATURE
) -> DataFrame:
    """Join each subscription to its customer's cleaned events and add churn and feature usage flags."""
    customers, subscriptions, events = read_tables(
        spark, data_dir, "customers", "subscriptions", "product_events"
    )
    return merge_customer_events(
        account_rows(customers, subscriptions), clean_events(events), feature, events
    )


def run_event_key_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned events by account match outcome, and warn if no event matches."""
    audit = materialize(
        event_key_match_audit(*read_accounts_and_events(spark, data_dir))
    )
    if audit.filter("outcome = 'matched' AND events > 0").isEmpty():
        warnings.warn(
            "no event matches any account, so segments and the churn test mean nothing",
            stacklevel=2,
        )
    return audit
