"""Point-in-time customer features, computed as of the start of each cutoff date.

Every table has one row per ``customer_id`` and ``cutoff``, so a single scan of each source serves both
training and scoring. To prevent data leakage, features never use records dated on or after the cutoff,
or the ``status`` and ``end_date`` columns, which are overwritten later.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions.utc import day_start, utc_day
from staywise.plans.subscriptions.lifetimes import creation_sort_key
from staywise.vocabulary import KEY_FEATURE

KEYS = ["customer_id", "cutoff"]

# Length of both the feature lookback window before a cutoff and the churn label window after it.
WINDOW_DAYS = 90
_RECENT_DAYS = 30
_BILLING_DAYS = 180


def customers_at_risk(
    customers: DataFrame, subscriptions: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return known customers who had subscribed and not yet churned at each cutoff.

    Includes subscription history, ``plan_id`` and the label ``churned`` (churn within the next 90 days).
    """
    history = (
        _expand_lookback_windows(subscriptions, utc_day("created_at"), cutoffs)
        .groupBy(*KEYS)
        .agg(
            F.count("*").alias("subscriptions"),
            F.max("age").alias("tenure_days"),
            F.min("age").alias("days_on_plan"),
            F.max(creation_sort_key())["plan_id"].alias("plan_id"),
        )
    )
    days_to_churn = F.datediff(utc_day("churned_at"), "cutoff")
    active = _explode_cutoffs(customers, cutoffs).filter(
        days_to_churn.isNull() | (days_to_churn >= 0)
    )
    return history.join(
        active.select(
            *KEYS, (days_to_churn < WINDOW_DAYS).eqNullSafe(True).alias("churned")
        ),
        KEYS,
    )


def with_price(at_risk: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the list ``price`` of each customer's plan, defaulting to 0 if unknown."""
    prices = plans.select(
        "plan_id", F.col("monthly_price_usd").cast("double").alias("price")
    )
    return at_risk.join(prices, "plan_id", "left").fillna({"price": 0})


def ticket_features(tickets: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Count each customer's tickets in the 90 and 30 days before each cutoff."""
    tickets_in_range = tickets.filter(
        F.col("created_at") >= day_start(min(cutoffs) - timedelta(days=WINDOW_DAYS))
    )
    return (
        _expand_lookback_windows(
            tickets_in_range, utc_day("created_at"), cutoffs, WINDOW_DAYS
        )
        .groupBy(*KEYS)
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(F.col("age") <= _RECENT_DAYS).alias("recent_tickets"),
        )
    )


def ticket_history(tickets: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Count all tickets a customer filed before each cutoff, as ``all_tickets``."""
    return (
        _expand_lookback_windows(tickets, utc_day("created_at"), cutoffs)
        .groupBy(*KEYS)
        .agg(F.count("*").alias("all_tickets"))
    )


def usage_features(
    events: DataFrame, cutoffs: Sequence[date], count_late_rows: bool = False
) -> DataFrame:
    """Aggregate product usage over the 90 days before each cutoff.

    ``events`` must have a numeric ``customer_id`` and an ``event_date``. Late-arriving rows, received
    on or after the cutoff, are excluded unless ``count_late_rows`` is set.
    """
    events_in_range = events.filter(
        F.col("event_date").between(
            min(cutoffs) - timedelta(days=WINDOW_DAYS), max(cutoffs)
        )
    )
    observed = _expand_lookback_windows(
        events_in_range, F.col("event_date"), cutoffs, WINDOW_DAYS
    )
    if not count_late_rows:
        received_at = F.col("received_at")
        observed = observed.filter(
            (received_at < day_start(max(cutoffs)))
            & (received_at < day_start("cutoff"))
        )
    return observed.groupBy(*KEYS).agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("age") <= _RECENT_DAYS).alias("recent_sessions"),
        F.count_if(F.col("event_type") == KEY_FEATURE).alias("feature_sessions"),
        (WINDOW_DAYS + 1 - F.min("age")).alias("freshness"),
    )


def billing_features(
    subscriptions: DataFrame, invoices: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute 30, 90 and 180-day invoice totals and the latest charge within 180 days of each cutoff."""
    lookback_days = {
        f"billed_{days}d": days for days in (_RECENT_DAYS, WINDOW_DAYS, _BILLING_DAYS)
    }
    date_filter = F.col("invoice_date").between(
        min(cutoffs) - timedelta(days=_BILLING_DAYS), max(cutoffs)
    )
    amount = F.col("total_usd")
    per_subscription = (
        _expand_lookback_windows(
            invoices.filter(date_filter), F.col("invoice_date"), cutoffs, _BILLING_DAYS
        )
        .groupBy("subscription_id", "cutoff")
        .agg(
            F.max(
                F.when(amount >= 0, F.struct("invoice_date", "invoice_id", amount))
            ).alias("charge"),
            *(
                F.sum(F.when(F.col("age") <= days, amount)).alias(name)
                for name, days in lookback_days.items()
            ),
        )
    )
    return (
        per_subscription.join(subscriptions, "subscription_id")
        .filter(F.col("created_at") < day_start("cutoff"))
        .groupBy(*KEYS)
        .agg(
            F.max("charge")["total_usd"].alias("last_charge"),
            *(F.sum(name).alias(name) for name in lookback_days),
        )
    )


def invoiced_values(
    subscriptions: DataFrame, invoices: DataFrame, cutoffs: Sequence[date], months: int
) -> DataFrame:
    """Sum invoices over the ``months`` before (``past_value``) and after (``actual_value``) each cutoff.

    These are outcomes, not model features. The training label, ``known_value``, excludes subscriptions
    created on or after the last cutoff.
    """
    invoice_date = F.col("invoice_date")
    amount = F.col("total_usd")
    is_future = invoice_date >= F.col("cutoff")
    invoices_in_range = invoices.filter(
        invoice_date >= F.add_months(F.lit(min(cutoffs)), -months)
    )
    per_subscription = (
        _explode_cutoffs(invoices_in_range, cutoffs)
        .filter(
            (invoice_date >= F.add_months("cutoff", -months))
            & (invoice_date < F.add_months("cutoff", months))
        )
        .groupBy("subscription_id", "cutoff")
        .agg(
            F.sum(F.when(~is_future, amount)).alias("before"),
            F.sum(F.when(is_future, amount)).alias("after"),
        )
    )
    return (
        per_subscription.join(subscriptions, "subscription_id")
        .groupBy(*KEYS)
        .agg(
            F.sum("before").alias("past_value"),
            F.sum("after").alias("actual_value"),
            F.sum(
                F.when(F.col("created_at") < day_start(max(cutoffs)), F.col("after"))
            ).alias("known_value"),
        )
    )


def assemble_features(at_risk: DataFrame, *features: DataFrame) -> DataFrame:
    """Left join feature tables to the at-risk customers, filling missing feature values with 0."""
    for table in features:
        at_risk = at_risk.join(table, KEYS, "left").fillna(
            0, [name for name in table.columns if name not in KEYS]
        )
    return at_risk


def _explode_cutoffs(df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    return df.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))


def _expand_lookback_windows(
    df: DataFrame, date_col: Column, cutoffs: Sequence[date], days: int | None = None
) -> DataFrame:
    """Repeat each row for every later cutoff and add its ``age`` in days (1 is the day before the cutoff)."""
    expanded = (
        _explode_cutoffs(df, cutoffs)
        .withColumn("age", F.datediff("cutoff", date_col))
        .filter("age >= 1")
    )
    return expanded if days is None else expanded.filter(F.col("age") <= days)
