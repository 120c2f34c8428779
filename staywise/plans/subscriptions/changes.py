"""Plan changes and the support tickets that precede them.

A plan change is recorded as a new subscription. Its predecessors are all of the customer's subscriptions
at the latest strictly earlier ``created_at``, so subscriptions with the same timestamp never precede each other.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.arithmetic import MONEY_TYPE, safe_divide
from staywise.functions.utc import day_start
from staywise.operators.rows import union_tables
from staywise.operators.skew import (
    balanced_join,
    run_with_skew_handling,
    repartition_by_key,
)
from staywise.operators.temporal import asof_join, with_trailing_count
from staywise.operators.windows import with_window_columns, previous
from staywise.sources.snapshot import read_tables
from staywise.vocabulary import DEFAULT_AS_OF

# Lookback window for counting tickets before a plan change; counts above the threshold indicate risk.
LOOKBACK_DAYS = 30
TICKET_THRESHOLD = 3


def plan_changes(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return one row per subscription and predecessor, with the price change and its direction."""

    def join_predecessors(subscriptions: DataFrame, spread: bool) -> DataFrame:
        predecessors = subscriptions.select(
            "customer_id",
            F.col("created_at").alias("previous_at"),
            F.col("subscription_id").alias("previous_subscription_id"),
            F.col("plan_id").alias("previous_plan_id"),
        )
        timestamps = predecessors.select(
            "customer_id", "previous_at", "previous_subscription_id"
        )
        successors = (
            asof_join(
                subscriptions,
                timestamps,
                "customer_id",
                "created_at",
                "previous_at",
                strict=True,
                spread=spread,
            )
            .dropna(subset=["previous_at"])
            .drop("previous_subscription_id")
        )
        # The as-of join returns only one predecessor; join back on its timestamp to include ties.
        join_fn = balanced_join if spread else DataFrame.join
        return join_fn(successors, predecessors, ["customer_id", "previous_at"])

    previous_plans = plans.selectExpr(
        "plan_id AS previous_plan_id",
        "plan_name AS previous_plan",
        "monthly_price_usd AS previous_price",
    )
    price_change = F.col("monthly_price_usd") - F.col("previous_price")
    subscription_history = subscriptions.select(
        "subscription_id", "customer_id", "plan_id", "created_at"
    )
    return (
        run_with_skew_handling(join_predecessors, "customer_id", subscription_history)
        .join(plans, "plan_id", "left")
        .join(previous_plans, "previous_plan_id", "left")
        .select(
            "subscription_id",
            "previous_subscription_id",
            "customer_id",
            F.col("created_at").alias("changed_at"),
            "previous_plan",
            F.col("plan_name").alias("current_plan"),
            price_change.cast(MONEY_TYPE).alias("price_change"),
            _classify_price_change(price_change).alias("direction"),
        )
    )


def downgrades_after_tickets(
    subscriptions: DataFrame,
    plans: DataFrame,
    tickets: DataFrame,
    as_of: date,
    recent_days: int = 90,
    lookback_days: int = LOOKBACK_DAYS,
    threshold: int = TICKET_THRESHOLD,
) -> DataFrame:
    """Return customers who recently downgraded after more than ``threshold`` tickets.

    Ticket counts are summed per customer and pair of plan names. A ticket counts once for each downgrade
    it precedes, including downgrades between subscriptions with tied timestamps.
    """
    cutoff_date = as_of - timedelta(days=recent_days)

    def sum_downgrade_tickets(
        subscriptions: DataFrame, tickets: DataFrame, spread: bool
    ) -> DataFrame:
        changes = _get_priced_plan_changes(subscriptions, plans, spread)
        downgrades = changes.filter(
            (F.col("direction") == "downgrade")
            & (F.col("changed_at") >= day_start(cutoff_date))
        )
        return (
            _with_trailing_ticket_count(downgrades, tickets, lookback_days, spread)
            .groupBy("customer_id", "previous_plan", "current_plan")
            .agg(
                F.sum(F.col("tickets") * F.col("pairs")).alias(
                    "tickets_before_downgrade"
                )
            )
        )

    recent_tickets = tickets.filter(
        F.col("created_at") >= day_start(cutoff_date - timedelta(days=lookback_days))
    )
    ticket_totals = run_with_skew_handling(
        sum_downgrade_tickets, "customer_id", subscriptions, recent_tickets
    )
    return ticket_totals.filter(F.col("tickets_before_downgrade") > threshold).orderBy(
        "customer_id"
    )


def downgrade_alerts(
    subscriptions: DataFrame,
    plans: DataFrame,
    tickets: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    threshold: int = TICKET_THRESHOLD,
) -> DataFrame:
    """Return subscriptions of any age that are cheaper than a predecessor and follow over ``threshold`` tickets."""

    def find_high_ticket_downgrades(
        subscriptions: DataFrame, tickets: DataFrame, spread: bool
    ) -> DataFrame:
        downgrades = _get_priced_plan_changes(subscriptions, plans, spread).filter(
            "direction = 'downgrade'"
        )
        deduped = downgrades.select("customer_id", "changed_at", "plan_id").distinct()
        return _with_trailing_ticket_count(
            deduped, tickets, lookback_days, spread
        ).filter(F.col("tickets") > threshold)

    alerts = run_with_skew_handling(
        find_high_ticket_downgrades, "customer_id", subscriptions, tickets
    )
    return (
        subscriptions.withColumnRenamed("created_at", "changed_at")
        .join(alerts, ["customer_id", "changed_at", "plan_id"])
        .select(
            "subscription_id",
            "customer_id",
            F.col("changed_at").alias("downgraded_at"),
            "tickets",
        )
    )


def tickets_before_outcomes(
    customers: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    tickets: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Summarize ticket volume before upgrades, downgrades and churn.

    Plan changes are deduplicated by customer, timestamp and direction.
    """

    def count_tickets(
        customers: DataFrame, subscriptions: DataFrame, tickets: DataFrame, spread: bool
    ) -> DataFrame:
        changes = _get_priced_plan_changes(subscriptions, plans, spread).filter(
            "direction != 'lateral'"
        )
        outcome_events = union_tables(
            [
                changes.selectExpr(
                    "customer_id", "changed_at", "direction AS outcome"
                ).distinct(),
                customers.selectExpr(
                    "customer_id", "churned_at AS changed_at", "'churn' AS outcome"
                ),
            ]
        )
        return _with_trailing_ticket_count(
            outcome_events, tickets, lookback_days, spread
        )

    return (
        run_with_skew_handling(
            count_tickets, "customer_id", customers, subscriptions, tickets
        )
        .groupBy("outcome")
        .agg(
            F.count("*").alias("moments"),
            F.sum("tickets").alias("tickets"),
            safe_divide(F.sum("tickets"), F.count("*")).alias("avg_tickets"),
            F.count_if(F.col("tickets") > TICKET_THRESHOLD).alias("moments_over_three"),
        )
    )


def _get_priced_plan_changes(
    subscriptions: DataFrame, plans: DataFrame, spread: bool
) -> DataFrame:
    """Return changes between priced plans, with the number of subscription ``pairs`` each row represents.

    Subscriptions with the same customer and timestamp are pre-aggregated by plan, so the size of each
    collected array is bounded by the number of plans.
    """
    subscription_history = subscriptions.dropna(subset=["created_at"]).select(
        "customer_id", "created_at", "plan_id"
    )
    plan_struct = F.struct("plan_id", "plan_name", "monthly_price_usd", "count")
    plans_by_time = (
        repartition_by_key(subscription_history, "customer_id", spread)
        .groupBy("customer_id", "created_at", "plan_id")
        .count()
        .join(plans, "plan_id", "left")
        .groupBy("customer_id", "created_at")
        .agg(
            F.collect_list(
                F.when(F.col("monthly_price_usd").isNotNull(), plan_struct)
            ).alias("held")
        )
    )
    return (
        with_window_columns(
            plans_by_time,
            ["customer_id"],
            ["created_at"],
            {"held_before": previous("held")},
            spread=spread,
        )
        .withColumn("old", F.explode("held_before"))
        .withColumn("new", F.explode("held"))
        .select(
            "customer_id",
            F.col("created_at").alias("changed_at"),
            "new.plan_id",
            F.col("old.plan_name").alias("previous_plan"),
            F.col("new.plan_name").alias("current_plan"),
            _classify_price_change(
                F.col("new.monthly_price_usd") - F.col("old.monthly_price_usd")
            ).alias("direction"),
            (F.col("old.count") * F.col("new.count")).alias("pairs"),
        )
    )


def _classify_price_change(price_change: Column) -> Column:
    return (
        F.when(price_change > 0, "upgrade")
        .when(price_change < 0, "downgrade")
        .when(price_change == 0, "lateral")
        .otherwise("unknown")
    )


def _with_trailing_ticket_count(
    changes: DataFrame, tickets: DataFrame, days: int, spread: bool
) -> DataFrame:
    return with_trailing_count(
        changes,
        tickets,
        "customer_id",
        "changed_at",
        "created_at",
        days=days,
        name="tickets",
        spread=spread,
    )


def run_plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every plan change as an upgrade, a downgrade, lateral or unknown."""
    return plan_changes(*read_tables(spark, data_dir, "subscriptions", "plans"))


def run_downgrades_after_tickets(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find downgrades in the last 90 days that followed more than three tickets within 30 days."""
    return downgrades_after_tickets(
        *read_tables(spark, data_dir, "subscriptions", "plans", "support_tickets"),
        as_of
    )


def run_tickets_before_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets in the 30 days before upgrades, downgrades and churn."""
    return tickets_before_outcomes(
        *read_tables(
            spark, data_dir, "customers", "subscriptions", "plans", "support_tickets"
        )
    )
