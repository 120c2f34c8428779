"""SCD Type 2 history of subscription plan and status, built from a snapshot and its subsequent change feed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.operators.rows import union_tables
from staywise.operators.skew import run_with_skew_handling, repartition_by_key
from staywise.operators.windows import (
    following,
    with_window_columns,
    previous,
    running_sum,
)

# The change_kind value for deletes. All other operations carry the full new row.
DELETE_OPERATION = "delete"


def subscription_status_history(
    subscriptions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build one numbered version for each interval in which a subscription's plan and status are unchanged.

    Changes are deduplicated and applied in ``change_id`` order. ``valid_from`` is null for the snapshot
    version, and ``valid_to`` is null for the current version. A delete closes a version without opening
    a new one.
    """
    keys = ["subscription_id"]
    order_by = [F.asc_nulls_first("change_id")]
    state = F.struct("plan_id", "status")
    state_after_change = F.when(F.col("change_kind") != DELETE_OPERATION, state)

    def build_versions(
        subscriptions: DataFrame, changes: DataFrame, spread: bool
    ) -> DataFrame:
        initial_states = subscriptions.select(*keys, state.alias("state"))
        changed_states = changes.select(
            *keys, "change_id", "changed_at", state_after_change.alias("state")
        )
        states = repartition_by_key(
            union_tables([initial_states, changed_states]), "subscription_id", spread
        ).distinct()
        with_previous = with_window_columns(
            states, keys, order_by, {"state_before": previous("state")}, spread=spread
        )
        transitions = with_previous.filter("NOT state <=> state_before")
        version_cols = {
            "valid_to": following("changed_at"),
            "version": running_sum(F.col("state").isNotNull().cast("int")),
        }
        return with_window_columns(
            transitions, keys, order_by, version_cols, spread=spread
        ).filter("state IS NOT NULL")

    return run_with_skew_handling(
        build_versions, "subscription_id", subscriptions, changes
    ).selectExpr(
        "subscription_id",
        "int(version) AS version",
        "state.*",
        "changed_at AS valid_from",
        "valid_to",
    )


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at ``as_of``, for point-in-time reporting."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of)
    return history.filter(
        has_started & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of))
    )
