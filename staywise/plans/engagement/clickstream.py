"""Clickstream analysis of page-to-page transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.arithmetic import safe_divide
from staywise.operators.skew import (
    run_with_skew_handling,
    repartition_by_key,
    join_group_aggregates,
)
from staywise.operators.windows import with_window_columns, previous
from staywise.plans.activity.log import with_time
from staywise.sources.snapshot import read_table


def page_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between consecutive page views by the same user on the same device and UTC day.

    A page is a path without its query string. Views are deduplicated, and timestamp ties are broken
    by page. ``share`` is the fraction of all transitions from that page on that device.
    """

    def with_previous_page(events: DataFrame, spread: bool) -> DataFrame:
        page_views = with_time(events).select(
            "user_id",
            F.col("client_info.device").alias("device"),
            "event_date",
            "event_time",
            F.substring_index("client_info.page_path", "?", 1).alias("to_page"),
        )
        return with_window_columns(
            repartition_by_key(page_views, "user_id", spread).distinct(),
            ["user_id", "device", "event_date"],
            ["event_time", "to_page"],
            {"from_page": previous("to_page")},
            spread=spread,
        )

    transition_counts = (
        run_with_skew_handling(
            with_previous_page,
            "user_id",
            events.filter("user_id != 0 AND client_info.page_path IS NOT NULL"),
        )
        .filter("from_page IS NOT NULL")
        .groupBy("device", "from_page", "to_page")
        .agg(F.count("*").alias("transitions"))
    )
    outgoing_totals = transition_counts.groupBy("device", "from_page").agg(
        F.sum("transitions").alias("departures")
    )
    with_totals = join_group_aggregates(
        transition_counts, outgoing_totals, ["device", "from_page"]
    )
    return with_totals.select(
        *transition_counts.columns,
        safe_divide("transitions", "departures").alias("share")
    )


def run_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page-to-page clickstream transitions by device."""
    return page_transitions(read_table(spark, data_dir, "product_events"))
