"""Event-level and user-level onboarding funnels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.functions.arithmetic import drop_off_pct, coalesce_zero
from staywise.operators.quantiles import exact_quantiles
from staywise.operators.rows import literal_table
from staywise.plans.activity.log import read_activity, with_time, with_user
from staywise.vocabulary import ONBOARDING_STAGES

# Each level widens the time slice by a factor of 2^15: from microseconds to about 33 ms, then to about 18 minutes.
_SLICE_BITS = 15
_SLICE_LEVELS = 2


def onboarding_funnel(
    logs: DataFrame, stages: Sequence[str] = ONBOARDING_STAGES
) -> DataFrame:
    """Compute each stage's event count and drop-off from the previous stage, ignoring user and event order."""
    counts = (
        logs.filter(F.col("event_type").isin(*stages))
        .groupBy(F.col("event_type").alias("stage"))
        .count()
    )
    return _with_drop_off(
        counts.withColumnRenamed("count", "event_count"), stages, "event_count"
    )


def stage_events(
    logs: DataFrame, stages: Sequence[str] = ONBOARDING_STAGES
) -> DataFrame:
    """Return ``user_id, micros, stage_index`` for each onboarding event with a valid user and timestamp."""
    return with_time(with_user(logs.filter(F.col("event_type").isin(*stages)))).select(
        "user_id",
        F.unix_micros("event_time").alias("micros"),
        F.array_position(F.lit(list(stages)), F.col("event_type"))
        .cast("int")
        .alias("stage_index"),
    )


def user_journeys(events: DataFrame) -> DataFrame:
    """Return ``user_id, journey``, listing the event at which each signed-up user reaches each stage.

    A stage is reached at its earliest event at or after the previous stage was reached. Each time slice
    only needs one partial journey per possible starting stage: at most 15 events for five stages.
    Slices are pruned to those events before being merged into wider ones, so even a dense burst from
    one user is distributed across tasks and group size is bounded regardless of event volume.
    """
    sorted_events = F.sort_array(F.flatten(F.collect_set("events"))).alias("events")
    partial_journeys = F.transform(
        F.array_distinct("events.stage_index"),
        lambda stage: _build_journey(F.col("events"), stage),
    )
    sliced = events.withColumns(
        {"slice": F.col("micros"), "events": F.array(F.struct("micros", "stage_index"))}
    )
    for _ in range(_SLICE_LEVELS):
        merged = sliced.groupBy(
            "user_id", F.shiftright("slice", _SLICE_BITS).alias("slice")
        ).agg(sorted_events)
        sliced = merged.withColumn("events", F.flatten(partial_journeys))
    return (
        sliced.groupBy("user_id")
        .agg(sorted_events)
        .select("user_id", _build_journey(F.col("events"), F.lit(1)).alias("journey"))
        .filter(F.size("journey") > 0)
    )


def _build_journey(events: Column, first_stage: Column) -> Column:
    def append_if_next_stage(journey: Column, event: Column) -> Column:
        is_next_stage = event["stage_index"] == first_stage + F.size(journey)
        return F.when(is_next_stage, F.array_append(journey, event)).otherwise(journey)

    return F.aggregate(
        events,
        F.array().cast("array<struct<micros:bigint,stage_index:int>>"),
        append_if_next_stage,
    )


def ordered_user_funnel(
    logs: DataFrame, stages: Sequence[str] = ONBOARDING_STAGES
) -> DataFrame:
    """Count users who reach the stages in order, with the drop-off and exact median duration of each step."""
    step_durations = (
        user_journeys(stage_events(logs, stages))
        .select(F.inline("journey"), F.col("journey.micros").alias("times"))
        .select(
            F.element_at(F.lit(list(stages)), F.col("stage_index")).alias("stage"),
            ((F.col("micros") - F.get("times", F.col("stage_index") - 2)) / 1e6).alias(
                "seconds"
            ),
        )
    )
    stage_stats = exact_quantiles(
        step_durations, ["stage"], "seconds", {"median_seconds": 0.5}, spread=True
    )
    funnel = _with_drop_off(
        stage_stats.withColumnRenamed("rows", "users"), stages, "users"
    )
    return funnel.select(
        "stage_index", "stage", "users", "drop_off_pct", "median_seconds"
    )


def onboarding_progress(
    events: DataFrame, stages: Sequence[str] = ONBOARDING_STAGES
) -> DataFrame:
    """Return each user's signup time and furthest stage from the output of :func:`stage_events`."""
    last_event = F.element_at("journey", -1)
    return user_journeys(events).select(
        "user_id",
        F.timestamp_micros(F.element_at("journey", 1)["micros"]).alias("signup_at"),
        last_event["stage_index"].alias("stage_index"),
        F.element_at(F.lit(list(stages)), last_event["stage_index"]).alias("stage"),
        F.timestamp_micros(last_event["micros"]).alias("reached_at"),
    )


def _with_drop_off(
    stage_stats: DataFrame, stages: Sequence[str], count_col: str
) -> DataFrame:
    all_stages = literal_table(
        stage_stats.sparkSession, enumerate(stages, 1), "stage_index int, stage string"
    )
    return (
        all_stages.join(stage_stats, "stage", "left")
        .select("stage_index", *stage_stats.columns)
        .withColumn(count_col, coalesce_zero(count_col))
        .withColumn(
            "drop_off_pct",
            drop_off_pct(
                F.lag(count_col).over(Window.orderBy("stage_index")), F.col(count_col)
            ),
        )
        .orderBy("stage_index")
    )


def run_onboarding_funnel(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[str] = ONBOARDING_STAGES,
    normalized_log: str | None = None,
) -> DataFrame:
    """Report the event count and drop-off at each onboarding stage."""
    return onboarding_funnel(read_activity(spark, data_dir, normalized_log), stages)


def run_ordered_user_funnel(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[str] = ONBOARDING_STAGES,
    normalized_log: str | None = None,
) -> DataFrame:
    """Report how many users reach the onboarding stages in order, and the median duration of each step."""
    return ordered_user_funnel(read_activity(spark, data_dir, normalized_log), stages)
