"""Streaming jobs over the user activity log."""

from collections.abc import Mapping
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staywise.functions.parsing import event_time
from staywise.functions.utc import HOUR_SECONDS, hour_start
from staywise.operators.rows import union_tables
from staywise.plans.activity.funnel import onboarding_progress, stage_events
from staywise.plans.activity.leaders import engagement_scores, get_top_scores
from staywise.plans.activity.log import with_time
from staywise.plans.activity.retention import (
    MASK_KEYS,
    count_retained_users,
    day_masks,
    extract_feature_usage,
)
from staywise.sources.batch_tables import BatchTable, KeyedTable
from staywise.sources.history import HistoryTable, hash_partition, weekly_partition
from staywise.sources.schemas import get_table_ddl
from staywise.sources.snapshot import stream_table
from staywise.streaming.job import StreamJob

# A row is late if it is received more than this many seconds after its event time.
LATE_AFTER_SECONDS = HOUR_SECONDS


class HourlyActivity(StreamJob):
    """Counts total and late events per hour and event type. Rows without a valid event time are quarantined."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        schema = (
            "hour_start timestamp, event_type string, events bigint, late_events bigint"
        )
        self._hours = KeyedTable(
            spark,
            f"{self.folder}/hourly_activity",
            schema,
            keys=["hour_start", "event_type"],
        )
        self.quarantine = BatchTable(
            spark,
            f"{self.folder}/untimed_activity",
            get_table_ddl("user_activity_logs"),
        )

    def sinks(self, logs: DataFrame) -> Mapping[str, DataStreamWriter]:
        is_late = (
            F.unix_micros("received_at") - F.unix_micros("event_time")
            > LATE_AFTER_SECONDS * 1_000_000
        )
        hourly_writer = (
            with_time(logs)
            .groupBy(hour_start("event_time").alias("hour_start"), "event_type")
            .agg(F.count("*").alias("events"), F.count_if(is_late).alias("late_events"))
            .writeStream.outputMode("update")
        )
        invalid_writer = logs.filter(event_time("raw_timestamp").isNull()).writeStream
        return {
            "hourly_activity": hourly_writer.foreachBatch(
                lambda df, batch_id: self._hours.upsert(batch_id, df)
            ),
            "untimed_activity": invalid_writer.foreachBatch(
                lambda df, batch_id: self.quarantine.write(batch_id, df)
            ),
        }

    def read(self) -> DataFrame:
        return self._hours.read()


class FeatureRetention(StreamJob):
    """Maintains daily active users and seven-day retention counts per feature.

    Each micro-batch's activity bitmasks are persisted. When a batch adds days to a mask, the old mask's
    contribution is subtracted and the new one's is added, so late rows also update earlier dates.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        mask_schema = "feature string, user_id bigint, first_day date, mask bigint"
        self._masks = HistoryTable(
            spark,
            f"{self.folder}/day_masks",
            mask_schema,
            weekly_partition("first_day"),
        )
        schema = "feature string, date string, dau bigint, retention_7d bigint"
        self._counts = KeyedTable(
            spark, f"{self.folder}/feature_retention", schema, keys=["feature", "date"]
        )

    def sinks(self, logs: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "feature_retention": extract_feature_usage(logs).writeStream.foreachBatch(
                self._add_uses
            )
        }

    def _add_uses(self, feature_usage: DataFrame, batch_id: int) -> None:
        new_masks = self._masks.write(batch_id, day_masks(feature_usage))
        existing_masks = self._masks.matches(batch_id, new_masks, MASK_KEYS)
        signed_masks = (
            new_masks.join(
                existing_masks.groupBy(*MASK_KEYS).agg(F.bit_or("mask").alias("old")),
                MASK_KEYS,
                "left",
            )
            .selectExpr(
                *MASK_KEYS,
                "stack(2, old, -1, mask | coalesce(old, 0), 1) AS (mask, sign)",
            )
            .filter("mask IS NOT NULL")
        )
        deltas = count_retained_users(signed_masks, weight=F.col("sign")).withColumn(
            "changed", F.expr("dau > 0 OR retention_7d > 0")
        )
        totals = (
            union_tables([deltas, self._counts.read(before=batch_id)])
            .groupBy("feature", "date")
            .agg(
                *(F.sum(name).alias(name) for name in ("dau", "retention_7d")),
                F.bool_or("changed").alias("changed"),
            )
        )
        self._counts.upsert(batch_id, totals.filter("changed"))

    def read(self) -> DataFrame:
        return self._counts.read()


class OnboardingProgress(StreamJob):
    """Tracks the furthest onboarding stage reached by each signed-up user.

    A late event can make any previously received event count towards the funnel, so all onboarding events
    are persisted and each micro-batch recomputes progress for the users it contains.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        event_schema = "user_id bigint, micros bigint, stage_index int"
        self._events = HistoryTable(
            spark,
            f"{self.folder}/stage_events",
            event_schema,
            hash_partition("user_id"),
        )
        schema = "user_id bigint, signup_at timestamp, stage_index int, stage string, reached_at timestamp"
        self._users = KeyedTable(
            spark, f"{self.folder}/onboarding_progress", schema, keys=["user_id"]
        )

    def sinks(self, logs: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "onboarding_progress": stage_events(logs).writeStream.foreachBatch(
                self._add_events
            )
        }

    def _add_events(self, events: DataFrame, batch_id: int) -> None:
        new_events = self._events.write(batch_id, events)
        existing_events = self._events.matches(batch_id, new_events, ["user_id"])
        self._users.upsert(
            batch_id, onboarding_progress(union_tables([existing_events, new_events]))
        )

    def read(self) -> DataFrame:
        return self._users.read()


class TopEngagedCustomers(StreamJob):
    """Maintains a leaderboard of the free-tier customers with the most events.

    Scores never decrease, so each micro-batch only needs to rank the previous leaderboard and the updated scores.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self._lists = BatchTable(
            spark,
            f"{self.folder}/top_customers",
            "customer_id string, engagement_score bigint",
        )

    def sinks(self, logs: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "top_customers": engagement_scores(logs)
            .writeStream.outputMode("update")
            .foreachBatch(self._rank)
        }

    def _rank(self, updated_scores: DataFrame, batch_id: int) -> None:
        candidates = union_tables(
            [get_top_scores(updated_scores), self._list_before(batch_id)]
        )
        scores = candidates.groupBy("customer_id").agg(
            F.max("engagement_score").alias("engagement_score")
        )
        self._lists.write(batch_id, get_top_scores(scores))

    def _list_before(self, batch_id: int | None) -> DataFrame:
        return self._lists.read(list(islice(self._lists.newest_first(batch_id), 1)))

    def read(self) -> DataFrame:
        return get_top_scores(self._list_before(None))


def run_stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain total and late event counts per hour and event type."""
    return HourlyActivity(spark, output_dir).run(
        stream_table(spark, data_dir, "user_activity_logs"), every=every
    )


def run_stream_feature_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily active users and seven-day retention counts per feature."""
    return FeatureRetention(spark, output_dir).run(
        stream_table(spark, data_dir, "user_activity_logs"), every=every
    )


def run_stream_onboarding_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each new user's progress through the onboarding funnel."""
    return OnboardingProgress(spark, output_dir).run(
        stream_table(spark, data_dir, "user_activity_logs"), every=every
    )


def run_stream_top_engaged_free_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a leaderboard of the top 20 free-tier customers by event count."""
    return TopEngagedCustomers(spark, output_dir).run(
        stream_table(spark, data_dir, "user_activity_logs"), every=every
    )
