"""Streaming jobs that clean product events and aggregate them per customer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from staywise.jobs.tables import CleanEventsTable
from staywise.operators.increments import find_existing_rows
from staywise.operators.rows import union_tables
from staywise.plans.engagement.cleaning import filter_valid_events
from staywise.plans.engagement.merge import (
    TOTALS_SCHEMA,
    combine_totals,
    event_totals,
    subscribers,
)
from staywise.plans.engagement.segments import session_count
from staywise.sources.batch_tables import KeyedTable
from staywise.sources.scratch import materialize
from staywise.sources.snapshot import read_validated_tables, stream_table
from staywise.streaming.job import StreamJob


class CleanEvents(StreamJob):
    """Appends valid, deduplicated events. Duplicates are detected no matter how late they arrive."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self._events = CleanEventsTable(spark, f"{self.folder}/clean_event_batches")

    def sinks(self, events: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "clean_events": filter_valid_events(events).writeStream.foreachBatch(
                self._events.append
            )
        }

    def read(self) -> DataFrame:
        return self._events.read()


class CustomerEngagement(StreamJob):
    """Maintains session count, average duration, feature usage and last event time for a fixed set of subscribers.

    Each micro-batch aggregates its new events and merges them into the stored totals of the affected customers only.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        schema = f"{TOTALS_SCHEMA}, session_count bigint"
        self._customers = KeyedTable(
            spark, f"{self.folder}/customer_engagement", schema, keys=["customer_id"]
        )
        self._counted = CleanEventsTable(spark, f"{self.folder}/counted_events")

    def sinks(
        self, events: DataFrame, customers: DataFrame, subscriptions: DataFrame
    ) -> Mapping[str, DataStreamWriter]:
        accounts = materialize(
            subscribers(customers, subscriptions).select("customer_id", "subscriptions")
        )
        writer = filter_valid_events(events).writeStream
        return {
            "customer_engagement": writer.foreachBatch(
                lambda df, batch_id: self._add(df, accounts, batch_id)
            )
        }

    def _add(self, events: DataFrame, accounts: DataFrame, batch_id: int) -> None:
        new_events = self._counted.append(events, batch_id)
        existing_totals = find_existing_rows(
            self._customers.read(before=batch_id), new_events, ["customer_id"]
        )
        totals = combine_totals(
            union_tables([existing_totals, event_totals(new_events)])
        ).join(accounts, "customer_id")
        self._customers.upsert(
            batch_id, totals.withColumn("session_count", session_count())
        )

    def read(self) -> DataFrame:
        return self._customers.read().select(
            "customer_id",
            "session_count",
            "avg_session_duration",
            "used_feature_x",
            "last_event_at",
        )


def run_stream_clean_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean and deduplicate the product event stream and append it to a table."""
    return CleanEvents(spark, output_dir).run(
        stream_table(spark, data_dir, "product_events"), every=every
    )


def run_stream_customer_engagement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each customer's engagement metrics as product events arrive."""
    events = stream_table(spark, data_dir, "product_events")
    account_tables = read_validated_tables(
        spark, data_dir, "customers", "subscriptions"
    )
    return CustomerEngagement(spark, output_dir).run(
        events, *account_tables, every=every
    )
