"""Incrementally maintained tables. The cost of a load is roughly proportional to the number of affected rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.utc import utc_day
from staywise.operators.increments import find_existing_rows
from staywise.operators.rows import union_tables
from staywise.operators.skew import run_with_skew_handling
from staywise.plans.activity.estimates import daily_user_sketches
from staywise.plans.activity.log import with_customer
from staywise.plans.activity.sessions import (
    WEEK_KEYS,
    extract_weekly_session_durations,
    summarize_weeks,
)
from staywise.plans.engagement.cleaning import CLEAN_COLUMNS, filter_valid_events
from staywise.plans.engagement.merge import (
    TOTALS_SCHEMA,
    combine_totals,
    event_totals,
    subscribers,
    with_usage,
)
from staywise.plans.engagement.segments import with_segment
from staywise.plans.subscriptions.history import DELETE_OPERATION
from staywise.sources.batch_tables import (
    TOMBSTONE_COLUMN,
    VERSION_COLUMN,
    BatchTable,
    KeyedTable,
)
from staywise.sources.history import HistoryTable, weekly_partition
from staywise.sources.schemas import TABLE_SCHEMAS, get_table_ddl
from staywise.sources.scratch import cached


class CleanEventsTable:
    """Cleaned product events, deduplicated against the full history."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "user_id bigint, customer_id string, event_type string, timestamp timestamp,"
            " session_duration double, event_date date"
        )
        self._events = HistoryTable(
            spark,
            path,
            schema,
            weekly_partition("event_date", "user_id", "customer_id"),
        )

    def append(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the events not in any earlier batch. Expects the output of ``filter_valid_events``."""
        dated_df = events.withColumn("event_date", utc_day("timestamp"))
        with self._events.unseen(batch_id, dated_df, dated_df.columns) as new_events:
            return self._events.write(batch_id, new_events)

    def read(self) -> DataFrame:
        """Return all stored events."""
        return self._events.read().select(*CLEAN_COLUMNS)


def load_checksum() -> Column:
    """Return an aggregate checksum over log rows that changes when a row is added."""
    return F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("log_id"))).alias("checksum")


class WeeklySessionsTable:
    """The exact weekly sessions report, maintained incrementally from the activity log.

    Exact quartiles cannot be merged, so each load's session durations are also stored. A load recomputes
    only the affected customer-weeks, regardless of their age.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._sessions = BatchTable(
            spark,
            f"{base_dir}/sessions",
            "customer_id bigint, monday date, duration double",
        )
        self._receipts = BatchTable(
            spark, f"{base_dir}/loads", "load string, checksum bigint"
        )
        self._weeks = KeyedTable(
            spark,
            f"{base_dir}/weekly_sessions",
            "customer_id bigint, year int, week int, sessions bigint, p25 double, p50 double, p75 double",
            keys=["customer_id", "year", "week"],
        )

    def loaded(self) -> list[str]:
        """Return the names of the completed loads."""
        return self._receipts.batches()

    def checksums(self) -> dict[str, int]:
        """Return the :func:`load_checksum` of each completed load, keyed by load name."""
        return dict(self._receipts.read().collect())

    def load(self, name: str, logs: DataFrame) -> None:
        """Load log rows as a named batch. Reloading a name with the same rows or a superset overwrites the batch."""
        new_df = self._sessions.write(
            name,
            extract_weekly_session_durations(with_customer(logs)).sortWithinPartitions(
                "monday"
            ),
        )
        other_loads_df = self._sessions.read(
            [load for load in self._sessions.batches() if load != name]
        )
        batch_id = self._weeks.next_batch()
        with cached(
            find_existing_rows(other_loads_df, new_df, WEEK_KEYS, "monday")
        ) as existing_df:
            affected_df = union_tables([existing_df, new_df]).withColumn(
                "week_hash", F.xxhash64(*WEEK_KEYS)
            )
            self._weeks.upsert(
                batch_id,
                run_with_skew_handling(summarize_weeks, "week_hash", affected_df),
            )
        self._receipts.write(name, logs.agg(F.lit(name).alias("load"), load_checksum()))

    def read(self) -> DataFrame:
        """Return the report for all loaded data."""
        return self._weeks.read()


class UserSketchesTable:
    """Daily HyperLogLog sketches (at most 16 KB each) for estimating distinct users over any date range."""

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = "event_date date, users binary"
        self._days = KeyedTable(
            spark, f"{base_dir}/daily_user_sketches", schema, keys=["event_date"]
        )

    def update(self, logs: DataFrame) -> None:
        """Merge log rows of any date into the daily sketches. Adding a user to a sketch is idempotent."""
        merged_df = (
            union_tables(
                [
                    self._days.read(),
                    daily_user_sketches(logs).withColumn("reached", F.lit(True)),
                ]
            )
            .groupBy("event_date")
            .agg(
                F.hll_union_agg("users").alias("users"),
                F.bool_or("reached").alias("reached"),
            )
        )
        self._days.upsert(self._days.next_batch(), merged_df.filter("reached"))

    def read(self) -> DataFrame:
        """Return all daily sketches."""
        return self._days.read()


class SubscriptionsTable:
    """The subscriptions table, maintained from its change data capture (CDC) feed.

    The highest change id takes precedence and deletes leave a tombstone, so changes may arrive late,
    duplicated or split across arbitrary batches.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._rows = KeyedTable(
            spark,
            f"{base_dir}/subscriptions",
            get_table_ddl("subscriptions"),
            keys=["subscription_id"],
        )

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Store the snapshot that the feed follows, unless the table already exists."""
        if not self._rows.batches():
            self._rows.upsert(
                0, snapshot_df.withColumn(VERSION_COLUMN, F.lit(None).cast("long"))
            )

    def apply(self, changes: DataFrame) -> None:
        """Apply one batch of the change feed, using the latest change for each subscription."""
        row = F.struct(
            *TABLE_SCHEMAS["subscriptions"],
            (F.col("change_kind") == DELETE_OPERATION).alias(TOMBSTONE_COLUMN),
        )
        latest_changes = changes.groupBy("subscription_id").agg(
            F.max_by(row, "change_id").alias("row"),
            F.max("change_id").alias(VERSION_COLUMN),
        )
        self._rows.upsert(
            self._rows.next_batch(), latest_changes.select("row.*", VERSION_COLUMN)
        )

    def read(self) -> DataFrame:
        """Return the current state of all non-deleted subscriptions."""
        return self._rows.read()


class SegmentsTable:
    """Engagement segments, versioned by refresh date.

    A refresh cleans only its input events and adds the totals of the new events to the stored totals.
    Segments are relative, so all customers are then re-ranked, but only changed rows are written.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = "customer_id string, session_count bigint, avg_session_duration double, segment string"
        self._rows = KeyedTable(
            spark, f"{base_dir}/engagement_segments", schema, keys=["customer_id"]
        )
        self._events = CleanEventsTable(spark, f"{base_dir}/segmented_events")
        self._totals = BatchTable(spark, f"{base_dir}/segmented_totals", TOTALS_SCHEMA)

    def refreshed_on(self) -> list[date]:
        """Return the dates of the completed refreshes, oldest first."""
        return [date.fromordinal(batch_id) for batch_id in self._rows.batches()]

    def refresh(
        self,
        as_of: date,
        customers: DataFrame,
        subscriptions: DataFrame,
        events: DataFrame,
    ) -> None:
        """Write or overwrite a date's segments. ``events`` must include all new events and may repeat old ones."""
        if self._rows.next_batch() - 1 > as_of.toordinal():
            raise ValueError(
                f"the segments have already been refreshed for a day after {as_of}"
            )
        batch_id = self._totals.next_batch()
        self._totals.write(
            batch_id,
            event_totals(self._events.append(filter_valid_events(events), batch_id)),
        )
        usage_df = with_usage(
            subscribers(customers, subscriptions), combine_totals(self._totals.read())
        )
        self._rows.replace(
            as_of.toordinal(), self.read(before=as_of), with_segment(usage_df)
        )

    def read(self, before: date | None = None) -> DataFrame:
        """Return the current segments, or the latest version prior to ``before`` if given."""
        return self._rows.read(before.toordinal() if before else None)
