"""Streaming alerts for downgrades preceded by a high number of support tickets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staywise.operators.increments import find_existing_rows
from staywise.operators.rows import union_tables
from staywise.plans.subscriptions.changes import downgrade_alerts
from staywise.sources.batch_tables import KeyedTable
from staywise.sources.history import HistoryTable, hash_partition
from staywise.sources.scratch import cached
from staywise.sources.snapshot import read_validated_tables, stream_table
from staywise.streaming.job import StreamJob


class DowngradeAlerts(StreamJob):
    """Creates, updates and retracts alerts as subscriptions and support tickets arrive.

    A late subscription can fall between two others and invalidate a downgrade, which a stream-stream join
    could not retract. Both streams are therefore persisted, and each micro-batch re-evaluates its customers.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self._history = HistoryTable(
            spark,
            f"{self.folder}/account_history",
            "customer_id bigint, created_at timestamp, subscription_id bigint, plan_id bigint",
            hash_partition("customer_id"),
        )
        schema = "subscription_id bigint, customer_id bigint, downgraded_at timestamp, tickets bigint"
        self._alerts = KeyedTable(
            spark, f"{self.folder}/downgrade_alerts", schema, keys=["subscription_id"]
        )

    def sinks(
        self, subscriptions: DataFrame, tickets: DataFrame, plans: DataFrame
    ) -> Mapping[str, DataStreamWriter]:
        # After the union, ticket rows are identified by a null subscription_id.
        writer = (
            union_tables([subscriptions, tickets])
            .dropna(subset=["customer_id", "created_at"])
            .writeStream
        )
        return {
            "downgrade_alerts": writer.foreachBatch(
                lambda df, batch_id: self._reassess(df, plans, batch_id)
            )
        }

    def _reassess(self, batch_df: DataFrame, plans: DataFrame, batch_id: int) -> None:
        new_rows = self._history.write(batch_id, batch_df)
        existing_alerts = find_existing_rows(
            self._alerts.read(before=batch_id), new_rows, ["customer_id"]
        )
        with cached(
            self._history.matches(batch_id, new_rows, ["customer_id"])
        ) as existing_rows:
            history = union_tables([existing_rows, new_rows])
            is_ticket = F.col("subscription_id").isNull()
            updated_alerts = downgrade_alerts(
                history.filter(~is_ticket), plans, history.filter(is_ticket)
            )
            self._alerts.replace(batch_id, existing_alerts, updated_alerts)

    def read(self) -> DataFrame:
        return self._alerts.read()


def run_stream_downgrade_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream alerts for downgrades preceded by more than three support tickets."""
    streams = [
        stream_table(spark, data_dir, table)
        for table in ("subscriptions", "support_tickets")
    ]
    return DowngradeAlerts(spark, output_dir).run(
        *streams, *read_validated_tables(spark, data_dir, "plans"), every=every
    )
