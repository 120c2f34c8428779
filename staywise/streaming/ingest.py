"""Streaming ingestion that routes export lines to their collection or to a quarantine table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staywise.functions.arithmetic import coalesce_zero
from staywise.functions.json_values import as_time_text, parse_declared_fields
from staywise.functions.parsing import event_time
from staywise.functions.utc import utc_day
from staywise.operators.rows import literal_table, union_tables
from staywise.sources.batch_tables import BatchTable
from staywise.sources.history import HistoryTable, weekly_partition
from staywise.sources.schemas import get_table_ddl
from staywise.sources.scratch import cached
from staywise.sources.snapshot import stream_table
from staywise.streaming.job import StreamJob

_DOCUMENT_SCHEMA = f"{get_table_ddl('document_exports')}, event_date date, batch bigint"

# event_date is derived from the line text. Including it in the key prunes duplicate lookups to that week.
_DEDUP_KEYS = ["collection_name", "event_date", "digest"]
_DEDUP_KEY_SCHEMA = "collection_name string, event_date date, digest binary"


class DocumentIngest(StreamJob):
    """Writes deduplicated documents and quarantines lines that do not parse as documents.

    Each collection is stored in the partition directory ``documents/collection_name=<name>``.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.quarantine = BatchTable(
            spark, f"{self.folder}/quarantined_lines", get_table_ddl("document_exports")
        )
        self._arrivals = BatchTable(
            spark, f"{self.folder}/line_counts", "collection_name string, lines bigint"
        )
        self._seen = HistoryTable(
            spark,
            f"{self.folder}/document_digests",
            _DEDUP_KEY_SCHEMA,
            weekly_partition("event_date", "digest"),
        )

    def sinks(self, lines: DataFrame) -> Mapping[str, DataStreamWriter]:
        parsed_lines = (
            lines.withColumn(
                "document", parse_declared_fields("line_text", ["timestamp"])
            )
            .withColumn("sent", as_time_text(F.col("document.timestamp")))
            .select(
                *lines.columns,
                F.col("document").isNotNull().alias("is_document"),
                utc_day(event_time("sent")).alias("event_date"),
            )
        )
        return {"documents": parsed_lines.writeStream.foreachBatch(self._route)}

    def _route(self, lines: DataFrame, batch_id: int) -> None:
        with cached(lines):
            self.quarantine.write(batch_id, lines.filter("NOT is_document"))
            documents = lines.filter("is_document").withColumn(
                "digest", F.unhex(F.sha2("line_text", 256))
            )
            with self._seen.unseen(
                batch_id, documents, _DEDUP_KEYS
            ) as deduped_df, cached(deduped_df) as new_documents:
                self._seen.write(batch_id, new_documents)
                output_df = new_documents.drop("is_document", "digest").withColumn(
                    "batch", F.lit(batch_id)
                )
                sorted_df = output_df.sortWithinPartitions(
                    "collection_name", "event_date"
                )
                writer = sorted_df.write.partitionBy("collection_name", "batch").mode(
                    "overwrite"
                )
                writer.option("partitionOverwriteMode", "dynamic").parquet(
                    f"{self.folder}/documents"
                )
            # Write the line counts last, because they act as the batch's commit marker.
            self._arrivals.write(
                batch_id,
                lines.groupBy("collection_name").agg(F.count("*").alias("lines")),
            )

    def documents(self) -> DataFrame:
        """Return the documents from committed batches, with the source file and line of each retained record."""
        next_batch_id = self._arrivals.next_batch()
        if not next_batch_id:
            return literal_table(self.spark, [], _DOCUMENT_SCHEMA)
        stored_documents = self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(
            f"{self.folder}/documents"
        )
        # Spark reads an empty partition value back as null.
        return stored_documents.filter(F.col("batch") < next_batch_id).fillna(
            {"collection_name": ""}
        )

    def read(self) -> DataFrame:
        """Return total, stored, quarantined and duplicate line counts per collection."""
        committed_batches = self._arrivals.numbered_batches()
        counts = union_tables(
            [
                self._arrivals.read(committed_batches),
                self.documents().select(
                    "collection_name", F.lit(1).alias("stored_documents")
                ),
                self.quarantine.read(committed_batches).select(
                    "collection_name", F.lit(1).alias("quarantined_lines")
                ),
            ]
        )
        return (
            counts.groupBy("collection_name")
            .agg(
                *(
                    coalesce_zero(F.sum(name)).alias(name)
                    for name in ("lines", "stored_documents", "quarantined_lines")
                )
            )
            .withColumn(
                "repeated_lines", F.expr("lines - stored_documents - quarantined_lines")
            )
        )


def run_stream_document_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest export lines as a stream and return ingestion counts per collection."""
    return DocumentIngest(spark, output_dir).run(
        stream_table(spark, data_dir, "document_exports"), every=every
    )
