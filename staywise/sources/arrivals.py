"""Processed-file tracking for incremental ingestion."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staywise.sources.batch_tables import BatchTable
from staywise.sources.snapshot import read_validated_tables, read_table, table_path

_FILE_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp"


class ProcessedFileLog:
    """A log of processed files. It does not rely on row timestamps, so data can arrive arbitrarily late."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._consumed = BatchTable(spark, path, _FILE_SCHEMA)

    @contextmanager
    def new_rows(self, data_dir: str, table: str) -> Iterator[DataFrame]:
        """Yield the rows of a table's new and modified files, and mark the files as processed on success.

        Delivery is at-least-once: rows are redelivered after an interruption or when a file has grown,
        so the ``with`` block must be idempotent.
        """
        read_validated_tables(self._spark, data_dir, table)
        processed_files = self._consumed.read()
        source_files = (
            self._spark.read.format("binaryFile")
            .load(table_path(data_dir, table))
            .select("_metadata.*")
        )
        new_files = source_files.select(*processed_files.columns).subtract(
            processed_files
        )
        # Read the table after listing the files, so it includes every file that will be marked as processed.
        df = read_table(self._spark, data_dir, table)
        if not processed_files.isEmpty():
            # Spark uses this metadata filter to prune files, so the others are never opened.
            path_hashes = [
                str(path_hash)
                for (path_hash,) in new_files.selectExpr(
                    "xxhash64(file_path)"
                ).collect()
            ]
            df = df.filter(
                f"xxhash64(_metadata.file_path) IN ({', '.join(path_hashes)})"
                if path_hashes
                else "false"
            )
        yield df
        if not new_files.isEmpty():
            self._consumed.write(self._consumed.next_batch(), new_files)
