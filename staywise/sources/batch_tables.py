"""Parquet tables written in batches, for streaming and incremental loads.

Each batch has its own folder and becomes visible only once Spark has written its ``_SUCCESS`` marker.
Rewriting a batch overwrites it, so an interrupted job is safe to rerun. Write cost depends on the batch
size, not the table size. Each table supports only one writer at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staywise.operators.rows import join_null_safe, literal_table, union_tables
from staywise.sources.files import exists, list_folder, partitioned_writer

VERSION_COLUMN = "row_version"
TOMBSTONE_COLUMN = "row_removed"


@dataclass(frozen=True)
class BatchTable:
    """A table made up of the union of its committed batches."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None

    def has(self, batch_id: str | int) -> bool:
        """Return whether a batch is committed."""
        return exists(self.spark, f"{self.path}/{batch_id}/_SUCCESS")

    def batches(self) -> list[str]:
        """Return the names of the committed batches."""
        return sorted(filter(self.has, list_folder(self.spark, self.path)))

    def newest_first(self, before: int | None = None) -> Iterator[int]:
        """Iterate over committed numeric batch IDs in descending order, checking commit markers lazily."""
        batch_ids = sorted(
            (
                int(name)
                for name in list_folder(self.spark, self.path)
                if name.isdigit()
            ),
            reverse=True,
        )
        return (
            batch_id
            for batch_id in batch_ids
            if (before is None or batch_id < before) and self.has(batch_id)
        )

    def numbered_batches(self, before: int | None = None) -> list[int]:
        """Return the committed numeric batch IDs in ascending order."""
        return sorted(self.newest_first(before))

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return next(self.newest_first(), -1) + 1

    def write(self, batch_id: str | int, df: DataFrame) -> DataFrame:
        """Write or overwrite a batch and read it back."""
        writer = partitioned_writer(
            df.select(*StructType.fromDDL(self.schema).names), self.partition_by
        )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self.path}/{batch_id}", mode="overwrite")
        return self.read([batch_id])

    def read(self, batch_ids: Sequence[str | int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if not batch_ids:
            return literal_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        folders = [f"{self.path}/{batch_id}" for batch_id in batch_ids]
        # Spark's partition discovery handles only one root folder at a time.
        return (
            union_tables(map(reader.parquet, folders))
            if self.partition_by
            else reader.parquet(*folders)
        )


class KeyedTable:
    """A merge-on-read table with one row per key, modified by numbered batches of upserts and deletes.

    Reads return the highest version of each key. After ``merge_every`` batches, the table is compacted
    into a new base snapshot, which supersedes all earlier folders and keeps reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_every: int = 32,
    ):
        stored_schema = f"{schema}, {VERSION_COLUMN} bigint, {TOMBSTONE_COLUMN} boolean"
        self._changes = BatchTable(spark, f"{path}/changes", stored_schema)
        self._bases = BatchTable(spark, f"{path}/bases", stored_schema)
        self._keys = list(keys)
        self._merge_every = merge_every

    def batches(self) -> list[int]:
        """Return the IDs of the applied batches."""
        return self._changes.numbered_batches()

    def next_batch(self) -> int:
        """Return the ID following the last applied batch."""
        return self._changes.next_batch()

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Apply the next batch or replay the last one. ``df`` must have at most one row per key.

        Two extra columns are optional: ``row_removed`` marks deletes, and ``row_version`` overrides
        batch order when choosing the latest row for a key.
        """
        defaults = {
            VERSION_COLUMN: F.lit(batch_id).cast("long"),
            TOMBSTONE_COLUMN: F.lit(False),
        }
        missing_cols = {
            name: value for name, value in defaults.items() if name not in df.columns
        }
        self._changes.write(batch_id, df.withColumns(missing_cols))
        if len(self._live_folders(before=batch_id)[1]) >= self._merge_every:
            self._bases.write(batch_id - 1, self._latest_versions(before=batch_id))

    def replace(self, batch_id: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the differences as a batch."""
        old_by_key, new_by_key = (
            df.select(
                F.struct(*self._keys).alias("key"),
                F.struct(*old_df.columns).alias(side),
            )
            for side, df in (("old", old_df), ("new", new_df))
        )
        diff = old_by_key.join(new_by_key, "key", "full").filter("NOT old <=> new")
        changes = diff.select(
            F.coalesce("new", "old").alias("row"),
            F.col("new").isNull().alias(TOMBSTONE_COLUMN),
        )
        self.upsert(batch_id, changes.select("row.*", TOMBSTONE_COLUMN))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as they were just before batch ``before`` was applied."""
        return (
            self._latest_versions(before)
            .filter(~F.col(TOMBSTONE_COLUMN))
            .drop(VERSION_COLUMN, TOMBSTONE_COLUMN)
        )

    def _live_folders(self, before: int | None) -> tuple[list[int], list[int]]:
        base_ids = list(islice(self._bases.newest_first(before), 1))
        return base_ids, sorted(
            takewhile(
                lambda batch_id: not base_ids or batch_id > base_ids[0],
                self._changes.newest_first(before),
            )
        )

    def _latest_versions(self, before: int | None) -> DataFrame:
        base_ids, change_ids = self._live_folders(before)
        base_df = (
            self._bases.read(base_ids)
            if base_ids
            else self._changes.read(change_ids[:1])
        )
        delta_ids = change_ids if base_ids else change_ids[1:]
        if not delta_ids:
            return base_df
        # Rank only the changed keys. As long as they are few enough to broadcast, unchanged rows are not shuffled.
        delta_df = self._changes.read(delta_ids)
        unchanged_df, matched_df = (
            join_null_safe(base_df, delta_df.select(*self._keys), self._keys, how)
            for how in ("left_anti", "left_semi")
        )
        version_window = Window.partitionBy(*self._keys).orderBy(
            F.desc_nulls_last(VERSION_COLUMN)
        )
        ranked_df = union_tables([matched_df, delta_df]).withColumn(
            "_age", F.row_number().over(version_window)
        )
        return union_tables([unchanged_df, ranked_df.filter("_age = 1").drop("_age")])
