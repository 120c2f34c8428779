"""Full history of a stream, partitioned so that each batch reads only the partitions it needs.

Rows are partitioned by a value derived from their key. Tiered compaction merges every eight batches into
one folder, every eight of those folders into another, and so on. The folders preceding a batch can thus
be computed from its ID without a directory listing, and their number grows logarithmically.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.operators.increments import find_existing_rows
from staywise.operators.rows import join_null_safe
from staywise.sources.batch_tables import BatchTable
from staywise.sources.scratch import cached

_COMPACTION_FACTOR = 8
_NUM_BUCKETS = 32


def hash_partition(*keys: str) -> Column:
    """Return a hash partition expression, for rows that late-arriving data of any date may match."""
    return F.pmod(F.hash(*keys), F.lit(_NUM_BUCKETS))


def weekly_partition(date_col: str, *keys: str) -> Column:
    """Return a weekly partition expression. Rows with a null date are hashed by ``keys`` into separate partitions."""
    return F.coalesce(
        F.floor(F.unix_date(date_col) / 7), -1 - hash_partition(date_col, *keys)
    ).cast("int")


class HistoryTable:
    """A table of batches with consecutive IDs starting at 0. Only the latest batch may be rewritten."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_expr: Column
    ):
        self._folders = BatchTable(
            spark, path, f"{schema}, part int", partition_by="part"
        )
        self._partition = partition_expr

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write or overwrite a batch, run any compaction that is due, and return the stored batch."""
        stored_df = self._folders.write(
            _format_folder_name(batch_id, 1), df.withColumn("part", self._partition)
        )
        batches_per_folder = 1
        while batches_per_folder < _count_batches_in_last_folder(batch_id + 1):
            start_ids = range(
                batch_id + 1 - batches_per_folder * _COMPACTION_FACTOR,
                batch_id + 1,
                batches_per_folder,
            )
            merged_df = self._folders.read(
                [
                    _format_folder_name(start_id, batches_per_folder)
                    for start_id in start_ids
                ]
            )
            batches_per_folder *= _COMPACTION_FACTOR
            self._folders.write(
                _format_folder_name(start_ids[0], batches_per_folder), merged_df
            )
        return stored_df.drop("part")

    def matches(self, batch_id: int, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows from earlier batches whose ``keys`` occur in ``df``. The keys must determine the partition."""
        partitions = (
            [part for (part,) in df.select(self._partition).distinct().collect()]
            if batch_id
            else []
        )
        return find_existing_rows(
            self._before(batch_id).filter(F.col("part").isin(partitions)).drop("part"),
            df,
            keys,
        )

    @contextmanager
    def unseen(
        self, batch_id: int, df: DataFrame, keys: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield ``df`` deduplicated on ``keys``, excluding keys present in earlier batches.

        Use the result inside the ``with`` block. Unlike streaming ``dropDuplicates``, this does not keep a
        second copy of the history in the state store. It also removes duplicates before the shuffle, so a
        heavily duplicated key does not overload a single task.
        """
        with cached(df.dropDuplicates(list(keys))) as deduplicated_df:
            yield join_null_safe(
                deduplicated_df,
                self.matches(batch_id, deduplicated_df, keys),
                keys,
                "left_anti",
            )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        num_committed, step = 0, 1
        while step:
            if self._folders.has(_list_folders_before(num_committed + step)[0]):
                num_committed = num_committed + step
                step = step * 2
            else:
                step //= 2
        return self._before(num_committed).drop("part")

    def _before(self, batch_id: int) -> DataFrame:
        return self._folders.read(_list_folders_before(batch_id))


def _format_folder_name(start_id: int, num_batches: int) -> str:
    return f"{start_id}-{start_id + num_batches - 1}"


def _count_batches_in_last_folder(total_batches: int) -> int:
    """Return the number of batches in the last folder once ``total_batches`` have been written."""
    num_batches = 1
    while total_batches % (num_batches * _COMPACTION_FACTOR) == 0:
        num_batches *= _COMPACTION_FACTOR
    return num_batches


def _list_folders_before(batch_id: int) -> list[str]:
    """Return the folders containing the batches before ``batch_id``, newest first."""
    folders = []
    while batch_id:
        num_batches = _count_batches_in_last_folder(batch_id)
        batch_id -= num_batches
        folders.append(_format_folder_name(batch_id, num_batches))
    return folders
