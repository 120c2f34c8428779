"""Utilities for processing Arrow batches in Python in bounded-size chunks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
_SLICE_BYTES = 1 << 19
_ROWS_PER_BATCH = 1024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB instead of Spark's default 64 MB, unless the session already sets a limit.

    The JVM and the Python worker both hold each batch and its result off-heap. The setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices. A slice may exceed ``target_size``, but by less than its last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def slice_texts(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous slices of about ``target_bytes`` each, without splitting any text."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1,
        target_bytes,
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(size)`` for each size in ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
    unread: Sequence[str] = (),
) -> DataFrame:
    """Apply a generator function to each partition's row tuples, for stateful row-by-row processing.

    The ``unread`` columns stay in the query plan but are excluded from the tuples.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pruned = (batch.drop_columns(list(unread)) for batch in batches)
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in pruned
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = func(
            row
            for chunk in chunks
            for row in zip(*chunk.to_pydict().values(), strict=True)
        )
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)
