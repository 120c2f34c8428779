"""Duplicate key detection for the high-cardinality keys extracted from a corpus.

Each document yields tens of keyed records, and nearly all keys are unique. Records are therefore
shuffled as packed binary blocks, and only those with a duplicate key are converted to Spark rows.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staywise.llm.batches import as_bytes, sizes_to_offsets, slice_texts
from staywise.llm.corpus import DOCUMENT_KEY
from staywise.session import get_shuffle_partitions

# Maps texts to parallel arrays with one entry per record: text index, unsigned 64-bit key, then the fields.
Extractor = Callable[[list[bytes]], Sequence[np.ndarray]]

_RECORDS_PER_TASK = 500_000


def find_duplicate_key_records(
    texts: DataFrame,
    extractor: Extractor,
    fields: Sequence[str],
    expected_records: float,
) -> DataFrame:
    """Return ``key, id, version`` and the 32-bit ``fields`` of every record whose key occurs more than once.

    ``texts`` has the columns ``id, version, text``. Each task sends one record per key to that key's
    partition. Its remaining records are known duplicates and are distributed evenly to avoid key skew.
    """
    int32_fields = ["version", *fields]
    record_dtype = np.dtype(
        [
            ("key", "<i8"),
            ("id", "<i8"),
            *((name, "<i4") for name in int32_fields),
            ("known", "?"),
        ]
    )
    n_partitions = max(
        get_shuffle_partitions(texts.sparkSession),
        int(expected_records // _RECORDS_PER_TASK) + 1,
    )

    def extract_records(batch: pa.RecordBatch) -> np.ndarray:
        text_indices, keys, *field_values = extractor(as_bytes(batch["text"]))
        records = np.zeros(len(keys), record_dtype)
        records["key"] = keys.view(np.int64)
        for name in DOCUMENT_KEY:
            records[name] = batch[name].to_numpy()[text_indices]
        for name, column in zip(fields, field_values, strict=True):
            records[name] = column
        return records

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            extract_records(batch[row_slice])
            for batch in batches
            for row_slice in slice_texts(batch["text"])
        )
        for records in _coalesce_chunks(chunks):
            yield _pack_records(records, n_partitions)

    def select_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = [
            _unpack_records(block, record_dtype)
            for batch in batches
            for block in batch["block"].to_pylist()
        ]
        if blocks:
            records = np.concatenate(blocks).view(record_dtype)
            _mark_duplicates(records)
            duplicates = records[records["known"]]
            yield pa.record_batch(
                {
                    name: np.ascontiguousarray(duplicates[name])
                    for name in record_dtype.names[:-1]
                }
            )

    # Sort first so that partition assignment is deterministic across task retries.
    blocks = texts.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        partition_records, "target int, block binary"
    )
    schema = ", ".join(
        ["key bigint", "id bigint", *(f"{name} int" for name in int32_fields)]
    )
    return blocks.repartitionById(n_partitions, "target").mapInArrow(
        select_duplicates, schema
    )


def _coalesce_chunks(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk)
        if count >= _RECORDS_PER_TASK:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _mark_duplicates(records: np.ndarray) -> np.ndarray:
    """Flag records with duplicate keys in place and return their indices, excluding each key's first occurrence."""
    order = np.argsort(records["key"], kind="stable")
    sorted_keys = records["key"][order]
    is_duplicate = sorted_keys[1:] == sorted_keys[:-1]
    duplicate_indices = order[1:][is_duplicate]
    records["known"][duplicate_indices] = True
    records["known"][order[:-1][is_duplicate]] = True
    return duplicate_indices


def _pack_records(records: np.ndarray, n_partitions: int) -> pa.RecordBatch:
    duplicate_indices = _mark_duplicates(records)
    partition_ids = records["key"] % n_partitions
    partition_ids[duplicate_indices] = (
        partition_ids[duplicate_indices] + duplicate_indices
    ) % n_partitions
    record_bytes = records.view(np.uint8).reshape(len(records), -1)[
        np.argsort(partition_ids, kind="stable")
    ]
    target_partitions, sizes = np.unique(partition_ids, return_counts=True)
    # Transpose the bytes so the many zero bytes of small integers are contiguous and compress well.
    blocks = [
        block.T.tobytes()
        for block in np.split(record_bytes, sizes_to_offsets(sizes)[1:-1])
    ]
    return pa.record_batch(
        {
            "target": target_partitions.astype(np.int32),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _unpack_records(block: bytes, record_dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(block, np.uint8).reshape(record_dtype.itemsize, -1).T.ravel()
