"""Test that reads and writes preserve all values and leave no stale data."""

import os
import csv
import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staywise.operators.rows import literal_table
from staywise.sources.arrivals import ProcessedFileLog
from staywise.sources.batch_tables import BatchTable, KeyedTable
from staywise.sources.exports import read_export_folder
from staywise.sources.files import write_csv, write_table
from staywise.sources.history import HistoryTable, weekly_partition
from staywise.sources.scratch import materialize, new_scratch_path
from staywise.sources.snapshot import SchemaError, read_validated_tables, stream_table
from tests.support import (
    SimulatedCrash,
    build_arrow_table,
    assert_rows_equal,
    at,
    append_table_file,
    settings,
    write_snapshot,
)


def test_schema_error_reports_all_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table({"ticket_id": ["one"], "customer_id": [1]}),
        tmp_path / "support_tickets.parquet",
    )
    with pytest.raises(SchemaError) as error:
        read_validated_tables(spark, str(tmp_path), "support_tickets", "plans")
    for message in (
        "ticket_id is string instead of bigint",
        "created_at is missing",
        "table plans is unreadable",
    ):
        assert message in str(error.value)


def test_missing_optional_fields_are_read_as_null(spark, tmp_path):
    pq.write_table(
        pa.table({"customer_id": ["7"]}), tmp_path / "product_events.parquet"
    )
    (events,) = read_validated_tables(spark, str(tmp_path), "product_events")
    assert_rows_equal(events.select("customer_id", "session_duration"), [("7", None)])


def test_stream_table_accepts_empty_directory_and_rejects_missing_directory(
    spark, tmp_path
):
    (tmp_path / "subscriptions.parquet").mkdir()
    assert stream_table(spark, str(tmp_path), "subscriptions").isStreaming
    with pytest.raises(SchemaError, match="support_tickets"):
        stream_table(spark, str(tmp_path), "support_tickets")


def test_csv_round_trip_preserves_values(strained, tmp_path):
    texts = [
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "x\ny",
        "x\r\ny\r",
        "#1",
        "null",
        "工房 𝔸",
    ]
    rows = [
        (text, at("2025-03-09 06:30:00.000001"), date(1970, 1, 1), 0.1 + 0.2, True)
        for text in texts
    ]
    rows += [("x" * 50_000, None, None, float("-inf"), None)]
    df = literal_table(
        strained,
        rows,
        "text string, instant timestamp, day date, number double, flag boolean",
    )
    assert_rows_equal(write_csv(df, str(tmp_path / "out")), rows)


def test_csv_has_a_header_and_empty_fields_for_null(spark, tmp_path):
    write_csv(
        literal_table(spark, [("1", None)], "customer_id string, mean double"),
        str(tmp_path / "out"),
    )
    assert [path.read_text() for path in tmp_path.glob("out/*.csv")] == [
        "customer_id,mean\n1,\n"
    ]


def test_csv_is_compatible_with_python_csv_reader(spark, tmp_path):
    texts = [
        " padded ",
        "a,b",
        '"',
        "back\\slash\\",
        '\\"',
        "x\ny",
        "x\ry",
        "x\r\ny",
        "工房",
    ]
    write_csv(
        literal_table(spark, enumerate(texts), "id int, text string").coalesce(1),
        str(tmp_path / "out"),
    )
    with next(tmp_path.glob("out/*.csv")).open(encoding="utf-8", newline="") as file:
        assert [record["text"] for record in csv.DictReader(file)] == texts


def test_write_table_overwrites_all_partitions_in_dynamic_mode(spark, tmp_path):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for rows in ([(1, date(2025, 1, 1))], [(2, None)]):
            assert_rows_equal(
                write_table(
                    literal_table(spark, rows, "id int, day date"),
                    str(tmp_path / "out"),
                    "day",
                ),
                rows,
            )


def test_export_lines_are_numbered_across_splits(spark, tmp_path):
    lines = [f'{{"n": {number}}}' if number % 7 else "" for number in range(1, 401)]
    (tmp_path / "product_events-a b+c.jsonl").write_text("\n".join(lines))
    (tmp_path / "user_activity_logs.jsonl.gz").write_bytes(
        gzip.compress(b"first\r\nsecond\r\n")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        actual = read_export_folder(spark, str(tmp_path))
    expected = [
        ("product_events-a b+c.jsonl", number, "product_events", line)
        for number, line in enumerate(lines, 1)
    ]
    expected += [("user_activity_logs.jsonl.gz", 1, "user_activity_logs", "first")]
    expected += [("user_activity_logs.jsonl.gz", 2, "user_activity_logs", "second")]
    assert_rows_equal(actual, expected)


def test_materialize_writes_to_checkpoint_directory(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_batch_table_overwrites_replayed_batches_and_ignores_incomplete_batches(
    spark, tmp_path
):
    batch_table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id, start_id in ((2, 100), (10, 10), (2, 0)):
        batch_table.write(batch_id, spark.range(start_id, start_id + 2))
    write_snapshot(tmp_path / "11", {"plans": [{}]})
    assert batch_table.numbered_batches() == [2, 10]
    assert_rows_equal(batch_table.read(), zip([0, 1, 10, 11]))
    assert_rows_equal(
        batch_table.read(batch_table.numbered_batches(before=10)), zip([0, 1])
    )


def test_keyed_table_preserves_versions_across_compaction(spark, tmp_path):
    schema = "key string, value int"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, keys=["key"], merge_every=2)
    states = [
        {"a": 1, None: 1},
        {"a": 2, None: 1},
        {None: None, "b": 1},
        {"b": 1},
        {"a": 3, "b": 1},
    ]
    for batch_id, state in enumerate(states):
        keyed_table.replace(
            batch_id,
            keyed_table.read(before=batch_id),
            literal_table(spark, state.items(), schema),
        )
    for batch_id, state in enumerate(states):
        assert_rows_equal(keyed_table.read(before=batch_id + 1), state.items())
    assert len({Path(file).parent for file in keyed_table.read().inputFiles()}) == 2


def test_history_lookup_prunes_unrelated_partitions(spark, tmp_path):
    schema = "day date, value int"
    days = [date(2025, 1, 1), date(2025, 6, 1), None]
    history = HistoryTable(spark, str(tmp_path), schema, weekly_partition("day"))
    assert_rows_equal(history.read(), [])
    for batch_id in [*range(40), 39, 40]:
        history.write(
            batch_id, literal_table(spark, [(days[batch_id % 3], batch_id)], schema)
        )
    assert_rows_equal(
        history.read(), [(days[batch_id % 3], batch_id) for batch_id in range(41)]
    )
    assert len({Path(file).parents[1] for file in history.read().inputFiles()}) == 5 + 1

    # Deliberately corrupt all other weekly partitions so that scanning any of them fails.
    for file in tmp_path.rglob("*.parquet"):
        if pq.read_table(file)["day"][0].as_py() != days[1]:
            file.write_text("not Parquet")
    batch_df = literal_table(spark, [(days[1], 4), (days[1], 5), (days[1], 40)], schema)
    assert_rows_equal(
        history.matches(41, batch_df, ["day", "value"]), [(days[1], 4), (days[1], 40)]
    )


def test_history_deduplication_treats_nulls_as_equal(spark, tmp_path):
    schema = "day date, value int"
    day = date(2025, 1, 1)
    history = HistoryTable(
        spark, str(tmp_path), schema, weekly_partition("day", "value")
    )
    history.write(
        0, literal_table(spark, [(day, None), (None, 1), (None, None)], schema)
    )
    batch_df = literal_table(
        spark,
        [(day, None), (None, 1), (None, None), (None, 2), (None, 2), (day, 1)],
        schema,
    )
    with history.unseen(1, batch_df, ["day", "value"]) as new_df:
        assert_rows_equal(new_df, [(None, 2), (day, 1)])


def test_processed_file_log_retries_after_failure_and_skips_processed_files(
    spark, tmp_path
):
    file_log = ProcessedFileLog(spark, str(tmp_path / "ledger"))
    input_dir = tmp_path / "in box"

    def assert_new_ticket_ids(*ticket_ids):
        with file_log.new_rows(str(input_dir), "support_tickets") as new_df:
            assert_rows_equal(new_df.select("ticket_id"), zip(ticket_ids))

    append_table_file(
        input_dir,
        "support_tickets",
        build_arrow_table("support_tickets", [{"ticket_id": 1}]),
    )
    with pytest.raises(SimulatedCrash), file_log.new_rows(
        str(input_dir), "support_tickets"
    ):
        raise SimulatedCrash
    assert_new_ticket_ids(1)
    assert_new_ticket_ids()

    # Deliberately corrupt the processed file, preserving its size and modification time.
    processed_file = input_dir / "support_tickets.parquet" / "0.parquet"
    original_stat = processed_file.stat()
    processed_file.write_bytes(bytes(original_stat.st_size))
    os.utime(processed_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    pq.write_table(
        build_arrow_table("support_tickets", [{"ticket_id": 2}]),
        processed_file.with_name("0-late.parquet"),
    )
    assert_new_ticket_ids(2)
