"""Test that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from staywise.sources.snapshot import stream_table
from staywise.streaming.activity import HourlyActivity, TopEngagedCustomers
from staywise.streaming.alerts import run_stream_downgrade_alerts
from staywise.streaming.ingest import DocumentIngest
from tests.catalog import COMMANDS
from tests.messy_data import generate_messy_records
from tests.support import (
    build_arrow_table,
    assert_rows_equal,
    assert_tables_equal,
    at,
    append_table_file,
    expected,
    collect_rows,
)

# Stream name -> (source tables, table whose write is followed by a simulated crash).
STREAMS = {
    "stream_clean_events": (["product_events"], "clean_event_batches"),
    "stream_customer_engagement": (["product_events"], "customer_engagement"),
    "stream_document_ingest": (["document_exports"], "line_counts"),
    "stream_downgrade_alerts": (
        ["subscriptions", "support_tickets"],
        "downgrade_alerts",
    ),
    "stream_feature_retention": (["user_activity_logs"], "feature_retention"),
    "stream_hourly_activity": (["user_activity_logs"], "hourly_activity"),
    "stream_onboarding_progress": (["user_activity_logs"], "stage_events"),
    "stream_top_engaged_free_customers": (["user_activity_logs"], "top_customers"),
}


def split_into_random_thirds(arrow_table):
    shuffled_indices = random.Random(1).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    return [arrow_table.take(shuffled_indices[start::3]) for start in range(3)]


def test_every_stream_is_covered():
    assert set(STREAMS) == {name for name in COMMANDS if name.startswith("stream_")}


def test_rows_without_event_time_are_quarantined_across_micro_batches(
    spark, messy_dir, tmp_path
):
    for chunk in split_into_random_thirds(
        build_arrow_table(
            "user_activity_logs", generate_messy_records()["user_activity_logs"]
        )
    ):
        append_table_file(tmp_path, "user_activity_logs", chunk)
    job = HourlyActivity(spark)
    hourly_activity = job.run(
        stream_table(spark, str(tmp_path), "user_activity_logs", max_bytes_per_batch=1)
    )

    assert_tables_equal(hourly_activity, expected(messy_dir, "hourly_activity"))
    assert len(job.quarantine.batches()) == 3
    event_times = collect_rows(
        expected(messy_dir, "normalized_activity").select(["log_id", "event_time"])
    )
    assert_rows_equal(
        job.quarantine.read().select("log_id"),
        [(log_id,) for log_id, ts in event_times if ts is None],
    )


def test_running_stream_ingests_file_with_old_modification_time(spark, tmp_path):
    logs = build_arrow_table(
        "user_activity_logs", [{"customer_id": "7", "plan_tier": "free"}]
    )
    append_table_file(tmp_path, "user_activity_logs", logs)
    job = TopEngagedCustomers(spark)

    def wait_for_score(score):
        deadline = time.monotonic() + 120
        while collect_rows(job.read()) != [("7", score)]:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job.run,
            stream_table(spark, str(tmp_path), "user_activity_logs"),
            every="0 seconds",
        )
        try:
            wait_for_score(1)
            pq.write_table(logs, tmp_path / "old.parquet")
            os.utime(tmp_path / "old.parquet", (1e9, 1e9))
            (tmp_path / "user_activity_logs.parquet" / "old.parquet").hardlink_to(
                tmp_path / "old.parquet"
            )
            wait_for_score(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(future.result(), [("7", 2)])


def test_documents_are_routed_by_collection(spark, tmp_path):
    # The malformed lines and unusual collection names are synthetic edge cases.
    lines = [
        ("orders", "{}"),
        ("orders", "{}"),
        ("../a=b", "{}"),
        ("", "{}"),
        ("orders", "{"),
        ("orders", "{"),
    ]
    records = [
        {"file_name": "f", "collection_name": collection, "line_text": text}
        for collection, text in lines
    ]
    append_table_file(
        tmp_path, "document_exports", build_arrow_table("document_exports", records)
    )
    job = DocumentIngest(spark, str(tmp_path / "out"))
    counts = job.run(stream_table(spark, str(tmp_path), "document_exports"))

    assert_rows_equal(
        counts, [("orders", 4, 1, 2, 1), ("../a=b", 1, 1, 0, 0), ("", 1, 1, 0, 0)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/documents/collection_name=orders").select(
            "line_text"
        ),
        [("{}",)],
    )
    assert_rows_equal(
        job.quarantine.read(), [("f", 5, "orders", "{"), ("f", 6, "orders", "{")]
    )


def test_late_data_creates_updates_and_retracts_alert(spark, tmp_path):
    def append_and_run(table, *records):
        append_table_file(
            tmp_path,
            table,
            build_arrow_table(
                table, ({"customer_id": 1, **record} for record in records)
            ),
        )
        return run_stream_downgrade_alerts(spark, str(tmp_path), str(tmp_path / "out"))

    ticket = {"created_at": "2025-02-20"}
    append_table_file(
        tmp_path,
        "plans",
        build_arrow_table(
            "plans", [{"monthly_price_usd": 10}, {"monthly_price_usd": 100}]
        ),
    )
    append_table_file(
        tmp_path,
        "support_tickets",
        build_arrow_table("support_tickets", [{"customer_id": 1, **ticket}] * 3),
    )
    original = {"plan_id": 2, "created_at": "2025-01-01"}
    downgrade = {"plan_id": 1, "created_at": "2025-03-01"}

    assert_rows_equal(append_and_run("subscriptions", original, downgrade), [])
    assert_rows_equal(
        append_and_run("support_tickets", {"ticket_id": 4, **ticket}),
        [(2, 1, at("2025-03-01"), 4)],
    )
    assert_rows_equal(
        append_and_run("support_tickets", {"ticket_id": 5, **ticket}),
        [(2, 1, at("2025-03-01"), 5)],
    )
    assert_rows_equal(
        append_and_run(
            "subscriptions",
            {"subscription_id": 3, "plan_id": 1, "created_at": "2025-01-15"},
        ),
        [],
    )
