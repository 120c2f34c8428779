"""Tests for batch job outputs, including reruns and recovery from partial failures."""

import inspect
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from staywise.jobs.tables import SegmentsTable, SubscriptionsTable, WeeklySessionsTable
from staywise.plans.activity.sessions import weekly_sessions
from staywise.sources.files import read_csv
from staywise.sources.snapshot import read_table, read_tables
from tests.catalog import COMMANDS
from tests.messy_data import generate_messy_records
from tests.support import (
    build_arrow_table,
    assert_rows_equal,
    assert_tables_equal,
    crash_after_writing,
    append_table_file,
    expected,
    collect_rows,
    table,
    write_snapshot,
)


@pytest.fixture(scope="module")
def export_folder(tmp_path_factory) -> str:
    """Rebuild the source JSON Lines files from the messy export records and return their directory."""
    export_dir = tmp_path_factory.mktemp("exports")
    file_contents = defaultdict(str)
    for record in generate_messy_records()["document_exports"]:
        file_contents[record["file_name"]] += record["line_text"] + "\n"
    for name, text in file_contents.items():
        (export_dir / name).write_text(text, encoding="utf-8")
    return str(export_dir)


@pytest.mark.parametrize(
    "job", ["subscription_report_job", "activity_report_job", "dashboard_refresh_job"]
)
def test_report_job_overwrites_partial_output_from_failed_run(
    spark, messy_dir, empty_dir, tmp_path, job
):
    # Simulate a failed run by writing a corrupt part file.
    for report, _ in collect_rows(COMMANDS[job](spark, empty_dir, str(tmp_path))):
        (tmp_path / report / "part-99999.parquet").write_text("half a file")
    (tmp_path / "notes.txt").write_text("not the job's")

    for report, _ in collect_rows(COMMANDS[job](spark, messy_dir, str(tmp_path))):
        assert_tables_equal(
            spark.read.parquet(str(tmp_path / report)), expected(messy_dir, report)
        )
    assert (tmp_path / "notes.txt").exists()


def test_activity_job_previews_five_weeks_and_three_days_of_three_features(
    spark, messy_dir, capsys
):
    COMMANDS["activity_report_job"](spark, messy_dir)
    table_lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert len(table_lines) == (1 + 5) + (1 + 3 * 3)


def test_wrangling_job_writes_both_csv_outputs_idempotently(spark, messy_dir, tmp_path):
    for _ in range(2):
        COMMANDS["customer_wrangling_job"](spark, messy_dir, str(tmp_path))
    outputs = {
        "merged_customer_data": "merge_customer_events",
        "customer_segments": "engagement_segments",
    }
    for output, query_name in outputs.items():
        reference = expected(messy_dir, query_name)
        assert_tables_equal(
            read_csv(
                spark, str(tmp_path / output), spark.createDataFrame(reference).schema
            ),
            reference,
        )


def test_integrity_audit_reports_violations(spark, tmp_path):
    records = {
        "plans": [{}],
        "customers": [{}, {}],
        "subscriptions": [
            {"customer_id": 1, "plan_id": 1},
            {"customer_id": 1, "plan_id": 9},
        ],
        "billing_invoices": [{"subscription_id": 1}, {"subscription_id": 2}, {}],
    }
    COMMANDS["account_integrity_audit"](
        spark, write_snapshot(tmp_path, records), str(tmp_path)
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/integrity_violations"),
        [
            ("customer_without_subscription", 2),
            ("subscription_without_plan", 2),
            ("invoice_without_subscription", 3),
        ],
    )


def test_join_key_audit_warns_when_no_event_matches_an_account(spark, tmp_path):
    records = {
        "customers": [{}],
        "subscriptions": [{"customer_id": 1}],
        "product_events": [{"customer_id": "1.0"}],
    }
    with pytest.warns(UserWarning, match="no event matches"):
        audit_df = COMMANDS["event_key_match_audit"](
            spark, write_snapshot(tmp_path, records)
        )
    assert_rows_equal(audit_df.filter("events > 0"), [("repairable", 1, 1)])


def test_weekly_sessions_match_full_recompute_after_each_batch(
    spark, messy_dir, tmp_path
):
    logs_df = read_table(spark, messy_dir, "user_activity_logs")
    target = WeeklySessionsTable(spark, str(tmp_path))
    for batch_id, min_id, max_id in (
        ("a", 1, 900),
        ("b", 901, 910),
        ("b", 901, 910),
        ("c", 911, 1_500),
    ):
        target.load(batch_id, logs_df.filter(F.col("log_id").between(min_id, max_id)))
        assert_rows_equal(
            target.read(), weekly_sessions(logs_df.filter(F.col("log_id") <= max_id))
        )
    assert target.loaded() == ["a", "b", "c"]


@pytest.mark.parametrize(
    ("job", "statement", "last_table_written"),
    [
        ("weekly_sessions_upsert", "weekly_sessions", "sessions"),
        ("weekly_sessions_upsert", "weekly_sessions", "weekly_sessions"),
        ("subscriptions_upsert", "updated_subscriptions", "subscriptions"),
        ("engagement_segments_refresh", "segment_movements", "segmented_events"),
        ("engagement_segments_refresh", "segment_movements", "engagement_segments"),
    ],
)
def test_upsert_recovers_from_crash_and_is_idempotent(
    spark, messy_dir, tmp_path, job, statement, last_table_written
):
    with crash_after_writing(last_table_written):
        COMMANDS[job](spark, messy_dir, str(tmp_path))
    for _ in range(2):
        assert_tables_equal(
            COMMANDS[job](spark, messy_dir, str(tmp_path)),
            expected(messy_dir, statement),
        )


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        ("weekly_sessions_upsert", "user_activity_logs"),
        ("approx_rolling_active_users", "user_activity_logs"),
        ("engagement_segments_refresh", "product_events"),
    ],
)
def test_rerun_ingests_late_files_regardless_of_timestamps(spark, tmp_path, job, feed):
    records = generate_messy_records()
    for name in ("customers", "subscriptions"):
        append_table_file(tmp_path, name, build_arrow_table(name, records[name]))
    splits = [records[feed][start::3] for start in range(3)]
    future_dated_batch = [splits[0][0] | {"received_at": "2025-08-01"}, *splits[0][1:]]
    late_batch = [row | {"received_at": "2025-03-20"} for row in splits[1]]
    backdated_batch = [
        row | {"received_at": "2024-07-01"} for row in splits[2][::2]
    ] + splits[2][1::2]
    for batch in (future_dated_batch, late_batch, backdated_batch):
        append_table_file(tmp_path, feed, build_arrow_table(feed, batch))
        incremental_df = COMMANDS[job](spark, str(tmp_path), str(tmp_path / "out"))
    full_load_df = COMMANDS[job](spark, str(tmp_path))
    assert_rows_equal(
        *(
            df.drop("previous_segment", "movement")
            for df in (incremental_df, full_load_df)
        )
    )


def test_out_of_order_changes_do_not_overwrite_newer_state(spark, messy_dir, tmp_path):
    subscriptions_df, changes_df = read_tables(
        spark, messy_dir, "subscriptions", "subscription_changes"
    )
    target = SubscriptionsTable(spark, str(tmp_path))
    target.start_from(subscriptions_df)
    for batch_filter in ("change_id >= 70", "change_id < 100", "change_id < 20"):
        target.apply(changes_df.filter(batch_filter))
    assert_tables_equal(target.read(), expected(messy_dir, "updated_subscriptions"))


def test_refresh_deduplicates_events_writes_only_changes_and_rejects_earlier_dates(
    spark, tmp_path
):
    account_dfs = [
        table(spark, name, "customer_id", *zip(range(1, 6)))
        for name in ("customers", "subscriptions")
    ]
    target = SegmentsTable(spark, str(tmp_path))

    def refresh(day, *events):
        target.refresh(
            day,
            *account_dfs,
            table(
                spark, "product_events", "customer_id event_type received_at", *events
            ),
        )

    refresh(date(2025, 1, 31), ("5", "login", "2025-01-10"))
    duplicate = ("5", "login", "2025-02-10")
    new = ("5", "search", "2025-02-10")
    late = ("1", "login", "2025-01-10")
    refresh(date(2025, 2, 28), duplicate, new, late)

    expected_active = [
        ("1", 1, 0.0, "High Engagement"),
        ("5", 2, 0.0, "High Engagement"),
    ]
    assert_rows_equal(target.read().filter("session_count > 0"), expected_active)
    assert (
        spark.read.parquet(f"{tmp_path}/engagement_segments/changes/*").count() == 5 + 4
    )
    with pytest.raises(ValueError, match="already been refreshed"):
        refresh(date(2025, 2, 1))
