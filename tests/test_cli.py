"""Tests for the command-line interface."""

from datetime import UTC, date, datetime

import pytest

from staywise.cli import build_parser, main
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    expected,
    write_snapshot,
)


def test_parses_options_using_parameter_types():
    arguments = "dashboard_slice folder --tiers free,pro --statuses all --first-day 2025-02-01 --last-day all"
    options = build_parser().parse_args(arguments.split())
    assert (options.tiers, options.statuses) == (["free", "pro"], None)
    assert (options.first_day, options.last_day) == (date(2025, 2, 1), None)


def test_parses_today_as_current_utc_date():
    before = datetime.now(UTC).date()
    as_of = (
        build_parser().parse_args(["plan_health", "folder", "--as-of", "today"]).as_of
    )
    assert before <= as_of <= datetime.now(UTC).date()


@pytest.mark.parametrize(
    ("arguments", "columns", "wanted"),
    [
        (
            "top_engaged_free_customers --tier pro --length 1",
            "customer_id engagement_score",
            [("1", 3)],
        ),
        (
            "onboarding_funnel --stages search,export",
            "stage event_count",
            [("search", 3), ("export", 1)],
        ),
        (
            "weekly_sessions --percentiles 0,0.995,1",
            "p0 p99_5 p100",
            [(0.0, 199.0, 200.0), (5.0, 5.0, 5.0)],
        ),
        ("feature_churn_test --feature search", "n11 verdict", [(3, "fail_to_reject")]),
        (
            "feature_churn_test --feature search --alpha 0.2",
            "n11 verdict",
            [(3, "reject")],
        ),
    ],
)
def test_options_override_report_defaults(spark, tmp_path, arguments, columns, wanted):
    sessions = [
        ("1", "search", 0),
        ("1", "search", 100),
        ("1", "search", 200),
        ("2", "export", 5),
    ]
    logs = [
        dict(
            zip(("customer_id", "event_type", "session_duration_sec"), row, strict=True)
        )
        for row in sessions
    ]
    records = {
        "customers": [{}, {}],
        "subscriptions": [
            {"customer_id": 1, "end_date": "2025-01-01"},
            {"customer_id": 2},
        ],
        "user_activity_logs": [
            row | {"plan_tier": "pro", "raw_timestamp": "2025-01-01"} for row in logs
        ],
        "product_events": [
            {"customer_id": customer_id, "event_type": feature, "user_id": user_id}
            for customer_id, feature in (("1", "search"), ("2", "export"))
            for user_id in range(3)
        ],
    }
    report_name, *options = arguments.split()
    main(
        [
            report_name,
            write_snapshot(tmp_path, records),
            *options,
            "--parquet",
            str(tmp_path),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/{report_name}.parquet").select(
            *columns.split()
        ),
        wanted,
    )


def test_writes_result_to_parquet(spark, messy_dir, tmp_path):
    main(
        ["plan_health", messy_dir, "--as-of", "2025-03-31", "--parquet", str(tmp_path)]
    )
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/plan_health.parquet"),
        expected(messy_dir, "plan_health"),
    )


@pytest.mark.usefixtures("spark")
def test_prints_result_by_default(messy_dir, capsys):
    main(["onboarding_funnel", messy_dir])
    assert "workspace_created" in capsys.readouterr().out
