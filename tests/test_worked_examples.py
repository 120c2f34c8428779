"""Tests with hand-computed results, to catch logic errors shared by the Spark code and its SQL equivalent.

All companies and email addresses are fictional.
"""

import math
from collections import Counter
from datetime import date
from decimal import Decimal

import pandas as pd
import pytest

from staywise.operators.rows import literal_table
from staywise.plans.accounts.duplicates import duplicate_accounts
from staywise.plans.activity.funnel import onboarding_funnel, ordered_user_funnel
from staywise.plans.activity.leaders import top_engaged_customers
from staywise.plans.activity.retention import feature_retention, rolling_active_users
from staywise.plans.activity.sessions import weekly_sessions
from staywise.plans.documents.discovery import (
    document_field_profile,
    infer_document_table,
)
from staywise.plans.engagement.churn_tests import with_chi_square
from staywise.plans.engagement.cleaning import clean_events
from staywise.plans.engagement.dashboard import Filters, dashboard_slice
from staywise.plans.engagement.merge import account_rows, merge_customer_events
from staywise.plans.engagement.segments import engagement_segments, with_segment
from staywise.plans.revenue.lifetime_value import ltv_rank_in_tier
from staywise.plans.subscriptions.changes import downgrades_after_tickets
from staywise.plans.subscriptions.churn import (
    churn_survival_curve,
    subscription_growth_and_churn,
)
from staywise.plans.subscriptions.health import plan_health
from staywise.plans.subscriptions.history import (
    subscription_status_history,
    get_versions_as_of,
)
from staywise.vocabulary import KEY_FEATURE, ONBOARDING_STAGES, SEGMENTS
from tests.support import assert_rows_equal, at, collect_rows, table


@pytest.fixture
def plans(spark):
    return table(
        spark,
        "plans",
        "plan_name plan_tier monthly_price_usd",
        ("Small", "paid", 10),
        ("Large", "paid", 100),
    )


def test_plan_health_counts_ticket_once_per_active_subscription(spark, plans):
    subscription_rows = [
        (1, 1, "active"),
        (1, 1, "active"),
        (2, 1, "active"),
        (3, 2, "cancelled"),
    ]
    subscriptions = table(
        spark, "subscriptions", "customer_id plan_id status", *subscription_rows
    )
    # Six months before August 31 is February 29.
    tickets = table(
        spark,
        "support_tickets",
        "customer_id created_at",
        (1, "2024-02-28"),
        (1, "2024-02-29"),
    )
    assert_rows_equal(
        plan_health(subscriptions, plans, tickets, date(2024, 8, 31)),
        [("Small", 2, 10.0, 1.0)],
    )


def test_ltv_rank_puts_nulls_first_and_skips_ranks_after_ties(spark, plans):
    subscriptions = table(
        spark, "subscriptions", "customer_id plan_id", (1, 1), (2, 1), (3, 2), (4, 2)
    )
    invoices = table(
        spark,
        "billing_invoices",
        "subscription_id total_usd",
        (1, None),
        (2, 300),
        (3, 300),
        (4, 100),
    )
    ranked = ltv_rank_in_tier(subscriptions, plans, invoices).drop(
        "plan_tier", "lifetime_value"
    )
    pct_above_avg = Decimal("28.57")
    pct_below_avg = Decimal("-57.14")
    assert_rows_equal(
        ranked,
        [
            (1, 1, None),
            (2, 2, pct_above_avg),
            (3, 2, pct_above_avg),
            (4, 4, pct_below_avg),
        ],
    )


@pytest.mark.parametrize(("predecessors", "counted"), [(1, 4), (2, 8)])
def test_duplicate_prior_subscriptions_multiply_downgrade_ticket_count(
    spark, plans, predecessors, counted
):
    subscription_rows = [(1, 2, "2023-01-01")] * predecessors + [(1, 1, "2024-06-01")]
    subscriptions = table(
        spark, "subscriptions", "customer_id plan_id created_at", *subscription_rows
    )
    days = ["05-01", "05-02", "05-10", "05-20", "06-01", "06-02"]
    tickets = table(
        spark,
        "support_tickets",
        "customer_id created_at",
        *((1, f"2024-{day}") for day in days),
    )
    downgrades = downgrades_after_tickets(
        subscriptions, plans, tickets, date(2024, 6, 30)
    )
    assert_rows_equal(downgrades, [(1, "Large", "Small", counted)])


@pytest.mark.parametrize(
    ("april_churn", "flag"), [(5, "High Churn Alert"), (4, "Normal")]
)
def test_growth_and_churn_skips_months_without_new_subscriptions(
    spark, plans, april_churn, flag
):
    start_counts = Counter({"2024-01-15": 2, "2024-02-15": 3, "2024-04-15": 6})
    churn_counts = Counter(
        {"2024-01-20": 1, "2024-02-20": 1, "2024-03-20": 9, "2024-04-20": april_churn}
    )
    subscriptions = table(
        spark,
        "subscriptions",
        "plan_id created_at",
        *((1, day) for day in start_counts.elements()),
    )
    customers = table(spark, "customers", "churned_at", *zip(churn_counts.elements()))
    assert_rows_equal(
        subscription_growth_and_churn(subscriptions, plans, customers),
        [
            (at("2024-01-01"), "paid", 2, None, None, 1, 1.0, "Normal"),
            (at("2024-02-01"), "paid", 3, 2, Decimal(50), 1, 1.0, "Normal"),
            (
                at("2024-04-01"),
                "paid",
                6,
                3,
                Decimal(100),
                april_churn,
                (2 + april_churn) / 3,
                flag,
            ),
        ],
    )


def test_duplicate_accounts_is_case_insensitive_on_name_only(spark):
    accounts = [
        ("Acme", "a@x.example"),
        ("ACME", "b@x.example"),
        ("Acme", "c@X.example"),
    ]
    customers = table(spark, "customers", "company_name contact_email", *accounts)
    members = table(
        spark,
        "team_members",
        "customer_id email",
        *((cust_id, "m@x.example") for cust_id in (1, 2, 2, 3)),
    )
    expected_pair = (1, 2, "Acme", "ACME", "x.example", "x.example", "m@x.example")
    assert_rows_equal(
        duplicate_accounts(customers, members), [expected_pair, expected_pair]
    )


def test_weekly_sessions_interpolates_quartiles_by_iso_year_and_week(spark):
    sessions = [
        ("1", "2024-12-30", duration) for duration in (10, 20, None, 40, 80)
    ] + [("2", "2024-12-29", None)]
    logs = table(
        spark,
        "user_activity_logs",
        "customer_id raw_timestamp session_duration_sec",
        *sessions,
    )
    assert_rows_equal(
        weekly_sessions(logs),
        [(1, 2025, 1, 5, 17.5, 30.0, 50.0), (2, 2024, 52, 1, 0.0, 0.0, 0.0)],
    )


def test_retention_includes_day_7_and_excludes_day_8(spark):
    visits = [(1, "01"), (1, "08"), (1, "16"), (2, "01"), (0, "01")]
    rows = [("search", user, f"2024-01-{day}") for user, day in visits]
    retention = feature_retention(
        table(spark, "user_activity_logs", "event_type member_id raw_timestamp", *rows)
    )
    assert_rows_equal(
        retention.drop("feature"),
        [("2024-01-01", 2, 1), ("2024-01-08", 1, 0), ("2024-01-16", 1, 0)],
    )


@pytest.mark.parametrize("horizon", [1, 7, 30, 63])
def test_retention_horizon_is_consistent_across_start_dates(spark, horizon):
    days = [day.date().isoformat() for day in pd.date_range("1969-11-01", periods=200)]
    # Two users start on each day. One returns on the last day of the horizon, the other a day later.
    visits = [
        ("search", 2 * start + days_late + 1, days[start + offset])
        for start in range(130)
        for days_late in (0, 1)
        for offset in (0, horizon + days_late)
    ]
    logs = table(
        spark, "user_activity_logs", "event_type member_id raw_timestamp", *visits
    )
    users_per_day = Counter(day for _, _, day in visits)
    expected = [
        ("search", day, count, int(day in days[:130]))
        for day, count in users_per_day.items()
    ]
    assert_rows_equal(feature_retention(logs, horizon), expected)


def test_rolling_active_users_uses_calendar_day_windows(spark):
    visits = [
        (1, "2024-01-01"),
        (1, "2024-01-07"),
        (2, "2024-01-01"),
        (3, "2024-01-08"),
        (4, "2024-01-31"),
    ]
    active_users = rolling_active_users(
        table(spark, "user_activity_logs", "member_id raw_timestamp", *visits)
    )
    counts = collect_rows(
        active_users.orderBy("event_date").select("dau", "wau", "mau")
    )
    assert counts == [(2, 2, 2), (1, 2, 2), (1, 2, 3), (1, 1, 3)]


def test_onboarding_funnel_allows_negative_drop_off_and_empty_stages(spark):
    counts = Counter(dict(zip(ONBOARDING_STAGES, (4, 2, 3, 0, 1), strict=True)))
    funnel = onboarding_funnel(
        table(spark, "user_activity_logs", "event_type", *zip(counts.elements()))
    )
    assert collect_rows(funnel.drop("stage")) == [
        (1, 4, 0),
        (2, 2, 50),
        (3, 3, -50),
        (4, 0, 100),
        (5, 1, 0),
    ]


def test_user_funnel_requires_stages_in_order(spark):
    signup, login, workspace = ONBOARDING_STAGES[:3]
    events = [
        (1, login, 0),
        (1, signup, 10),
        (1, workspace, 20),
        (1, login, 1_000),
        (1, signup, 2_000),
    ]
    events += [(2, signup, 5), (2, login, 5), (2, workspace, 7), (3, login, 0)]
    rows = [
        (user, stage, str(epoch_seconds * 1_000))
        for user, stage, epoch_seconds in events
    ]
    funnel = ordered_user_funnel(
        table(spark, "user_activity_logs", "member_id event_type raw_timestamp", *rows)
    )
    assert collect_rows(funnel.select("users", "median_seconds")) == [
        (2, None),
        (2, 495),
        (1, 2),
        (0, None),
        (0, None),
    ]


def test_top_engaged_customers_includes_null_customer_id(spark):
    rows = (
        [("free", None, "7")] * 3
        + [("free", "9", None), ("free", "10", None)]
        + [("Free", "7", None)] * 5
    )
    logs = table(spark, "user_activity_logs", "plan_tier customer_id customerid", *rows)
    assert collect_rows(top_engaged_customers(logs, k=2)) == [(None, 3), ("10", 1)]


def test_clean_events_fills_nulls_before_deduplicating_and_keeps_negative_durations(
    spark,
):
    rows = [("soon", duration) for duration in (None, math.nan, 0, -5, 86_399, 86_400)]
    cleaned = clean_events(
        table(spark, "product_events", "raw_timestamp session_duration", *rows)
    )
    assert_rows_equal(
        cleaned.select("timestamp", "session_duration"),
        [(None, 0.0), (None, -5.0), (None, 86_399.0)],
    )


def test_clean_events_adds_missing_columns(spark):
    events = literal_table(spark, [(7, "unused")], "customer_id bigint, extra string")
    assert_rows_equal(clean_events(events), [(None, "7", None, None, 0.0)])


def test_merge_returns_one_row_per_subscription_and_event(spark):
    customers = table(spark, "customers", "customer_id", (1,), (2,), (3,))
    subscriptions = table(
        spark,
        "subscriptions",
        "customer_id end_date",
        (1, None),
        (1, "2099-01-01"),
        (2, None),
    )
    event_rows = [
        ("1", KEY_FEATURE),
        ("1", "search"),
        ("1", "login"),
        ("2.0", "login"),
        ("3", "login"),
    ]
    events = table(spark, "product_events", "customer_id event_type", *event_rows)

    merged = merge_customer_events(
        account_rows(customers, subscriptions), clean_events(events)
    )
    flag_counts = merged.groupBy("customer_id", "churned", "used_feature_x").count()
    assert_rows_equal(
        flag_counts,
        [("1", False, True, 3), ("1", True, True, 3), ("2", False, False, 1)],
    )
    segments = engagement_segments(customers, subscriptions, clean_events(events))
    assert_rows_equal(
        segments, [("1", 6, 0.0, "High Engagement"), ("2", 0, None, "Low Engagement")]
    )


def test_chi_square_applies_yates_correction_and_requires_nonzero_marginals(spark):
    contingency_tables = [
        (10, 20, 20, 10),
        (5, 5, 5, 5),
        (5, 5, 0, 0),
        (10**12, 10**12, 10**12, 10**12 + 1),
    ]
    cells = literal_table(
        spark, contingency_tables, "n00 bigint, n01 bigint, n10 bigint, n11 bigint"
    )
    assert collect_rows(with_chi_square(cells).drop(*cells.columns)) == [
        (pytest.approx(5.4), 1, pytest.approx(0.0201368, abs=1e-7), "reject"),
        (0, 1, 1, "fail_to_reject"),
        (None, None, None, "insufficient_data"),
        (0, 1, 1, "fail_to_reject"),
    ]


@pytest.mark.parametrize(
    "sizes", [(1, 0, 0), (1, 0, 1), (1, 1, 2), (2, 1, 2), (3, 2, 3)]
)
def test_segments_are_binned_by_rank_quantile(spark, sizes):
    usage = spark.range(sum(sizes)).selectExpr(
        "string(id) AS customer_id", "id AS typed_events", "1 AS subscriptions"
    )
    labels = [
        label
        for (label,) in collect_rows(
            with_segment(usage).orderBy("typed_events").select("segment")
        )
    ]
    assert labels == [
        label for label, size in zip(SEGMENTS, sizes, strict=True) for _ in range(size)
    ]


def test_segments_use_lexicographic_id_order_without_events(strained):
    ids = list(zip(range(1, 1_201)))
    customers, subscriptions = (
        table(strained, name, "customer_id", *ids)
        for name in ("customers", "subscriptions")
    )
    segments = engagement_segments(
        customers, subscriptions, clean_events(table(strained, "product_events"))
    )
    id_ranges = (
        segments.toPandas()
        .groupby("segment")["customer_id"]
        .agg(["min", "max", "count"])
        .loc[list(SEGMENTS)]
    )
    assert id_ranges.values.tolist() == [
        ["1", "278", 400],
        ["279", "638", 400],
        ["639", "999", 400],
    ]


@pytest.mark.parametrize(
    ("filters", "wanted"),
    [
        (Filters(), [(SEGMENTS[0], 1, 1, 1, 2, 20.0)]),
        (
            Filters(statuses=["active"], last_day=date(2025, 1, 1)),
            [(SEGMENTS[0], 1, 0, 0, 1, 10.0)],
        ),
        (
            Filters(tiers=["paid"], first_day=date(2026, 1, 1)),
            [(SEGMENTS[0], 1, 0, 1, 0, None)],
        ),
        (Filters(tiers=["paid"], statuses=["active"]), []),
        (Filters(segments=[]), []),
    ],
)
def test_dashboard_filters_are_optional_and_must_match_same_subscription(
    spark, plans, filters, wanted
):
    subscription_rows = [(1, 1, "cancelled", "2025-01-01"), (1, 99, "active", None)]
    subscriptions = table(
        spark,
        "subscriptions",
        "customer_id plan_id status end_date",
        *subscription_rows,
    )
    event_rows = [
        ("1", "login", "2025-01-01 23:59:59", 10),
        ("1", KEY_FEATURE, "2025-01-02", 30),
    ]
    events = table(
        spark,
        "product_events",
        "customer_id event_type raw_timestamp session_duration",
        *event_rows,
    )
    customers = table(spark, "customers", "customer_id", (1,))
    assert_rows_equal(
        dashboard_slice(customers, subscriptions, clean_events(events), plans, filters),
        wanted,
    )


def test_censored_customer_is_at_risk_until_as_of_date(spark, plans):
    customers = table(
        spark,
        "customers",
        "churned_at",
        ("2024-01-03",),
        ("2024-01-09",),
        (None,),
        ("2024-06-01",),
    )
    subscription_rows = [
        (1, 1, "2024-01-01"),
        (2, 1, "2024-01-01"),
        (3, 1, "2024-01-05"),
        (4, 1, "2024-01-01"),
    ]
    subscriptions = table(
        spark, "subscriptions", "customer_id plan_id created_at", *subscription_rows
    )
    curve = churn_survival_curve(customers, subscriptions, plans, date(2024, 1, 10))
    assert_rows_equal(curve, [("paid", 2, 4, 1, 0.75), ("paid", 8, 2, 1, 0.375)])


def test_status_history_supports_point_in_time_lookup(spark):
    rows = [
        ("update", "2025-04-02", "past_due"),
        ("delete", "2025-04-04", None),
        ("insert", "2025-04-06", "trial"),
    ]
    history = subscription_status_history(
        table(spark, "subscriptions", "status", ("active",)),
        table(
            spark,
            "subscription_changes",
            "subscription_id change_kind changed_at status",
            *((1, *r) for r in rows),
        ),
    )
    for day, statuses in {
        "01": ["active"],
        "02": ["past_due"],
        "05": [],
        "06": ["trial"],
    }.items():
        assert_rows_equal(
            get_versions_as_of(history, at(f"2025-04-{day}")).select("status"),
            zip(statuses),
        )


def test_inferred_table_has_only_lineage_columns_without_documents(spark):
    inferred = infer_document_table(
        table(spark, "document_exports", "line_text", ("",), ("[]",))
    )
    assert (
        inferred.columns == ["collection_name", "file_name", "line_no"]
        and inferred.isEmpty()
    )


def test_inferred_table_has_one_column_per_field(spark):
    json_lines = [
        '{"id": 1, "mixed": 1, "nested": {"OBJECT: `": true, "VOID": null}, "tags": ["a"], "blank": {}}',
        '{"id": 2, "mixed": {"a": 1}, "ID": "other", "line_no": 2.5, "a.b": null}',
        '{"id": 3',
    ]
    inferred = infer_document_table(
        table(spark, "document_exports", "line_text", *zip(json_lines))
    )
    assert inferred.dtypes[3:] == [
        ("ID", "string"),
        ("a.b", "string"),
        ("blank", "string"),
        ("id_2", "bigint"),
        ("line_no_2", "decimal(2,1)"),
        ("mixed", "string"),
        ("nested", "struct<OBJECT: `:boolean,VOID:string>"),
        ("tags", "array<string>"),
    ]
    assert [row[2:] for row in collect_rows(inferred.orderBy("line_no"))] == [
        (1, None, None, "{}", 1, None, "1", {"OBJECT: `": True, "VOID": None}, ["a"]),
        (2, "other", None, None, 2, Decimal("2.5"), '{"a":1}', None, None),
    ]


def test_document_with_duplicate_nested_keys_is_not_dropped(spark):
    json_lines = [
        r'{"client": {"x": 1, "x": 2}, "id": "7"}',
        r'{"client": "{\"s\\", "id": 7}',
        '{"client": null}',
    ]
    exports = table(spark, "document_exports", "line_text", *zip(json_lines))
    field_types = {
        "client": ["object", "string", "null"],
        "id": ["string", "number", "absent"],
    }
    expected = [
        (None, field, json_type, 1, 1 / 3)
        for field in field_types
        for json_type in field_types[field]
    ]
    assert_rows_equal(document_field_profile(exports), expected)
    assert_rows_equal(
        infer_document_table(exports).select("client"),
        zip(['{"x":1,"x":2}', '{"s\\', None]),
    )


def test_inferred_id_preserves_precision_when_mixed_with_scientific_notation(spark):
    json_lines = [
        '{"id": 9007199254740993, "share": 0.12345678901234567}',
        '{"id": 1e2, "share": 1e-3}',
    ]
    inferred = infer_document_table(
        table(spark, "document_exports", "line_text", *zip(json_lines))
    )
    assert inferred.dtypes[3:] == [("id", "string"), ("share", "double")]
    assert inferred.orderBy("line_no").first().id == "9007199254740993"


def test_infers_wide_schema_and_keeps_map_like_object_as_string(spark):
    fields = ",".join(f'"f{i}":1' for i in range(2_100))
    inferred = infer_document_table(
        table(
            spark, "document_exports", "line_text", (f'{{{fields},"by":{{{fields}}}}}',)
        )
    )
    assert len(inferred.columns) == 3 + 2_100 + 1
    assert_rows_equal(inferred.select("f2099", "by"), [(1, f"{{{fields}}}")])
