"""Test the companion analyses against hand-computed results. Each case includes a boundary date and a null."""

import math
from datetime import date

import pytest

from staywise.models.feature_effect import build_adoption_study
from staywise.operators.rows import literal_table
from staywise.plans.accounts.warning_signs import (
    churn_by_onboarding_stage,
    seat_utilization,
    usage_drop_alerts,
)
from staywise.plans.activity.tier_audit import event_tier_audit
from staywise.plans.engagement.cleaning import clean_events
from staywise.plans.engagement.dashboard import dashboard_filter_totals
from staywise.plans.revenue.billing import find_double_billed_invoices
from staywise.plans.revenue.lifetime_value import cohort_lifetime_value
from staywise.plans.revenue.recurring import (
    net_revenue_retention,
    recurring_revenue_movements,
)
from staywise.plans.subscriptions.churn import churn_rate_by_tier
from staywise.vocabulary import KEY_FEATURE
from tests.support import assert_rows_equal, table

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
AS_OF = date(2025, 3, 31)


@pytest.fixture
def plans(spark):
    plan_rows = [
        ("Small", "starter", 10),
        ("Large", "pro", 100),
        ("Custom", None, None),
    ]
    return table(spark, "plans", "plan_name plan_tier monthly_price_usd", *plan_rows)


def test_revenue_movements_use_subscriptions_active_at_month_end(spark, plans):
    subscription_rows = [
        (1, 1, "2025-01-31", "2025-02-28"),
        (1, 2, "2025-02-28", None),
        (2, 2, "2025-01-01", "2025-03-01"),
        (3, 2, "2025-02-01", "2025-03-31"),
        (3, 1, "2025-03-31", "2025-04-01"),
        (4, 3, "2024-01-01", None),
        (None, 2, "2024-01-01", None),
        (5, 2, None, None),
    ]
    subscriptions = table(
        spark,
        "subscriptions",
        "customer_id plan_id start_date end_date",
        *subscription_rows
    )
    assert_rows_equal(
        recurring_revenue_movements(subscriptions, plans, AS_OF),
        [
            (JANUARY, 110, 110, 0, 0, 0),
            (FEBRUARY, 300, 100, 0, 90, 0),
            (MARCH, 110, 0, -100, 0, -90),
        ],
    )


def test_revenue_retention_includes_only_customers_paying_a_year_earlier(spark, plans):
    subscription_rows = [
        (1, 1, "2024-02-29", "2025-03-01"),
        (1, 2, "2025-03-01", None),
        (2, 2, "2024-03-01", "2025-03-31"),
        (3, 2, "2024-04-01", None),
        (4, 3, "2024-01-01", None),
    ]
    subscriptions = table(
        spark,
        "subscriptions",
        "customer_id plan_id start_date end_date",
        *subscription_rows
    )
    assert_rows_equal(
        net_revenue_retention(subscriptions, plans, AS_OF),
        [(FEBRUARY, 1, 10, 1.0, 1.0), (MARCH, 2, 110, 100 / 110, 10 / 110)],
    )


def test_double_billing_requires_same_subscription_date_and_positive_amount(spark):
    charge = (1, "2025-01-31", 10)
    excluded_rows = [
        (1, "2025-01-31", -5),
        (1, None, 10),
        (None, "2025-01-31", 10),
        (1, "2025-01-31", None),
    ] * 2
    invoice_rows = [
        charge,
        charge,
        (1, "2025-02-01", 10),
        (2, "2025-01-31", 10),
        charge,
        *excluded_rows,
    ]
    invoices = table(
        spark,
        "billing_invoices",
        "subscription_id invoice_date total_usd",
        *invoice_rows
    )
    invoice_date = date(2025, 1, 31)
    assert_rows_equal(
        find_double_billed_invoices(invoices),
        [(2, 1, 1, invoice_date, 10), (5, 1, 1, invoice_date, 10)],
    )


def test_lifetime_value_assigns_cohort_by_first_subscription_month(spark):
    subscription_rows = [
        (1, "2025-01-31 23:59:59"),
        (1, "2025-03-01"),
        (2, "2025-01-01"),
        (3, "2025-03-01"),
        (4, None),
    ]
    invoice_rows = [
        (1, "2025-01-31", 10),
        (1, "2025-01-01", 6),
        (2, "2025-03-31", -4),
        (1, "2024-12-31", 99),
    ]
    invoice_rows += [
        (1, None, 99),
        (3, "2025-02-01", None),
        (4, "2025-04-01", 99),
        (5, "2025-02-01", 99),
    ]
    subscriptions = table(
        spark, "subscriptions", "customer_id created_at", *subscription_rows
    )
    invoices = table(
        spark,
        "billing_invoices",
        "subscription_id invoice_date total_usd",
        *invoice_rows
    )
    assert_rows_equal(
        cohort_lifetime_value(subscriptions, invoices, AS_OF),
        [
            (JANUARY, 0, 2, 16, 8.0),
            (JANUARY, 1, 2, 0, 8.0),
            (JANUARY, 2, 2, -4, 6.0),
            (MARCH, 0, 1, 0, 0.0),
        ],
    )


def test_churn_rate_counts_customer_as_at_risk_from_month_after_subscribing(
    spark, plans
):
    customers = table(
        spark,
        "customers",
        "churned_at",
        ("2025-03-01",),
        (None,),
        ("2025-02-28 23:59:59",),
        (None,),
    )
    subscription_rows = [
        (1, 1, "2024-12-31 23:59:59"),
        (2, 1, "2024-12-01"),
        (3, 3, "2025-01-01"),
        (4, 1, None),
    ]
    subscriptions = table(
        spark, "subscriptions", "customer_id plan_id created_at", *subscription_rows
    )
    assert_rows_equal(
        churn_rate_by_tier(customers, subscriptions, plans, AS_OF),
        [
            (JANUARY, "starter", 2, 0, 0.0, 0.0, "Normal"),
            (FEBRUARY, "starter", 2, 0, 0.0, 0.0, "Normal"),
            (MARCH, "starter", 2, 1, 0.5, 1 / 6, "High Churn Alert"),
            (FEBRUARY, None, 1, 1, 1.0, 1.0, "Normal"),
        ],
    )


def test_tier_audit_uses_latest_subscription_as_of_event_time(spark, plans):
    subscription_rows = [
        (1, 2, "2025-01-01"),
        (1, 1, "2025-01-01"),
        (1, 2, "2025-02-01"),
        (2, 2, None),
    ]
    log_rows = [
        ("1", "2025-01-31 23:59:59", "pro"),
        ("1.0", "2025-02-01", "pro"),
        ("1", "2025-02-01", "pro"),
    ]
    log_rows += [
        ("1", "2024-12-31", None),
        ("2", "2025-02-01", None),
        ("1", "soon", "pro"),
        (None, "2025-02-01", "pro"),
    ]
    logs = table(
        spark, "user_activity_logs", "customer_id raw_timestamp plan_tier", *log_rows
    )
    audit = event_tier_audit(
        logs,
        table(
            spark, "subscriptions", "customer_id plan_id created_at", *subscription_rows
        ),
        plans,
    )
    assert_rows_equal(
        audit, [("pro", "starter", 1, 1), ("pro", "pro", 2, 1), (None, None, 2, 2)]
    )


def test_filter_totals_count_distinct_customers_per_grouping_set(spark, plans):
    subscription_rows = [
        (1, 1, "active", None),
        (1, 1, None, "2025-03-31"),
        (2, 9, "active", None),
        (3, 1, "active", None),
    ]
    subscriptions = table(
        spark,
        "subscriptions",
        "customer_id plan_id status end_date",
        *subscription_rows
    )
    customer_segments = literal_table(
        spark,
        [("1", "low", True), ("2", "low", False)],
        "customer_id string, segment string, used_feature_x boolean",
    )
    segment_totals = [
        (0, "Small", "active", 1, 1, 0, 1),
        (0, "Small", None, 1, 1, 1, 1),
        (0, None, "active", 1, 1, 0, 0),
        (2, "Small", None, 2, 1, 1, 1),
        (2, None, None, 1, 1, 0, 0),
        (4, None, "active", 2, 2, 0, 1),
        (4, None, None, 1, 1, 1, 1),
        (6, None, None, 3, 2, 1, 1),
    ]
    expected = [
        (grouping_id + segment_bit, plan, status, segment, *counts)
        for grouping_id, plan, status, *counts in segment_totals
        for segment_bit, segment in enumerate(["low", None])
    ]
    assert_rows_equal(
        dashboard_filter_totals(customer_segments, subscriptions, plans), expected
    )


def test_account_onboarding_stage_is_furthest_reached_in_order_by_any_member(spark):
    customers = table(
        spark, "customers", "churned_at", (None,), ("2025-02-01",), (None,), (None,)
    )
    members = table(spark, "team_members", "customer_id", *zip([1, 1, 2, 3, 4, None]))
    log_rows = [
        (1, "signup", "2025-01-01"),
        (2, "signup", "2025-01-01"),
        (2, "first_login", "2025-01-01"),
    ]
    log_rows += [
        (3, "signup", "2025-01-02"),
        (3, "first_login", "2025-01-01 23:59:59"),
        (4, "signup", "2025-01-01"),
    ]
    log_rows += [(5, "signup", None), (6, "signup", "2025-01-01")]
    logs = table(
        spark, "user_activity_logs", "member_id event_type raw_timestamp", *log_rows
    )
    expected = [(1, "signup", 2, 1, 0.5), (2, "first_login", 1, 0, 0.0)]
    assert_rows_equal(churn_by_onboarding_stage(customers, members, logs), expected)


def test_seat_utilization_counts_members_active_in_last_28_days(spark):
    customers = table(
        spark,
        "customers",
        "churned_at",
        (None,),
        ("2025-04-01",),
        ("2025-03-31 23:59:59",),
    )
    members = table(
        spark, "team_members", "customer_id", *zip([1, 1, 1, 1, 2, 3, None])
    )
    log_rows = [
        (1, "2025-03-04"),
        (1, "2025-03-05"),
        (2, "2025-03-03 23:59:59"),
        (3, "2025-04-01"),
        (4, None),
    ]
    log_rows += [(member_id, "2025-03-31 23:59:59") for member_id in (5, 6, 7)]
    logs = table(spark, "user_activity_logs", "member_id raw_timestamp", *log_rows)
    assert_rows_equal(
        seat_utilization(customers, members, logs, AS_OF),
        [(1, 4, 1, 0.25), (2, 1, 1, 1.0)],
    )


def test_usage_alert_requires_drop_below_half_of_baseline_of_at_least_ten_sessions(
    spark,
):
    customers = table(
        spark, "customers", "churned_at", (None,), (None,), (None,), ("2025-03-31",)
    )
    dates_by_customer = {
        "1": ["2024-12-10"] * 29 + ["2025-03-03"] + ["2025-03-04"] * 4 + [None],
        "2": ["2025-01-01"] * 30 + ["2025-03-31"] * 5,
        "3": ["2025-01-01"] * 29 + ["2024-12-09"],
        "4": ["2025-01-01"] * 30,
    }
    sessions = [
        (customer_id, day)
        for customer_id, dates in dates_by_customer.items()
        for day in dates
    ]
    logs = table(spark, "user_activity_logs", "customer_id raw_timestamp", *sessions)
    assert_rows_equal(
        usage_drop_alerts(customers, logs, AS_OF), [(1, 4, 10.0, date(2025, 3, 4))]
    )


def test_study_measures_adoption_before_cutoff_and_churn_after(spark, plans):
    churn_times = [None, "2025-03-31 23:59:59", "2025-04-01", "2024-12-31 23:59:59"]
    subscription_rows = [
        (1, 1, "2024-12-31"),
        (2, 2, "2024-12-31"),
        (3, 3, "2024-12-31"),
        (4, 1, "2024-01-01"),
    ]
    event_rows = [
        ("1", KEY_FEATURE, "2024-12-31 23:59:59"),
        ("2", KEY_FEATURE, "2025-01-01"),
        ("2", "search", "2024-10-03"),
    ]
    event_rows += [
        ("3", KEY_FEATURE, "2024-10-02 23:59:59"),
        ("3", KEY_FEATURE, None),
        ("4", KEY_FEATURE, "2024-12-01"),
    ]
    study = build_adoption_study(
        table(spark, "customers", "churned_at", *zip(churn_times)),
        table(
            spark, "subscriptions", "customer_id plan_id created_at", *subscription_rows
        ),
        clean_events(
            table(
                spark,
                "product_events",
                "customer_id event_type raw_timestamp",
                *event_rows
            )
        ),
        plans,
        table(
            spark,
            "support_tickets",
            "customer_id created_at",
            (1, "2024-12-31"),
            (2, "2025-01-01"),
        ),
        table(spark, "team_members", "customer_id", (3,)),
        JANUARY,
    )
    log1p_one = math.log1p(1)
    assert_rows_equal(
        study.select(
            "adopted", "churned", "other_sessions", "tickets", "members", "price"
        ),
        [
            (True, False, 0.0, log1p_one, 0.0, math.log1p(10)),
            (False, True, log1p_one, 0.0, 0.0, math.log1p(100)),
            (False, False, 0.0, 0.0, log1p_one, 0.0),
        ],
    )
