"""Test the physical plans of core reports for predicate pushdown, column pruning, shuffles and skew handling."""

import re

import pytest

from staywise.operators.skew import filter_rows_with_duplicate_keys
from staywise.plans.accounts.duplicates import build_duplicate_match_keys
from staywise.plans.activity.log import with_time
from staywise.sources.snapshot import read_table, read_tables
from tests.catalog import COMMANDS
from tests.support import settings


@pytest.fixture
def plan_of(spark, messy_dir, capsys):
    def explain(query) -> str:
        df = COMMANDS[query](spark, messy_dir) if isinstance(query, str) else query
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def splitting(strained):
    """Yield a Spark session with the AQE skewed partition threshold lowered to 8 KB."""
    skew_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with settings(strained, skew_conf):
        yield strained


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("plan_health", "EqualTo(status,active)"),
        ("plan_health", "GreaterThanOrEqual(created_at"),
        ("downgrades_after_tickets", "GreaterThanOrEqual(created_at"),
        ("onboarding_funnel", "In(event_type"),
        ("top_engaged_free_customers", "EqualTo(plan_tier,free)"),
        ("churn_by_feature_use", "EqualTo(event_type,feature_x_used)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, condition):
    assert any(
        condition in pushed_filters
        for pushed_filters in re.findall(r"PushedFilters: .*", plan_of(name))
    )


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        (
            "weekly_sessions",
            "customer_id customerid raw_timestamp session_duration_sec",
            1,
        ),
        ("feature_retention_7d", "member_id userid raw_timestamp event_type", 2),
        ("top_engaged_free_customers", "customer_id plan_tier", 1),
        (
            "clean_product_events",
            "user_id customer_id event_type raw_timestamp session_duration",
            1,
        ),
        ("approx_feature_active_users", "member_id userid raw_timestamp event_type", 1),
    ],
)
def test_event_reports_prune_columns_and_limit_shuffles(
    plan_of, name, columns, shuffles
):
    plan = plan_of(name)
    (schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles


def test_timestamp_is_parsed_once_with_multiple_predicates(spark, messy_dir, plan_of):
    parsed_logs = with_time(read_table(spark, messy_dir, "user_activity_logs"))
    assert (
        plan_of(
            parsed_logs.filter("event_date BETWEEN '2025-01-01' AND '2025-02-01'")
        ).count("timestamp_millis")
        == 1
    )


def test_top_n_per_tier_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 20, Partial" in plan_of("top_engaged_users_per_tier")


def test_duplicate_key_filter_uses_aqe_skew_join(splitting, plan_of):
    df = splitting.range(30_000, numPartitions=10).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS key"
    )
    duplicates = filter_rows_with_duplicate_keys(df, ["key"])
    assert len(duplicates.collect()) == 10_001
    assert "skew=true" in plan_of(duplicates)


def test_duplicate_detection_salts_large_teams(strained, messy_dir, plan_of):
    match_keys = build_duplicate_match_keys(
        *read_tables(strained, messy_dir, "customers", "team_members")
    )
    assert re.search(r"hashpartitioning\(customer_id#\d+L, _salt#", plan_of(match_keys))


@pytest.mark.parametrize("name", ["weekly_sessions", "event_tier_audit"])
def test_both_skew_branches_reuse_materialized_parsed_logs(
    strained, messy_dir, plan_of, name
):
    with settings(strained, {"spark.sql.shuffle.partitions": 16}):
        plan = plan_of(COMMANDS[name](strained, messy_dir))
    assert "is_hot" in plan and "raw_timestamp" not in plan
