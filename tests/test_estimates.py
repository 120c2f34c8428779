"""Tests that approximate results stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from staywise.jobs.tables import UserSketchesTable
from staywise.plans.activity.estimates import (
    approx_rolling_active_users,
    approx_top_engaged_customers,
)
from staywise.sql_text import load_sql
from staywise.vocabulary import QUARTILES, SEGMENTS
from tests.catalog import COMMANDS
from tests.support import assert_rows_equal, expected, collect_rows, run_sql, table


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def data_dir(request, data_root, messy_dir, empty_dir) -> str:
    return {"sample": f"{data_root}/sf0.1", "messy": messy_dir, "empty": empty_dir}[
        request.param
    ]


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def is_close_in_rank(estimate: float, values: list[float], quantile: float) -> bool:
    ordered, last = sorted(values), len(values) - 1
    return (
        ordered[math.floor((quantile - 0.01) * last)]
        <= estimate
        <= ordered[math.ceil((quantile + 0.01) * last)]
    )


def test_approx_monthly_users_per_feature_within_tolerance(spark, data_dir):
    sql = f"""SELECT event_type, CAST(date_trunc('month', event_date) AS DATE), count(*), count(DISTINCT user_id)
              FROM ({load_sql("timed_user_activity")}) WHERE event_type != '' GROUP BY ALL"""
    actual = collect_rows(COMMANDS["approx_feature_active_users"](spark, data_dir))
    for estimate, exact in zip(
        sorted(actual), sorted(collect_rows(run_sql(data_dir, sql))), strict=True
    ):
        assert estimate[:3] == exact[:3] and is_close_count(estimate[3], exact[3])


def test_approx_rolling_users_are_computed_from_stored_sketches(
    spark, data_dir, tmp_path
):
    estimates_df = COMMANDS["approx_rolling_active_users"](
        spark, data_dir, str(tmp_path)
    )
    assert all(file.startswith(tmp_path.as_uri()) for file in estimates_df.inputFiles())
    exact_rows = collect_rows(expected(data_dir, "rolling_active_users"))
    for estimate, exact in zip(
        sorted(collect_rows(estimates_df)), sorted(exact_rows), strict=True
    ):
        assert estimate[0] == exact[0] and all(
            map(is_close_count, estimate[1:], exact[1:])
        )


def test_sketch_update_includes_late_rows_regardless_of_received_at(spark, tmp_path):
    sketches = UserSketchesTable(spark, str(tmp_path))
    columns = "member_id raw_timestamp received_at"
    sketches.update(table(spark, "user_activity_logs"))
    initial_rows = [(1, "2025-01-01", "2025-01-01"), (1, "2025-01-02", "2025-01-02")]
    sketches.update(table(spark, "user_activity_logs", columns, *initial_rows))

    late_row = (2, "2025-01-01", "2025-01-09")
    backdated_row = (3, "2025-01-01", "2025-01-01")
    sketches.update(
        table(
            spark, "user_activity_logs", columns, *initial_rows, late_row, backdated_row
        )
    )
    assert_rows_equal(
        approx_rolling_active_users(sketches.read()),
        [(date(2025, 1, 1), 3, 3, 3), (date(2025, 1, 2), 1, 3, 3)],
    )


def test_approx_duration_quartiles_within_tolerance(spark, data_dir):
    sql = f"""SELECT segment, list(session_duration) FROM ({load_sql("clean_product_events")})
              JOIN ({load_sql("engagement_segments")}) USING (customer_id) GROUP BY segment"""
    durations = dict(collect_rows(run_sql(data_dir, sql)))
    actual = collect_rows(COMMANDS["approx_duration_by_segment"](spark, data_dir))
    assert {row[:2] for row in actual} == {
        (segment, len(values)) for segment, values in durations.items()
    }
    for segment, _, *estimates in actual:
        for estimate, quantile in zip(estimates, QUARTILES.values(), strict=True):
            assert is_close_in_rank(estimate, durations[segment], quantile)


def test_approx_segment_thresholds_within_tolerance(spark, data_dir):
    counts = {
        row[0]: row[1]
        for row in collect_rows(expected(data_dir, "engagement_segments"))
    }
    actual = collect_rows(COMMANDS["approx_engagement_segments"](spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(counts.items())
    for low, high in {row[2:4] for row in actual}:
        assert is_close_in_rank(low, list(counts.values()), 1 / 3)
        assert is_close_in_rank(high, list(counts.values()), 2 / 3)
    assert all(
        segment == SEGMENTS[(count > low) + (count > high)]
        for _, count, low, high, segment in actual
    )


def test_approx_top_customers_within_tolerance(spark, data_dir):
    exact_counts = defaultdict(Counter)
    for tier, customer in collect_rows(
        expected(data_dir, "normalized_activity").select(["plan_tier", "customer_id"])
    ):
        if tier is not None and customer is not None:
            exact_counts[tier][customer] += 1
    actual = sorted(
        collect_rows(COMMANDS["approx_top_engaged_customers"](spark, data_dir))
    )
    assert {row[0] for row in actual} == set(exact_counts)
    for tier, counts in exact_counts.items():
        top_rows = [row[1:] for row in actual if row[0] == tier]
        error = counts.total() / 10_000
        for expected_rank, (row, (_, exact)) in enumerate(
            zip(top_rows, counts.most_common(20), strict=True), 1
        ):
            rank, customer, estimate = row
            assert (
                rank == expected_rank
                and abs(estimate - counts[customer]) <= error
                and abs(estimate - exact) <= error
            )


def test_top_k_returns_k_rows_when_sketch_overflows(spark):
    logs_df = spark.range(30_000).selectExpr(
        "string(if(id % 3 = 0, 7, 100 + id)) AS customer_id",
        "string(NULL) AS customerid",
        "'free' AS plan_tier",
    )
    top_rows = sorted(
        collect_rows(
            approx_top_engaged_customers(logs_df, k=5, tracked=100).drop("plan_tier")
        )
    )
    assert [rank for rank, _, _ in top_rows] == [1, 2, 3, 4, 5]
    assert len({customer for _, customer, _ in top_rows}) == 5
    assert top_rows[0][1:] == (7, pytest.approx(10_000, rel=0.05))


def test_top_k_ranks_long_tail_by_count_not_lowest_id(spark):
    customer_id_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id < 60 THEN 900000 + id % 4 ELSE id END"
    )
    logs_df = spark.range(30_000).selectExpr(
        f"string({customer_id_expr}) AS customer_id",
        "string(NULL) AS customerid",
        "'free' AS plan_tier",
    )
    top_df = approx_top_engaged_customers(logs_df, k=5, tracked=100).drop("plan_tier")
    assert_rows_equal(
        top_df, [(1, 7, 10_000), *((2 + i, 900_000 + i, 10) for i in range(4))]
    )
