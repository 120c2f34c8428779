"""Tests for model accuracy on held-out or synthetic outcomes, and for temporal data leakage."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from staywise.models.clusters import MEASURES, fit_clusters, assign_clusters
from staywise.models.feature_effect import estimate_effect
from staywise.models.logistic import fit_logistic
from staywise.operators.rows import literal_table
from staywise.sql_text import load_sql
from staywise.vocabulary import ONBOARDING_STAGES
from tests.catalog import COMMANDS
from tests.messy_data import generate_messy_records
from tests.support import (
    assert_rows_equal,
    at,
    expected,
    collect_rows,
    run_sql,
    write_snapshot,
)

MEASURES_SCHEMA = "sessions bigint, active_days bigint, features bigint"


def alter_records_from_cutoff(records: dict, cutoff: str) -> dict:
    """Alter churn, subscriptions, invoices, tickets and logs from the cutoff onward, preserving earlier history."""
    cutoff_ts = at(cutoff)
    cutoff_date = date.fromisoformat(cutoff)

    def alter_rows(table_name, column, start, **overrides):
        return [
            row | overrides if row[column] and row[column] >= start else row
            for row in records[table_name]
        ]

    subscriptions = alter_rows(
        "subscriptions", "created_at", cutoff_ts, customer_id=9, plan_id=5
    )
    return records | {
        "customers": alter_rows("customers", "churned_at", cutoff_ts, churned_at=None),
        "subscriptions": [
            row | {"status": "expired", "end_date": date(2024, 1, 1)}
            for row in subscriptions
        ],
        "billing_invoices": alter_rows(
            "billing_invoices", "invoice_date", cutoff_date, total_usd=5_000
        ),
        "support_tickets": alter_rows(
            "support_tickets", "created_at", cutoff_ts, customer_id=9
        ),
        "user_activity_logs": alter_rows(
            "user_activity_logs", "received_at", cutoff_ts, raw_timestamp="2024-10-01"
        ),
    }


@pytest.mark.parametrize(
    ("name", "cutoff", "prediction"),
    [
        ("churn_prediction", "2025-01-01", "churn_probability"),
        ("lifetime_value_prediction", "2024-10-01", "predicted_value"),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, messy_dir, tmp_path, name, cutoff, prediction
):
    altered_dir = write_snapshot(
        tmp_path, alter_records_from_cutoff(generate_messy_records(), cutoff)
    )
    baseline_df, altered_df = (
        COMMANDS[name](spark, data_dir) for data_dir in (messy_dir, altered_dir)
    )
    assert_rows_equal(
        baseline_df.select("customer_id", prediction),
        altered_df.select("customer_id", prediction),
    )
    values = {value for (value,) in collect_rows(baseline_df.select(prediction))}
    assert len(values) > 1 and all(0 <= value < math.inf for value in values)


@pytest.mark.parametrize(
    "name",
    [
        "churn_drivers",
        "churn_prediction",
        "duplicate_account_scoring",
        "engagement_clusters",
        "feature_effect_on_churn",
        "feature_recommendations",
        "lifetime_value_prediction",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert COMMANDS[name](spark, empty_dir).isEmpty()


def test_churn_prediction_meets_auc_and_calibration_thresholds(
    spark, data_root, tmp_path
):
    predictions_df = COMMANDS["churn_prediction"](
        spark, f"{data_root}/sf0.1", str(tmp_path)
    )
    outcomes = expected(f"{data_root}/sf0.1", "churn_examples").select(
        ["customer_id", "churned"]
    )
    assert_rows_equal(predictions_df.select("customer_id", "churned"), outcomes)

    scored = predictions_df.toPandas()
    ranks = scored["churn_probability"].rank()[scored["churned"]]
    auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(scored) - len(ranks))
    assert auc >= 0.65
    assert 1 / 1.5 < scored["churn_probability"].mean() / scored["churned"].mean() < 1.5
    assert spark.read.parquet(
        f"{tmp_path}/churn_model_quality"
    ).first().auc == pytest.approx(auc)

    rescored_df = COMMANDS["churn_prediction"](
        spark, f"{data_root}/sf0.1", model_dir=f"{tmp_path}/churn_model"
    )
    assert_rows_equal(rescored_df, predictions_df)


def test_lifetime_value_prediction_outperforms_naive_baseline(
    spark, data_root, tmp_path
):
    predictions_df = COMMANDS["lifetime_value_prediction"](
        spark, f"{data_root}/sf0.1", str(tmp_path)
    )
    assert_rows_equal(
        predictions_df.drop("predicted_value"),
        expected(f"{data_root}/sf0.1", "value_outcomes"),
    )

    scored = predictions_df.toPandas().astype(float)
    rmse = (
        scored[["predicted_value", "past_value"]].sub(scored["actual_value"], axis=0)
        ** 2
    ).mean() ** 0.5
    assert rmse["predicted_value"] < min(
        rmse["past_value"], 0.7 * scored["actual_value"].std()
    )
    metrics = spark.read.parquet(f"{tmp_path}/value_model_quality").first()
    assert metrics.rmse == pytest.approx(rmse["predicted_value"])

    rescored_df = COMMANDS["lifetime_value_prediction"](
        spark, f"{data_root}/sf0.1", model_dir=f"{tmp_path}/value_model"
    )
    assert_rows_equal(rescored_df, predictions_df)


@pytest.mark.parametrize("snapshot", ["sample", "messy"])
def test_churn_coefficients_minimize_regularized_log_loss(
    spark, data_root, messy_dir, snapshot
):
    data_dir = messy_dir if snapshot == "messy" else f"{data_root}/sf0.01"
    fitted = COMMANDS["churn_drivers"](spark, data_dir).toPandas().set_index("term")
    examples = expected(data_dir, "churn_examples").to_pandas().assign(intercept=1.0)
    features = examples[fitted.index]
    weights = fitted["coefficient"]
    residuals = 1 / (1 + np.exp(-features @ weights)) - examples["churned"]
    gradient = features.T @ residuals + weights * (fitted.index != "intercept")
    assert len(gradient) == 4 and gradient.abs().max() < 1e-8
    assert np.allclose(fitted["odds_ratio"], np.exp(weights))


def test_plan_without_revenue_has_exactly_zero_lifetime_value(spark, data_root):
    actual_df = COMMANDS["plan_lifetime_value"](spark, f"{data_root}/sf0.001").where(
        "expected_value = 0"
    )
    zero_rows = [
        row
        for row in collect_rows(expected(f"{data_root}/sf0.001", "plan_lifetime_value"))
        if row[-1] == 0
    ]
    assert zero_rows
    assert_rows_equal(actual_df, zero_rows)


def test_fit_logistic_handles_separable_and_constant_inputs(spark):
    train_df = spark.range(200).selectExpr(
        "(id - 99.5D) * 10 AS x", "3D AS fixed", "id >= 100 AS label"
    )
    coefficients = fit_logistic(train_df, ["x", "fixed"], "label")
    assert coefficients["x"] > 0.1 and coefficients["fixed"] == pytest.approx(
        0, abs=1e-6
    )
    assert fit_logistic(train_df.where("label"), ["x"], "label") == {}


def test_clustering_assigns_every_customer_in_messy_data(strained, messy_dir):
    clustered_df = COMMANDS["engagement_clusters"](strained, messy_dir)
    assert_rows_equal(
        clustered_df.drop("cluster"), expected(messy_dir, "usage_measures")
    )
    assert_rows_equal(clustered_df.select("cluster").distinct(), zip([1, 2, 3]))


def test_clusters_are_compact_ordered_and_reusable(spark, data_root, tmp_path):
    clustered_df = COMMANDS["engagement_clusters"](
        spark, f"{data_root}/sf0.01", str(tmp_path)
    )
    assert_rows_equal(
        clustered_df.drop("cluster"), expected(f"{data_root}/sf0.01", "usage_measures")
    )

    customers = clustered_df.toPandas()
    log_features = np.log1p(customers[list(MEASURES)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(customers["cluster"]).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3]
        and customers.groupby("cluster")["sessions"].mean().is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) + 1 == customers["cluster"]).mean() >= 0.98
    assert (
        distances[customers.index, customers["cluster"] - 1].sum()
        <= 0.25 * (points**2).to_numpy().sum()
    )

    new_customers_df = literal_table(
        spark, [(1, 1, 1), (900, 200, 30)], MEASURES_SCHEMA
    )
    model_df = spark.read.parquet(f"{tmp_path}/cluster_model")
    assert_rows_equal(
        assign_clusters(new_customers_df, model_df), [(1, 1, 1, 1), (900, 200, 30, 3)]
    )


@pytest.mark.parametrize("sessions", [[4, 4], [9, 1, 1], [1] * 500 + [2, 3]])
def test_low_cardinality_input_gets_one_cluster_per_distinct_point(spark, sessions):
    measures_df = literal_table(
        spark, [(count, 1, 1) for count in sessions], MEASURES_SCHEMA
    )
    clustered_df = (
        assign_clusters(measures_df, fit_clusters(measures_df))
        .select("cluster", "sessions")
        .distinct()
    )
    assert_rows_equal(clustered_df, enumerate(sorted(set(sessions)), 1))


def test_recommendations_exclude_used_features_and_outperform_popularity_baseline(
    spark, data_root, tmp_path
):
    sql = f"""SELECT customer_id, event_type AS feature, min(event_date) < DATE '2025-01-01' AS known
              FROM ({load_sql("normalized_activity")})
              WHERE event_type NOT IN {("", *ONBOARDING_STAGES)} GROUP BY ALL"""
    usage = run_sql(f"{data_root}/sf0.1", sql).drop_null().to_pandas()
    history = usage[usage["known"]].groupby("customer_id")["feature"].agg(set)
    adopted = set(
        usage[~usage["known"]][["customer_id", "feature"]].itertuples(
            index=False, name=None
        )
    )
    popular = usage[usage["known"]]["feature"].value_counts().index
    unused = {
        customer: [name for name in popular if name not in used]
        for customer, used in history.items()
    }

    recs = sorted(
        collect_rows(
            COMMANDS["feature_recommendations"](
                spark, f"{data_root}/sf0.1", str(tmp_path)
            )
        )
    )
    expected_ranks = [
        (customer, rank)
        for customer, names in unused.items()
        for rank, _ in enumerate(names[:3], 1)
    ]
    assert [row[:2] for row in recs] == sorted(expected_ranks)
    assert all(feature in unused[customer] for customer, _, feature, _ in recs)
    assert recs == sorted(recs, key=lambda row: (row[0], -row[3]))
    hits = len({(customer, feature) for customer, _, feature, _ in recs} & adopted)
    assert hits >= 1.05 * sum(
        (customer, name) in adopted
        for customer, names in unused.items()
        for name in names[:3]
    )
    assert spark.read.parquet(f"{tmp_path}/recommendation_quality").first().hits == hits


def test_co_occurring_feature_ranks_above_more_popular_feature(strained, tmp_path):
    history = {
        "1": "a b",
        "2": "a b",
        "3.0": "a a signup",
        "4": "c",
        "5": "c",
        "6": "c",
        "7": "a b c",
        "unknown": "d",
    }
    events = [
        (customer, feature, "2024-12-31 23:59:59")
        for customer, used in history.items()
        for feature in used.split()
    ]
    events += [
        ("3", "c", "2025-01-01"),
        ("8", "e", "2025-01-01"),
        ("3", "f", "soon"),
        ("3", "", "0"),
        ("3", None, "0"),
    ]
    logs = [
        dict(zip(("customer_id", "event_type", "raw_timestamp"), event, strict=True))
        for event in events
    ]

    recs_df = COMMANDS["feature_recommendations"](
        strained, write_snapshot(tmp_path, {"user_activity_logs": logs})
    )
    assert_rows_equal(
        recs_df.where("customer_id IN (3, 7, 8)"),
        [(3, 1, "b", 0.75), (3, 2, "c", 0.25)],
    )


def test_propensity_weighting_recovers_true_effect_under_confounding(spark):
    rng = np.random.default_rng(1)
    activity = rng.uniform(-2, 2, 40_000)
    adopted = rng.random(len(activity)) < 1 / (1 + np.exp(-1.5 * activity))
    churned = rng.random(len(activity)) < 0.4 - 0.12 * activity - 0.1 * adopted
    study_df = spark.createDataFrame(
        pd.DataFrame({"adopted": adopted, "churned": churned, "activity": activity})
    )

    estimates = {
        row.method: row for row in estimate_effect(study_df, ["activity"]).collect()
    }
    assert (
        estimates["unadjusted"].effect_high < -0.2
        and estimates["unadjusted"].imbalance > 1
    )
    for method in ("overlap", "like_adopters"):
        assert estimates[method].effect_low < -0.1 < estimates[method].effect_high < 0
        assert estimates[method].imbalance < 0.1


def test_effect_estimation_handles_messy_data(spark, messy_dir):
    at_risk_count = expected(messy_dir, "churn_examples").num_rows
    estimates = COMMANDS["feature_effect_on_churn"](spark, messy_dir).collect()
    assert len(estimates) == 3
    assert all(
        row.adopters + row.others == at_risk_count and -1 <= row.effect <= 1
        for row in estimates
    )


def test_injected_duplicate_accounts_rank_above_coincidental_matches(spark, tmp_path):
    # All companies and people are synthetic test data. Accounts 1000-1059 duplicate the first 60.
    rng = random.Random(1)
    customers, members = [], []
    for i in range(300):
        name = "".join(rng.choices("abcdefghijklmnop", k=12))
        domain = "mail.example" if i % 5 == 0 else f"{name}.example"
        name_variant = rng.choice([name.upper(), name[1:], f"{name} Ltd (new)"])
        names_by_account = {i: name} | ({1_000 + i: name_variant} if i < 60 else {})
        for account_id, company in names_by_account.items():
            customers.append(
                {
                    "customer_id": account_id,
                    "company_name": company,
                    "contact_email": f"owner@{domain}",
                }
            )
            emails = [
                f"{name}.{member_index}@{domain}"
                for member_index in rng.sample(range(4), 3)
            ]
            emails += [f"adviser{rng.randrange(20)}@advice.example"] * (
                rng.random() < 0.3
            )
            members += [{"customer_id": account_id, "email": email} for email in emails]
    customers += [
        {
            "customer_id": 5_000 + i,
            "company_name": name,
            "contact_email": "someone@mail.example",
        }
        for i, name in enumerate([None, "", "Test", "test", "Test"])
    ]
    data_dir = write_snapshot(
        tmp_path, {"customers": customers, "team_members": [*members, {}]}
    )

    pairs = (
        COMMANDS["duplicate_account_scoring"](spark, data_dir)
        .toPandas()
        .sort_values("review_rank")
    )
    is_duplicate = pairs["customer_2"] - pairs["customer_1"] == 1_000
    assert list(pairs["review_rank"]) == list(range(1, len(pairs) + 1))
    assert pairs["match_probability"].is_monotonic_decreasing
    assert is_duplicate.sum() == 60 < (~is_duplicate).sum()
    assert ((pairs["match_probability"] > 0.5) == is_duplicate).all()


def test_scored_pairs_have_correct_shared_member_counts_on_messy_data(spark, messy_dir):
    overlaps = {
        row[:2]: row[2]
        for row in collect_rows(expected(messy_dir, "shared_member_pairs"))
    }
    pairs = COMMANDS["duplicate_account_scoring"](spark, messy_dir).collect()
    assert len({pair[:2] for pair in pairs}) == len(pairs) > 0
    assert all(
        pair.shared_members == overlaps.get(pair[:2], 0)
        and 0 <= pair.match_probability <= 1
        for pair in pairs
    )


def test_all_exact_duplicates_are_scored_and_scores_are_monotonic_in_agreement(
    spark, messy_dir, tmp_path
):
    scored = {
        pair[:2]
        for pair in COMMANDS["duplicate_account_scoring"](
            spark, messy_dir, str(tmp_path)
        ).collect()
    }
    duplicates = {
        row[:2] for row in collect_rows(expected(messy_dir, "duplicate_accounts"))
    }
    assert duplicates and duplicates <= scored
    model_rows = sorted(collect_rows(spark.read.parquet(f"{tmp_path}/match_model")))
    known_level_scores = np.reshape([row[-1] for row in model_rows], (4, 4, 4))[
        1:, 1:, 1:
    ]
    assert all(
        (np.diff(known_level_scores, axis=signal) >= 0).all() for signal in range(3)
    )


def test_plan_lifetime_value_handles_large_plans_table(spark, tmp_path):
    records = {
        "plans": [{"monthly_price_usd": 10}] * 6_000,
        "customers": [{}],
        "subscriptions": [
            {"customer_id": 1, "plan_id": 6_000, "created_at": "2024-01-01"}
        ],
    }
    values_df = COMMANDS["plan_lifetime_value"](
        spark, write_snapshot(tmp_path, records)
    )
    assert_rows_equal(
        values_df.groupBy("expected_value").count(), [(10.0, 5_999), (1_000.0, 1)]
    )
