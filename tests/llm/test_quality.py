"""Tests for quality statistics against reference SQL, and decision lists on synthetic rules and held-out labels."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from staywise.llm.corpus import read_corpus
from staywise.llm.decision_list import DecisionList, learn_decision_list
from staywise.llm.quality import (
    BASE_COUNTS,
    fit_quality_rules,
    evaluate_quality,
    run_quality_verdicts,
)
from staywise.operators.rows import literal_table
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    documents,
    expected,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, assert_tables_equal


def test_learns_rules_from_noisy_labels_and_renders_equivalent_sql(spark):
    rng = np.random.default_rng(1)
    a, b, c, noise = rng.random((4, 6_000))
    true_labels = ~((a > 0.6) & (b <= 0.4) | (c > 0.9))
    features = {"a": a, "b": b, "c": c, "noise": noise}
    noisy_labels = true_labels ^ (rng.random(6_000) < 0.03)
    model = learn_decision_list(
        {name: values[:4_000] for name, values in features.items()},
        noisy_labels[:4_000],
    )
    assert model.default and len(model.rules) <= 3

    held_out_df = spark.createDataFrame(
        pd.DataFrame({**features, "good": true_labels})[4_000:]
    )
    predictions = held_out_df.select(
        "good", model.verdict(F.struct(*features)), F.expr(str(model))
    ).collect()
    assert all(
        column_result == sql_result for _, column_result, sql_result in predictions
    )
    assert np.mean([label == prediction for label, prediction, _ in predictions]) > 0.99


def test_constant_features_produce_no_rules():
    assert learn_decision_list({"a": np.ones(20)}, np.arange(20) < 10) == DecisionList(
        (), True
    )


def test_predicts_held_out_labels_on_sample_data(spark, data_root):
    documents_df, labels_df = (
        read_corpus(spark, f"{data_root}/sf0.01", table_name)
        for table_name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        documents_df, fit_quality_rules(documents_df, labels_df.where("doc_id % 2 = 0"))
    )
    held_out_pdf = (
        evaluated_df.where("NOT base_failed")
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    pass_rates = held_out_pdf.groupby("quality")["kept"].mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1
    assert (held_out_pdf["rule"].isna() == held_out_pdf["kept"]).all()


def test_base_counts_match_reference_sql_on_sample_data(spark, data_root):
    sample_dir = f"{data_root}/sf0.01"
    assert_tables_equal(
        run_quality_verdicts(spark, sample_dir).drop("kept", "rule"),
        expected(sample_dir, "base_quality_counts"),
    )


def test_handles_edge_cases_long_documents_and_column_collisions(spark):
    unique_words = [f"w{index:06}" for index in range(200_000)]
    cases = [
        (None, (0, 0, 0, 0, 0, False)),
        ("", (0, 0, 0, 0, 0, False)),
        (
            "é\u00a0😀 <#>\n \n \né\u00a0😀 <#>\né\u00a0😀 <#>\r",
            (6, 18, 9, 1, 6, False),
        ),
        (" ".join(unique_words[:49]), (49, 343, 0, 0, 0, False)),
        (" ".join(unique_words[:25] + ["a"] * 25), (50, 200, 0, 0, 25, True)),
        (" ".join(unique_words[:25] + ["a"] * 26), (51, 201, 0, 0, 26, False)),
        (
            " ".join(unique_words + unique_words[:3]),
            (200_003, 1_400_021, 0, 0, 6, True),
        ),
    ] * 2
    documents_df = with_colliding_columns(
        documents(spark, [(None, text) for text, _ in cases]), "kept", "n_words"
    )
    evaluated_df = evaluate_quality(documents_df, DecisionList((), True)).select(
        *BASE_COUNTS, "kept", *COLLIDING_COLUMN_NAMES
    )
    assert_rows_equal(
        evaluated_df, [(*counts, *COLLIDING_COLUMN_NAMES) for _, counts in cases]
    )


def test_applies_only_base_rules_without_labels(spark):
    documents_df = documents(spark, [(1, random_text(random.Random(1), 60))])
    rules = fit_quality_rules(
        documents_df,
        literal_table(spark, [(1, None), (None, 0)], "doc_id bigint, quality int"),
    )
    assert_rows_equal(evaluate_quality(documents_df, rules).select("kept"), [(True,)])
    assert_rows_equal(evaluate_quality(documents(spark, []), rules), [])
