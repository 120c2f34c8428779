"""Tests for the compression-based toxicity classifier on held-out labels and synthetic documents."""

import random

import pytest

from staywise.llm.corpus import read_corpus
from staywise.llm.toxicity import fit_toxicity, run_toxicity_scores, score_toxicity
from staywise.operators.rows import literal_table
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    documents,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        random_text(rng, rng.randint(10, 300), insults=4 * (doc_id % 4 == 0))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(402)] + [
        (None, 1),
        (1, None),
        (2, 0),
    ]
    return fit_toxicity(
        documents(spark, enumerate([*texts, None, ""])),
        literal_table(spark, labels, LABELS_SCHEMA),
    )


def test_predicts_held_out_labels_on_sample_data(spark, data_root):
    scores_df = run_toxicity_scores(spark, f"{data_root}/sf0.1")
    held_out_pdf = (
        scores_df.where("held_out")
        .join(read_corpus(spark, f"{data_root}/sf0.1", "labels"), "doc_id")
        .toPandas()
    )
    positive_rates = held_out_pdf.groupby("toxic")["predicted"].mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
    assert (
        held_out_pdf["score"].between(0, 1).all()
        and (held_out_pdf["predicted"] == (held_out_pdf["score"] >= 0.5)).all()
    )


def test_detects_toxic_passage_at_end_of_long_document(spark, model):
    rng = random.Random(2)
    clean_text = random_text(rng, 200_000)
    texts = [
        clean_text,
        f"{clean_text} {random_text(rng, 40, insults=8).upper().replace(' ', '! ')}",
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    assert_rows_equal(scored_df.select("doc_id", "predicted"), [(0, 0), (1, 1)])


def test_handles_edge_cases_and_column_collisions(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "oaf dolt clod"),
        (3, "oaf dolt clod"),
        (None, "Oaf, dolt; CLOD!"),
    ]
    scored_df = score_toxicity(
        with_colliding_columns(documents(spark, rows), "score"), model
    )
    assert_rows_equal(
        scored_df.drop("score"),
        [(*row, *COLLIDING_COLUMN_NAMES, int(bool(row[1]))) for row in rows],
    )
    assert scored_df.select("score").distinct().count() == 2


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, labels):
    documents_df = documents(spark, [(1, "some words"), (2, None)])
    untrained_model = fit_toxicity(
        documents_df, literal_table(spark, labels, LABELS_SCHEMA)
    )
    assert_rows_equal(
        score_toxicity(documents_df, untrained_model).select("predicted"), [(0,), (0,)]
    )
    assert_rows_equal(score_toxicity(documents(spark, []), untrained_model), [])
