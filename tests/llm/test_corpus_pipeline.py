"""Tests that each pipeline stage removes exactly the records it targets. All text is synthetic."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from staywise.llm.byte_bpe import ByteBpe, encode_texts
from staywise.llm.corpus import TABLE_SCHEMAS
from staywise.operators.rows import literal_table
from staywise.sources.scratch import materialize
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    documents,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal


def with_metadata(df):
    return df.withColumns(
        {
            "lang": F.lit(None).cast("string"),
            "source": F.lit("web"),
            "n_chars": F.length("text").cast("bigint"),
        }
    )


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = {doc_id: random_text(rng, 150) for doc_id in range(120)} | {
        120: random_text(rng, 20_000),
        None: random_text(rng, 80),
    }
    toxic = {doc_id: random_text(rng, 150, insults=6) for doc_id in range(200, 240)}
    low_quality = {
        doc_id: random_text(rng, 150).replace(" ", "### ") for doc_id in range(300, 330)
    } | {330: "", 331: None}
    duplicates = {
        400: clean[1],
        401: clean[2].upper().replace("É", "é").replace("SS", "ß") + " more",
    }
    unique_text = random_text(rng, 200)
    overlapping = {
        500: f"{unique_text} {' '.join(clean[3].split()[:60])}",
        501: " ".join(clean[4].split()[:60]),
    }
    texts = clean | toxic | low_quality | duplicates | overlapping
    labels = [
        (doc_id, int(doc_id not in low_quality), int(doc_id in toxic))
        for doc_id in texts
        if doc_id and doc_id % 4
    ]
    literal_table(spark, labels, TABLE_SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    rows = [*texts.items(), (5, clean[5])]
    docs = input_docs = with_colliding_columns(
        with_metadata(documents(spark, rows)), "score", "kept"
    )
    remaining_ids = set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic, low_quality, duplicates, [501]], strict=False
    ):
        docs, remaining_ids = materialize(
            stage(spark, docs, str(tmp_path))
        ), remaining_ids - set(removed_ids)
        assert (
            docs.dtypes == input_docs.dtypes
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )

    expected_texts = clean | {500: unique_text}
    extra_values = (*COLLIDING_COLUMN_NAMES, "score", "kept")
    assert_rows_equal(
        docs,
        [
            (doc_id, text, None, "web", len(text), *extra_values)
            for doc_id, text in expected_texts.items()
        ],
    )
    packed = corpus_pipeline.pack_into_batches(spark, docs, str(tmp_path))
    unpacked_tokens = {doc_id: [] for doc_id in expected_texts}
    for row in packed.orderBy("token_start").collect():
        unpacked_tokens[row.doc_id] += np.frombuffer(row.token_bytes, "<u4").tolist()
    assert unpacked_tokens == dict(
        encode_texts(docs, ByteBpe.from_file()).select("doc_id", "token_ids").collect()
    )


def test_deduplication_and_packing_preserve_null_and_empty_texts(spark):
    docs = with_metadata(documents(spark, [(1, None), (2, ""), (None, None)]))
    for stage in (
        corpus_pipeline.drop_near_duplicates,
        corpus_pipeline.cut_repeated_passages,
    ):
        assert_rows_equal(stage(spark, docs, "unused"), docs)
    assert_rows_equal(
        corpus_pipeline.pack_into_batches(spark, docs, "unused").select("n_tokens"),
        [(0,)] * 3,
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels"):
        literal_table(spark, [], TABLE_SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
