"""Tests that k-d tree shards are balanced by byte size and clustered by metadata."""

import zlib
from itertools import product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from staywise.llm.corpus import read_corpus
from staywise.llm.sharding import (
    assign_shards,
    run_document_shards,
    with_slots,
    write_shards,
)
from staywise.operators.rows import literal_table
from tests.llm.support import COLLIDING_COLUMN_NAMES, with_colliding_columns
from tests.support import assert_rows_equal


def test_partitions_grid_into_quadrants(spark, tmp_path):
    grid_df = literal_table(
        spark, product(range(10), range(0, 1_000, 100)), "x int, y int"
    )
    written_df = write_shards(
        assign_shards(grid_df, ["x", "y"], F.lit(4), target_bytes=110),
        str(tmp_path / "shards"),
    )
    bounds_df = written_df.groupBy("shard").agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    )
    assert_rows_equal(
        bounds_df,
        [
            (0, 0, 4, 0, 400),
            (1, 0, 4, 500, 900),
            (2, 5, 9, 0, 400),
            (3, 5, 9, 500, 900),
        ],
    )
    assert (tmp_path / "shards" / "shard=3").is_dir()


def test_write_shards_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(spark.range(3).withColumn("shard", F.lit(0)), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_split_points_are_weighted_by_size(spark):
    input_df = literal_table(
        spark, [(0, 4), (1, 1), (2, 1), (3, 2), (4, 3), (5, 1)], "x int, bytes int"
    )
    sharded_df = assign_shards(input_df, ["x"], F.col("bytes"), shards=3)
    assert_rows_equal(sharded_df.select("x", "shard"), enumerate([0, 1, 1, 1, 2, 2]))


def test_splits_skewed_source_and_oversized_duplicate_group(strained):
    input_df = strained.range(3_000).selectExpr(
        "id", "'one' AS source", "if(id < 1500, -1, id div 3) AS copy_of"
    )
    sharded_pdf = assign_shards(
        input_df, ["source"], F.lit(10), shards=4, group=F.col("copy_of")
    ).toPandas()
    assert sharded_pdf["shard"].value_counts().between(747, 753).sum() == 4
    assert (
        sharded_pdf[sharded_pdf["copy_of"] > 0]
        .groupby("copy_of")["shard"]
        .nunique()
        .max()
        == 1
    )


def test_handles_edge_cases_and_column_collisions(spark):
    rows = [
        (None, None),
        (float("nan"), 1),
        (float("-inf"), 1),
        (1.0, 1),
        (1.0, 1),
        (2.0, 10**12),
    ]
    input_df = with_colliding_columns(
        literal_table(spark, rows, "x double, bytes bigint"), "shard", "slot"
    )
    sharded_df = with_slots(
        assign_shards(input_df, ["x"], F.col("bytes"), shards=2), ["x"]
    )
    expected_assignments = [(0, 0), (0, 4), (0, 1), (0, 2), (0, 3), (1, 0)]
    assert_rows_equal(
        sharded_df,
        [
            (*row, *COLLIDING_COLUMN_NAMES, *assignment)
            for row, assignment in zip(rows, expected_assignments, strict=True)
        ],
    )
    assert_rows_equal(
        with_slots(
            assign_shards(input_df.limit(0), ["x"], F.col("bytes"), shards=4), ["x"]
        ),
        [],
    )
    with pytest.raises(ValueError, match="not both"):
        assign_shards(input_df, ["x"], F.col("bytes"))


def test_splits_sample_data_into_sixteen_balanced_shards(spark, data_root):
    documents_pdf = read_corpus(spark, f"{data_root}/sf0.01", "documents").toPandas()
    sharded_pdf = (
        run_document_shards(spark, f"{data_root}/sf0.01")
        .toPandas()
        .merge(documents_pdf, on="doc_id", validate="1:1")
    )
    encoded = sharded_pdf["text"].str.encode("utf-8")
    assert (
        len(sharded_pdf) == len(documents_pdf)
        and (sharded_pdf["size"] == encoded.map(len) + 1).all()
    )
    assert (sharded_pdf["text_crc32"] == encoded.map(zlib.crc32)).all()
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(16))
        and (sizes / sizes.mean()).between(0.9, 1.1).all()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard")["slot"]
    )
