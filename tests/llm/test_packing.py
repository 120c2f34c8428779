"""Tests for optimal bucket boundaries and length-bucketed batch packing."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from staywise.llm.packing import (
    optimal_boundaries,
    pack_batches,
    build_padded_batches,
    run_length_bucket_batches,
)
from staywise.operators.rows import literal_table
from tests.llm.support import with_colliding_columns
from tests.support import assert_rows_equal


def count_padded_tokens(histogram: dict, boundaries: list[int]) -> int:
    return sum(
        count * min(end for end in boundaries if end >= length)
        for length, count in histogram.items()
    )


def test_optimal_boundaries_minimize_padding():
    rng = random.Random(1)
    for _ in range(300):
        histogram = {
            rng.randrange(40): rng.choice([1, 1, 2, 500])
            for _ in range(rng.randint(1, 10))
        }
        num_buckets, (*shorter_lengths, max_length) = rng.randint(1, 5), sorted(
            histogram
        )
        candidates = combinations(
            shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
        )
        boundaries = optimal_boundaries(histogram, num_buckets)
        assert len(boundaries) <= num_buckets
        assert count_padded_tokens(histogram, boundaries) == min(
            count_padded_tokens(histogram, [*ends, max_length]) for ends in candidates
        )


def test_packs_each_token_once_within_token_budget(strained):
    rng = random.Random(1)
    rows = [
        (doc_id, list(range(rng.choice([7, rng.randrange(40)]))))
        for doc_id in range(300)
    ]
    rows += [(300, list(range(5_000))), (301, None), (None, [1, 2]), rows[0]]
    encoded_rows = [
        (doc_id, None if ids is None else np.array(ids, "<u4").tobytes())
        for doc_id, ids in rows
    ]
    input_df = with_colliding_columns(
        literal_table(strained, encoded_rows, "doc_id bigint, token_bytes binary"),
        "position",
    )
    packed_df = pack_batches(input_df, max_length=32, buckets=4, token_budget=100)

    expected_chunks = Counter(
        (doc_id, tuple((ids or [])[start : start + 32]))
        for doc_id, ids in rows
        for start in range(0, len(ids or [0]), 32)
    )
    actual_chunks = Counter()
    partial_batch_counts = Counter()
    for index, (batch_id, doc_ids, lengths, encoded_sequences) in enumerate(
        sorted(build_padded_batches(packed_df, 70_000).collect())
    ):
        tokens = [
            np.frombuffer(sequence, "<u4").tolist() for sequence in encoded_sequences
        ]
        (padded_length,) = set(map(len, tokens))
        assert batch_id == index and padded_length * len(tokens) <= 100
        partial_batch_counts[padded_length] += padded_length * (len(tokens) + 1) <= 100
        for doc_id, length, ids in zip(doc_ids, lengths, tokens, strict=True):
            assert ids[length:] == [70_000] * (padded_length - length)
            actual_chunks[doc_id, tuple(ids[:length])] += 1
    assert (
        actual_chunks == expected_chunks
        and len(partial_batch_counts) == 4
        and max(partial_batch_counts.values()) <= 1
    )


def test_plans_batches_from_token_counts_only(spark):
    schema = "doc_id bigint, n_tokens int"
    plan_df = pack_batches(
        literal_table(spark, [(1, 5), (2, None)], schema),
        max_length=3,
        buckets=3,
        token_budget=3,
    )
    assert_rows_equal(
        plan_df, [(2, 0, 0, 0, 0, 0, 0), (1, 3, 2, 1, 2, 1, 0), (1, 0, 3, 2, 3, 2, 0)]
    )
    assert_rows_equal(pack_batches(literal_table(spark, [], schema)), [])


def test_padding_overhead_is_low_on_sample_data(spark, data_root):
    plan_pdf = run_length_bucket_batches(spark, f"{data_root}/sf0.01").toPandas()
    assert (
        plan_pdf["doc_id"].nunique() == 1_000
        and plan_pdf["padded_length"].sum() < 1.2 * plan_pdf["n_tokens"].sum()
    )
