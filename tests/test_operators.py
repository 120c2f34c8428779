"""Test generic operators against brute-force results on small random inputs with one hot key."""

import itertools
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from staywise.operators import windows
from staywise.operators.components import (
    REMAINDER_EDGES_CONF,
    connected_components,
    link_by_keys,
)
from staywise.operators.edit_distance import find_nearest_texts
from staywise.operators.increments import build_date_range_filter
from staywise.operators.pairs import self_join_pairs
from staywise.operators.quantiles import exact_quantiles
from staywise.operators.rows import literal_table, repeat_rows
from staywise.operators.sets import set_overlaps
from staywise.operators.skew import (
    HOT_KEY_MIN_ROWS_CONF,
    balanced_join,
    run_with_skew_handling,
    filter_rows_with_duplicate_keys,
)
from staywise.operators.temporal import asof_join, fill_periods, with_trailing_count
from tests.support import assert_rows_equal, at, collect_rows, settings

parametrize_skew_modes = pytest.mark.parametrize("spread", [False, True])


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


def random_key(rng):
    return rng.choice([7, 7, 7, 7, 1, 2, 3, None])


def random_timestamp(rng):
    return rng.choice(
        [None, *(at("2025-01-01") + timedelta(days=day) for day in range(12))]
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(df.select(F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@parametrize_skew_modes
def test_window_calculations(strained, dice, spread):
    rows = [
        (random_key(dice), position, dice.choice([None, None, None, 1, 5]))
        for position in range(150)
    ]
    calculations = (
        windows.running_sum,
        windows.group_sum,
        windows.latest,
        windows.previous,
        windows.following,
    )
    columns = {
        calculation.__name__: calculation("amount") for calculation in calculations
    }
    df = literal_table(strained, rows, "key bigint, place bigint, amount bigint")

    expected = []
    for key, position, amount in rows:
        before = [row[2] for row in rows if row[0] == key and row[1] < position]
        after = [row[2] for row in rows if row[0] == key and row[1] > position]
        non_null = [value for value in [*before, amount] if value is not None]
        total = sum(filter(None, non_null + after)) or None
        neighbours = ([None, *non_null][-1], [None, *before][-1], [*after, None][0])
        expected.append((key, position, amount, sum(non_null), total, *neighbours))
    assert_rows_equal(
        windows.with_window_columns(df, ["key"], ["place"], columns, spread=spread),
        expected,
    )


def test_skewed_window_group_is_evenly_partitioned(strained):
    summed = windows.with_window_columns(
        strained.range(5_000), [], ["id"], {"n": windows.running_sum("id")}, spread=True
    )
    row_counts = [strained.read.parquet(file).count() for file in summed.inputFiles()]
    assert len(row_counts) == 5 and max(row_counts) < 1_400


def test_rank_handles_ties_across_partitions(strained, dice):
    rows = [
        (row_id, random_key(dice), dice.choice([5, 5, 5, 5, 5, 1, 9]))
        for row_id in range(200)
    ]
    df = literal_table(strained, rows, "id bigint, key bigint, score bigint")
    expected = [
        (*row, 1 + sum(other[1] == row[1] and other[2] > row[2] for other in rows))
        for row in rows
    ]
    assert_rows_equal(windows.with_rank(df, ["key"], [F.desc("score")]), expected)


def test_global_row_number_follows_sort_order(strained, dice):
    texts = [str(number) for number in dice.sample(range(1_000), 200)]
    numbered = windows.with_global_row_number(
        literal_table(strained, zip(texts), "text string"), ["text"]
    )
    assert_rows_equal(
        numbered,
        [(text, row_number, 200) for row_number, text in enumerate(sorted(texts), 1)],
    )


@parametrize_skew_modes
def test_exact_quantiles_match_numpy(strained, dice, spread):
    rows = [
        (random_key(dice), dice.choice([None, 0.0, 0.0, dice.uniform(-9, 9)]))
        for _ in range(300)
    ]
    rows += [(50, None), (51, 4.0)]
    probabilities = {"lowest": 0, "p10": 0.1, "median": 0.5, "p75": 0.75, "highest": 1}
    df = literal_table(strained, rows, "key bigint, value double")

    expected = []
    for key, count in Counter(key for key, _ in rows).items():
        values = [
            value for row_key, value in rows if row_key == key and value is not None
        ]
        statistics = (
            [np.mean(values), *np.quantile(values, list(probabilities.values()))]
            if values
            else [None] * 6
        )
        expected.append((key, count, *statistics))
    assert_rows_equal(
        exact_quantiles(df, ["key"], "value", probabilities, spread=spread), expected
    )


@parametrize_skew_modes
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join(strained, dice, spread, strict):
    rows = [(random_key(dice), random_timestamp(dice)) for _ in range(120)]
    versions = [
        (random_key(dice), random_timestamp(dice), row_id) for row_id in range(30)
    ]

    expected = []
    for key, timestamp in filter(all, rows):
        cutoff = timestamp - timedelta(microseconds=strict)
        matches = [
            (since, row_id)
            for row_key, since, row_id in versions
            if row_key == key and since and since <= cutoff
        ]
        expected.append((key, timestamp, *max(matches, default=(None, None))))
    left_df = literal_table(strained, rows, "key bigint, at timestamp")
    right_df = literal_table(
        strained, versions, "key bigint, since timestamp, id bigint"
    )
    assert_rows_equal(
        asof_join(
            left_df,
            right_df,
            "key",
            "at",
            "since",
            ties=["id"],
            strict=strict,
            spread=spread,
        ),
        expected,
    )


@parametrize_skew_modes
def test_trailing_count_includes_both_bounds(strained, dice, spread):
    rows, events = (
        [(random_key(dice), random_timestamp(dice)) for _ in range(count)]
        for count in (60, 200)
    )
    expected = [
        (
            key,
            timestamp,
            sum(
                events.count((key, timestamp - timedelta(days=offset)))
                for offset in range(4)
            ),
        )
        for key, timestamp in filter(all, rows)
    ]
    df, events_df = (
        literal_table(strained, side, "key bigint, at timestamp")
        for side in (rows, events)
    )
    assert_rows_equal(
        with_trailing_count(
            df, events_df, "key", "at", "at", days=3, name="n", spread=spread
        ),
        expected,
    )


def test_fill_periods(spark):
    series = literal_table(
        spark,
        [("a", 1, 5), ("a", 3, 6), ("a", 9, 7), ("b", 4, 8)],
        "key string, period int, n int",
    )
    filled = fill_periods(series, ["key"], "period", through=F.lit(4))
    assert_rows_equal(
        filled, [("a", 1, 5), ("a", 2, 0), ("a", 3, 6), ("a", 4, 0), ("b", 4, 8)]
    )


def test_skew_handling_applies_only_to_hot_keys(strained):
    df = literal_table(
        strained,
        zip([7] * 100 + [None] * 100 + list(range(100, 200)) * 2),
        "key bigint",
    )
    result = run_with_skew_handling(
        lambda rows, spread: rows.distinct().withColumn("spread", F.lit(spread)),
        "key",
        df,
    )
    assert_rows_equal(result, [(7, True), *((key, False) for key in range(100, 200))])


def test_balanced_join_keeps_all_matches_with_skew_on_either_side(strained, dice):
    left = [
        (key, dice.randrange(20))
        for key in [1] * 80 + [2] * 3 + [3] * 30 + [4, 5] + [None] * 40
    ]
    right = [
        (key, dice.randrange(20))
        for key in [1] * 3 + [2] * 80 + [3] * 30 + [4, 6] + [None] * 4
    ]
    joined = balanced_join(
        literal_table(strained, left, "key bigint, a int"),
        literal_table(strained, right, "key bigint, b int"),
        ["key"],
    )
    assert_rows_equal(
        joined,
        [
            (key, a, b)
            for key, a in left
            for right_key, b in right
            if key and key == right_key
        ],
    )


def test_self_join_pairs_distributes_single_hot_key_across_partitions(strained):
    pairs = self_join_pairs(
        strained.range(120).withColumn("key", F.col("id") % 1), ["key"], "id"
    )
    assert_rows_equal(
        pairs, [(0, *pair) for pair in itertools.combinations(range(120), 2)]
    )
    assert largest_task_share(pairs) < 0.4


def test_self_join_pairs_distributes_many_large_groups_across_partitions(spark):
    members = spark.range(4_000, numPartitions=1).withColumn("key", F.col("id") % 100)
    with settings(spark, {HOT_KEY_MIN_ROWS_CONF: 1_000}):
        assert largest_task_share(self_join_pairs(members, ["key"], "id")) < 0.25


def test_duplicate_key_filter_treats_nulls_as_equal(spark):
    df = literal_table(spark, zip([1, 1, 2, None, None]), "key bigint")
    assert_rows_equal(
        filter_rows_with_duplicate_keys(df, ["key"]), zip([1, 1, None, None])
    )


def test_repeat_rows_handles_counts_above_chunk_size(spark):
    counts = [1, 3, 10_000, 10_001, 25_000]
    repeated = repeat_rows(literal_table(spark, zip(counts), "n bigint"), F.col("n"))
    assert_rows_equal(repeated.groupBy("n").count(), zip(counts, counts, strict=True))


@pytest.mark.parametrize("remainder", [0, 50, 10_000])
def test_connected_components_of_long_chain_star_and_pairs(spark, dice, remainder):
    chain = dice.sample(range(-150, 150), 300)
    star = list(range(1_000, 1_200))
    pairs = [[2**62 + i, 2_000 + i] for i in range(20)]
    edges = [
        *itertools.pairwise(chain),
        *((star[-1], leaf) for leaf in star),
        *pairs,
        *pairs,
        (5_000, 5_000),
    ]
    with settings(spark, {REMAINDER_EDGES_CONF: remainder}):
        labels = collect_rows(
            connected_components(literal_table(spark, edges, "a bigint, b bigint"))
        )
    actual = [
        sorted(node for node, label in labels if label == component)
        for component in {label for _, label in labels}
    ]
    assert sorted(actual) == sorted(map(sorted, [chain, star, *pairs]))


def test_link_by_keys_avoids_pairwise_edges(spark):
    members = literal_table(
        spark,
        [*(("all", node) for node in range(50)), ("alone", 99)],
        "key string, node bigint",
    )
    assert_rows_equal(
        link_by_keys(members, ["key"], "node"), [(0, node) for node in range(50)]
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_char != target_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_comparisons", [1, 1_000])
def test_find_nearest_texts_keeps_all_matches_when_blocks_are_refined(
    spark, dice, max_comparisons
):
    words = {"".join(dice.choices("abcd𝔸", k=dice.randint(1, 9))) for _ in range(160)}
    texts = [
        (dice.choice("xy"), word + dice.choice(["", " holdings ltd"]))
        for word in sorted(words)
    ]
    rows = [(row_id, scope, text) for row_id, (scope, text) in enumerate(texts)]

    expected = []
    for row_id, scope, text in rows:
        candidates = [
            (edit_distance(text, other[2]), other[0])
            for other in rows
            if other[1] == scope and other[2] != text
        ]
        distance, match_id = min(candidates)
        if distance <= 2:
            expected.append((row_id, match_id, distance))
    df = literal_table(spark, rows, "id bigint, scope string, text string")
    assert_rows_equal(find_nearest_texts(df, 2, max_comparisons), expected)


def test_set_overlaps_uses_salting_for_many_disjoint_sets(strained):
    overlaps = set_overlaps(
        strained.range(60).selectExpr("id AS s", "id * 64 AS m"), "s", "m"
    )
    assert "_salt" in overlaps._jdf.queryExecution().optimizedPlan().toString()
    pairs = itertools.combinations_with_replacement(range(60), 2)
    assert_rows_equal(overlaps, [(a, b, 1, 1, int(a == b)) for a, b in pairs])


def test_set_overlaps(spark, dice):
    universe = [*range(-70, 200), 2**63 - 1, -(2**63)]
    sets = {label: set(dice.sample(universe, 150)) for label in "abc"} | {
        "apart": {10**12}
    }
    df = literal_table(
        spark,
        [(label, member) for label in sets for member in sets[label]] * 2,
        "s string, m bigint",
    )
    pairs = itertools.combinations_with_replacement(sorted(sets), 2)
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b])) for a, b in pairs
    ]
    assert_rows_equal(set_overlaps(df, "s", "m"), expected)


def test_date_range_filter_keeps_batch_dates_and_skips_large_gaps(spark):
    recent_dates = [date(2025, 1, 1) + timedelta(days=2 * step) for step in range(20)]
    batch = literal_table(
        spark, zip([None, date(1970, 1, 1), *recent_dates]), "day date"
    )
    history = batch.union(
        literal_table(spark, zip([date(2000, 1, 1), date(2026, 1, 1)]), "day date")
    )
    assert_rows_equal(history.filter(build_date_range_filter(batch, "day")), batch)
    assert history.filter(build_date_range_filter(batch.limit(0), "day")).isEmpty()


def test_repeat_rows_distributes_copies_across_partitions(spark):
    copies = repeat_rows(literal_table(spark, [(4_000_000,)], "n bigint"), F.col("n"))
    partition_sizes = [
        row_count
        for _, row_count in copies.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 4_000_000 and max(partition_sizes) < 2 * 4_000_000 / 8
    )
