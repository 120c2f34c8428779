"""Hot key detection and data skew handling.

A key is hot if its workload exceeds both a configured minimum and the average workload of a shuffle
task. There are therefore fewer hot keys than shuffle partitions at any data size, and no other key can
cause a significant straggler. Detection runs eagerly and takes one pass over the key columns.
Hot keys affect only the execution strategy, never the results.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from staywise.operators.rows import join_null_safe, literal_table, union_tables
from staywise.session import get_shuffle_partitions
from staywise.sources.scratch import materialize

# Session config for the minimum hot key threshold, in input or output rows per key.
HOT_KEY_MIN_ROWS_CONF = "spark.staywise.hotKeyFloor"
_DEFAULT_HOT_KEY_MIN_ROWS = 50_000

# Split hot keys more finely than the threshold requires, because several splits may hash to one task.
_SPLITS_PER_TASK = 8

# Up to this many matches per row, a join's input size is still a good estimate of its output size.
_MAX_SAFE_FANOUT = 16


def _find_heaviest_keys(workloads: DataFrame) -> tuple[list[Row], float]:
    """Return the top keys by ``work`` above the minimum (at most one per partition) and the hot key threshold."""
    spark = workloads.sparkSession
    min_rows = int(
        spark.conf.get(HOT_KEY_MIN_ROWS_CONF, str(_DEFAULT_HOT_KEY_MIN_ROWS))
    )
    num_partitions = get_shuffle_partitions(spark)
    observation = Observation()
    observed = workloads.observe(observation, F.sum("work").alias("work"))
    heaviest_keys = (
        observed.filter(F.col("work") > min_rows)
        .orderBy(F.desc("work"))
        .take(num_partitions)
    )
    return heaviest_keys, (
        max(min_rows, observation.get["work"] / num_partitions)
        if heaviest_keys
        else min_rows
    )


def run_with_skew_handling(
    transform: Callable[..., DataFrame],
    key: str,
    *tables: DataFrame,
    counted_on: Sequence[DataFrame] = (),
) -> DataFrame:
    """Apply a per-key transform to regular and hot keys separately and union the results.

    ``transform(*tables, spread=...)`` receives all rows for its keys, with ``spread=True`` for hot keys,
    and should forward ``spread`` to the ordered operators. Rows with a null key are dropped.

    If ``tables`` are expensive to compute, pass cheaper tables with a similar key distribution as
    ``counted_on``. The inputs are then computed only once: if there are hot keys, they are materialized
    and partitioned by ``is_hot``.
    """
    grouped_keys = union_tables(
        table.select(key).dropna() for table in counted_on or tables
    ).groupBy(key)
    heaviest_keys, threshold = _find_heaviest_keys(
        grouped_keys.agg(F.count("*").alias("work"))
    )
    hot_keys = [row[key] for row in heaviest_keys if row.work > threshold]
    keyed_tables = [table.filter(F.col(key).isNotNull()) for table in tables]
    if not hot_keys:
        return transform(*keyed_tables, spread=False)
    flagged_tables = [
        table.withColumn("is_hot", F.col(key).isin(hot_keys)) for table in keyed_tables
    ]
    if counted_on:
        flagged_tables = [
            materialize(table, partition_by="is_hot") for table in flagged_tables
        ]
    return union_tables(
        transform(
            *(
                table.filter(F.col("is_hot") == spread).drop("is_hot")
                for table in flagged_tables
            ),
            spread=spread,
        )
        for spread in (False, True)
    )


def repartition_by_key(df: DataFrame, key: str, spread: bool) -> DataFrame:
    """Repartition by ``key`` so later aggregations and windows need no shuffle. No-op if ``spread`` is set."""
    return df if spread else df.repartition(key)


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_keys: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner equi-join, salting the keys with the most input or output rows.

    AQE splits large input partitions but cannot predict join fan-out. For each hot key, the larger side
    is salted by row hash, which is deterministic across task retries, and the smaller side is replicated
    for every salt. Both inputs are read twice. If ``right`` is expensive to compute, pass a cheaper
    table with a similar key distribution as ``right_keys`` to count instead.
    """
    keys = list(keys)
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(f"the keys {keys} must have the same types on both sides")
    key_hash = F.xxhash64(*keys)
    heaviest_keys, threshold = _find_heaviest_keys(
        _estimate_join_workloads(
            left, right if right_keys is None else right_keys, key_hash
        )
    )

    hot_keys = [row for row in heaviest_keys if row.work > threshold]
    if hot_keys:
        salt_lookup = literal_table(
            left.sparkSession,
            [
                (
                    row.key,
                    math.ceil(_SPLITS_PER_TASK * row.work / threshold),
                    row.left_rows >= row.right_rows,
                )
                for row in hot_keys
            ],
            "_key bigint, _pieces int, _deal_left boolean",
        )
        left = _salt(left, key_hash, salt_lookup, is_dealt=F.col("_deal_left"))
        right = _salt(right, key_hash, salt_lookup, is_dealt=~F.col("_deal_left"))
        keys.append("_salt")
    if any(
        min(row.left_rows, row.right_rows) > _MAX_SAFE_FANOUT for row in heaviest_keys
    ):
        # An explicit partition count stops AQE from coalescing small partitions that grow after the join.
        left, right = (
            df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
            for df in (left, right)
        )
    return left.join(right, keys).drop("_salt")


def _estimate_join_workloads(
    left: DataFrame, right: DataFrame, key_hash: Column
) -> DataFrame:
    tagged_keys = union_tables(
        df.select(key_hash.alias("key"), F.lit(is_left).alias("is_left"))
        for df, is_left in ((left, True), (right, False))
    )
    key_counts = tagged_keys.groupBy("key").agg(
        F.count_if("is_left").alias("left_rows"),
        F.count_if(~F.col("is_left")).alias("right_rows"),
    )
    output_rows = F.col("left_rows").cast("double") * F.col("right_rows")
    return key_counts.withColumn(
        "work", F.greatest(output_rows, "left_rows", "right_rows")
    )


def _salt(
    df: DataFrame, key_hash: Column, salt_lookup: DataFrame, is_dealt: Column
) -> DataFrame:
    salts = (
        F.when(F.col("_pieces").isNull(), F.array(F.lit(0)))
        .when(is_dealt, F.array(F.pmod(F.xxhash64(*df.columns), "_pieces").cast("int")))
        .otherwise(F.sequence(F.lit(0), F.col("_pieces") - 1))
    )
    joined = df.join(F.broadcast(salt_lookup), key_hash == F.col("_key"), "left")
    return joined.select(*df.columns, F.explode(salts).alias("_salt"))


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to their rows using null-safe key equality.

    AQE splits a skewed join only if both sides come directly from a shuffle, which an aggregate on the
    join keys does not. Rebalancing the aggregate re-enables that optimization.
    """
    return join_null_safe(df, aggregates.hint("rebalance"), keys, how)


def filter_rows_with_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` occur more than once, without using a window function."""
    return join_group_aggregates(
        df, df.groupBy(*keys).count().filter("count > 1"), keys, "left_semi"
    )
