"""Partition rows into equal-sized shards with similar metadata, using the leaves of a k-d tree.

Each node is split at the weighted median of its widest dimension until the leaves reach the target
size. Exact medians for all nodes in a level are computed together by iterative histogram refinement.
These passes do not sort or shuffle the input rows, and only the tree is collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.llm.corpus import materialize_rows, read_corpus
from staywise.operators.rows import literal_table
from staywise.operators.windows import with_window_columns, running_sum
from staywise.sources.files import partitioned_writer
from staywise.sources.scratch import materialize

MAX_SHARDS = 1 << 20

# A row's key in each dimension is its coordinate followed by hash bits that break ties at the median.
_COORDINATE_BITS = 20
_TIEBREAK_BITS = 42
_ROW_BITS = 20
_BINS = 4096

# Groups larger than this fraction of a shard may be split across shards.
_MAX_UNSPLIT_GROUP_FRACTION = 0.05


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[Column | str],
    size: Column,
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` so each shard's ``size`` sums to about ``target_bytes`` or 1/``shards`` of the total.

    ``dimensions`` may be numeric, timestamp or string columns, and are normalized to the same range. Strings
    are ordered by hash; null, NaN and infinity sort first. Nodes with an odd shard count split proportionally.

    Rows with the same ``group`` are co-located, unless a median falls inside a group larger than 5% of a
    shard. Within such a group, or when no group is given, only identical rows are guaranteed to be co-located,
    so metadata ties do not cause skew. A row larger than a shard is never split and may leave other shards
    empty. A null size is treated as 0. An existing ``shard`` column is overwritten and all others are passed
    through. Empty input produces empty output.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (target_bytes or shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give at least one dimension, and a positive target_bytes or shards but not both"
        )
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    rows = df.select(
        F.struct("*").alias("row"),
        F.array(*(_to_coordinate(df, dimension) for dimension in dimensions)).alias(
            "point"
        ),
        F.coalesce(size.cast("bigint"), F.lit(0)).alias("weight"),
        row_hash.alias("own"),
        (row_hash if group is None else F.xxhash64(group)).alias("group"),
    )
    axes = range(len(dimensions))
    min_point = F.array(*(F.min(F.col("point")[axis]) for axis in axes))
    row_count = df.count()
    group_totals = rows.groupBy("group").agg(
        min_point.alias("point"), F.sum("weight").alias("group_weight")
    )
    groups = materialize_rows(group_totals, row_count)
    total, lows, highs = groups.agg(
        F.coalesce(F.sum("group_weight"), F.lit(0)), *_axis_bounds("point", axes)
    ).first()
    shards = shards or max(-(-total // target_bytes), 1)
    if shards > MAX_SHARDS:
        raise ValueError(
            f"{shards} shards are more than the {MAX_SHARDS} that a tree may have"
        )

    is_large_group = (
        F.col("group_weight") > _MAX_UNSPLIT_GROUP_FRACTION * total / shards
    )
    salt = F.when(is_large_group, F.pmod("own", F.lit(1 << _ROW_BITS))).otherwise(0)
    tiebreaker = F.pmod("group", F.lit(1 << _TIEBREAK_BITS)).bitwiseXOR(salt)
    keys = (
        F.shiftleft(
            _scale_coordinate(F.col("point")[axis], lows[axis], highs[axis]),
            _TIEBREAK_BITS,
        )
        + tiebreaker
        for axis in axes
    )
    joined_df = rows.drop("point").join(groups, "group")
    assigned_df = joined_df.select(
        "row", "weight", F.array(*keys).alias("keys"), F.lit(0).alias("node")
    )
    for level in _build_kd_tree(
        materialize_rows(assigned_df.drop("row"), row_count), axes, shards
    ):
        assigned_df = _apply_splits(assigned_df, level)
    return assigned_df.select(
        F.col("row").withField("shard", F.col("node")).alias("row")
    ).select("row.*")


def with_slots(sharded_df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add or overwrite ``slot``, the zero-based row number per shard in ``order_by`` order; ties break arbitrarily."""
    rows = sharded_df.select(
        F.struct("*").alias("row"), "shard", F.struct(*order_by).alias("order")
    )
    numbered_df = with_window_columns(
        rows, ["shard"], ["order"], {"rows": running_sum(F.lit(1))}, spread=True
    )
    return numbered_df.select(
        F.col("row").withField("slot", F.col("rows") - 1).alias("row")
    ).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the rows as Parquet partitioned by ``shard`` and read them back. Fails if ``path`` already exists."""
    partitioned_writer(sharded_df, "shard").parquet(path, mode="errorifexists")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _to_coordinate(df: DataFrame, dimension: Column | str) -> Column:
    value = df[dimension] if isinstance(dimension, str) else dimension
    if df.select(value).dtypes[0][1] == "string":
        return F.when(value.isNotNull(), F.xxhash64(value).cast("double"))
    return F.when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))


def _axis_bounds(column: str, axes: range) -> list[Column]:
    return [
        F.array(*(agg_func(F.col(column)[axis]) for axis in axes))
        for agg_func in (F.min, F.max)
    ]


def _scale_coordinate(value: Column, low: float | None, high: float | None) -> Column:
    normalized = (
        F.lit(0)
        if low == high
        else F.coalesce((value / 2 - low / 2) / (high / 2 - low / 2), F.lit(0))
    )
    return F.floor(normalized * ((1 << _COORDINATE_BITS) - 1)).cast("bigint")


def _build_kd_tree(points: DataFrame, axes: range, shards: int) -> list[DataFrame]:
    """Return the splits for each level. A node's id is its first shard id, so a left child inherits its parent's."""
    levels = []
    leaves = {0: shards}
    while any(count > 1 for count in leaves.values()):
        searches, right_child, next_leaves = {}, {}, {}
        for node, weight, lows, highs in (
            points.groupBy("node")
            .agg(F.sum("weight"), *_axis_bounds("keys", axes))
            .collect()
        ):
            if (count := leaves.get(node, 1)) > 1:
                axis = max(
                    axes,
                    key=lambda axis: (highs[axis] >> _TIEBREAK_BITS)
                    - (lows[axis] >> _TIEBREAK_BITS),
                )
                searches[node] = (
                    axis,
                    lows[axis],
                    highs[axis],
                    weight * (count // 2) // count,
                )
                right_child[node] = node + count // 2
                next_leaves |= {node: count // 2, right_child[node]: count - count // 2}
        splits = [
            (node, searches[node][0], split_key, right_child[node])
            for node, split_key in _find_weighted_splits(points, searches).items()
        ]
        levels.append(
            literal_table(
                points.sparkSession,
                splits,
                "node int, axis int, cut bigint, right_child int",
            )
        )
        points, leaves = _apply_splits(points, levels[-1]), next_leaves
    return levels


def _apply_splits(points: DataFrame, splits: DataFrame) -> DataFrame:
    child = F.when(
        F.get("keys", "axis") >= F.col("cut"), F.col("right_child")
    ).otherwise(F.col("node"))
    return (
        points.join(F.broadcast(splits), "node", "left")
        .withColumn("node", child)
        .select(*points.columns)
    )


def _find_weighted_splits(
    points: DataFrame, searches: dict[int, tuple]
) -> dict[int, int]:
    """Find the split key for each node that brings the total weight below it closest to the target.

    ``searches`` maps each node to ``(axis, low, high, target weight)``.
    """
    split_keys = {}
    key = F.get("keys", "axis")
    cumulative_weight = F.sum("weight").over(Window.partitionBy("node").orderBy("low"))
    while searches:
        ranges = literal_table(
            points.sparkSession,
            [
                (node, *search, (search[2] - search[1]) // _BINS + 1)
                for node, search in searches.items()
            ],
            "node int, axis int, low bigint, high bigint, wanted bigint, step bigint",
        )
        bins = (
            points.join(F.broadcast(ranges), "node")
            .filter(key.between(F.col("low"), F.col("high")))
            .groupBy(
                "node",
                "axis",
                "wanted",
                F.call_function("div", key - F.col("low"), F.col("step")),
            )
            .agg(
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                F.sum("weight").alias("weight"),
            )
        )
        candidate_bins = bins.withColumn(
            "excess", cumulative_weight - F.col("wanted")
        ).filter("excess >= 0")
        split_bins = candidate_bins.groupBy("node", "axis").agg(
            F.min(F.struct("low", "high", "weight", "excess"))
        )
        searches = {}
        for node, axis, (low, high, weight, excess) in split_bins.collect():
            if low < high:
                searches[node] = (axis, low, high, weight - excess)
            else:
                split_keys[node] = low if 2 * excess > weight else low + 1
    return split_keys


def run_document_shards(
    spark: SparkSession, data_dir: str, shards: int = 16
) -> DataFrame:
    """Assign documents to shards of equal byte size (16 by default), clustered by language, source and length."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = read_corpus(spark, data_dir, "documents").withColumns(
        {
            "size": F.length(text).cast("bigint") + 1,
            "text_crc32": F.crc32(text),
            "text": F.xxhash64(text),
        }
    )
    sharded_df = assign_shards(
        materialize(metadata_df),
        ["lang", "source", F.log("size")],
        F.col("size"),
        shards=shards,
        group=F.col("text"),
    )
    return with_slots(
        materialize(sharded_df.select("doc_id", "size", "text_crc32", "shard")),
        ["doc_id"],
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
