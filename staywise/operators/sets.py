"""Exact intersections of a few large sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.operators.pairs import suffix_columns
from staywise.operators.rows import union_tables
from staywise.operators.skew import balanced_join
from staywise.sources.scratch import materialize

_BLOCK_BITS = 6
_ALL_LABELS_BLOCK = -1


def set_overlaps(df: DataFrame, label_col: str, member_col: str) -> DataFrame:
    """Return ``<label_col>_1, <label_col>_2, size_1, size_2, shared`` for each pair of sets, lower label first.

    A set consists of a label's distinct non-null 64-bit members. Self-pairs are included. Sets are
    encoded as bitmaps over blocks of 64 ids and self-joined on the block, so one bitwise AND intersects
    a whole block. An empty sentinel block carries each set's size and ensures that disjoint pairs also
    appear in the output. Blocks common to very many sets are salted across tasks.
    """
    bit_mask = F.expr(f"shiftleft(1L, int({member_col} & {2**_BLOCK_BITS - 1}))")
    block = F.shiftrightunsigned(member_col, _BLOCK_BITS)
    bitmaps = materialize(
        df.groupBy(label_col, block.alias("block")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
    )
    sentinel_blocks = bitmaps.groupBy(label_col).agg(
        F.lit(_ALL_LABELS_BLOCK).alias("block"),
        F.lit(0).alias("bits"),
        F.sum(F.bit_count("bits")).alias("size"),
    )
    blocks = union_tables([bitmaps, sentinel_blocks])
    return (
        balanced_join(
            suffix_columns(blocks, 1, ["block"]),
            suffix_columns(blocks, 2, ["block"]),
            ["block"],
        )
        .filter(F.col(f"{label_col}_1") <= F.col(f"{label_col}_2"))
        .groupBy(f"{label_col}_1", f"{label_col}_2")
        .agg(
            F.max("size_1").alias("size_1"),
            F.max("size_2").alias("size_2"),
            F.sum(F.bit_count(F.col("bits_1").bitwiseAND(F.col("bits_2")))).alias(
                "shared"
            ),
        )
    )
