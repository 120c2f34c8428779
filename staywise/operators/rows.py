"""Row-level DataFrame utilities."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staywise.session import get_shuffle_partitions

_MAX_COPIES_PER_CHUNK = 1_000


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its row count and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table(dict(zip(struct.names, columns, strict=True))), struct
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def row_counts(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return each table's name in ``label_col`` and its ``row_count``, including empty tables."""
    return union_tables(
        table.agg(F.lit(name).alias(label_col), F.count("*").alias("row_count"))
        for name, table in tables.items()
    )


def ensure_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the given columns. Missing columns and failed casts become null."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (F.col(name) if name in existing_columns else F.lit(None))
            .try_cast(data_type)
            .alias(name)
            for name, data_type in column_types.items()
        )
    )


def with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Set a column and drop the rows where it is null, evaluating ``value`` once per row.

    With a plain ``withColumn``, Spark would inline the expression into this and every later filter on
    the column, multiplying the parsing cost. Wrapping it in a generator blocks that predicate pushdown.
    """
    return df.withColumn(name, F.explode(F.array(value))).filter(
        F.col(name).isNotNull()
    )


def repeat_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row ``copies`` times (at least once), generating the copies in chunks distributed across tasks."""
    chunks = df.withColumn(
        "_left", F.explode(F.sequence(copies, F.lit(1), F.lit(-_MAX_COPIES_PER_CHUNK)))
    )
    # An explicit partition count stops AQE from coalescing small partitions that grow after the explode.
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    copy_indices = F.sequence(F.lit(1), F.least("_left", F.lit(_MAX_COPIES_PER_CHUNK)))
    return repartitioned.withColumn("_copy", F.explode(copy_indices)).drop(
        "_left", "_copy"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
