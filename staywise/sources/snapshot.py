"""Snapshot readers. A snapshot is a folder with one Parquet file or folder, ``<table>.parquet``, per input table."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from staywise.session import run_concurrently
from staywise.sources.schemas import OPTIONAL_COLUMNS, TABLE_SCHEMAS, get_table_ddl

# Cap the micro-batch size when processing a backlog, to limit reprocessing after a failure.
MAX_BYTES_PER_BATCH = 256 * 1024**3


class SchemaError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table within a snapshot."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(get_table_ddl(table)).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables with their declared schemas."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_validated_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    """Validate and read several tables, raising a single :class:`SchemaError` that lists every mismatch."""
    mismatches_by_table = run_concurrently(
        spark,
        [
            lambda table=table: _find_schema_mismatches(spark, data_dir, table)
            for table in tables
        ],
    )
    _raise_on_schema_mismatches(
        data_dir,
        [mismatch for mismatches in mismatches_by_table for mismatch in mismatches],
    )
    return read_tables(spark, data_dir, *tables)


def _raise_on_schema_mismatches(data_dir: str, mismatches: list[str]) -> None:
    if mismatches:
        raise SchemaError(
            f"the snapshot in {data_dir} cannot be used: " + "; ".join(mismatches)
        )


def _find_schema_mismatches(
    spark: SparkSession, data_dir: str, table: str, needs_files: bool = True
) -> list[str]:
    try:
        stored_df = spark.read.parquet(table_path(data_dir, table))
    except AnalysisException as error:
        if not needs_files and error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return []
        return [f"table {table} is unreadable ({error.getCondition()})"]
    actual_types = {column.lower(): data_type for column, data_type in stored_df.dtypes}
    mismatches = []
    for column, expected_type in TABLE_SCHEMAS[table].items():
        if column not in actual_types:
            if column not in OPTIONAL_COLUMNS.get(table, ()):
                mismatches.append(f"{table}.{column} is missing")
        elif actual_types[column].partition("<")[0] != expected_type.partition("<")[0]:
            mismatches.append(
                f"{table}.{column} is {actual_types[column]} instead of {expected_type}"
            )
    return mismatches


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream that processes each file once, including files added later.

    The table's folder may be empty, but a missing folder or a schema mismatch raises :class:`SchemaError`.
    """
    _raise_on_schema_mismatches(
        data_dir, _find_schema_mismatches(spark, data_dir, table, needs_files=False)
    )
    # The file source accepts a single-file table only via a glob pattern, so escape glob characters in the path.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    # Raise maxFileAge because the default skips files more than a week older than the newest file.
    reader = spark.readStream.schema(get_table_ddl(table)).options(
        maxBytesPerTrigger=max_bytes_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(f"{escaped_dir}/{{{table}.parquet}}")
