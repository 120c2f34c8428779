"""Parquet and CSV output. Writes overwrite any existing table data, including output from interrupted runs."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 with UTC timestamps. Null is written as an empty field and an empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Spark reads "" as null unless given a different nullValue. This sentinel does not occur in any string column.
_NULL_SENTINEL = "\uffff\u0000"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, on any file system that Spark supports."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def partitioned_writer(df: DataFrame, partition_by: str | None) -> DataFrameWriter:
    """Return a writer, optionally partitioned by a column. Overwriting replaces all partitions."""
    # Rebalancing produces few files per partition while still splitting skewed partitions across tasks.
    writer = (
        df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else df.write
    )
    return writer.option("partitionOverwriteMode", "static")


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a Parquet table and read it back."""
    partitioned_writer(df, partition_by).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a folder of CSV files, each with a header, and read the records back."""
    df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by :func:`write_csv`, preserving every value."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, nullValue=_NULL_SENTINEL, mode="FAILFAST")
