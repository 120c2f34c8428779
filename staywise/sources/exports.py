"""Readers for folders of JSON Lines files exported from a document store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.sources.scratch import materialize
from staywise.sources.snapshot import read_table


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per line, including blank lines, as ``file_name, line_no, collection_name, line_text``.

    The collection name is the file name up to the first '-' or '.', as in
    ``product_events-2025-03-31-000.jsonl``. Large files are read in parallel: lines are numbered within
    each split, and only the per-split line counts are shuffled to compute file-level line numbers.
    """
    lines = materialize(
        spark.read.text(str(folder)).select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_name",
            "split",
            (cumulative_lines - F.col("last_serial")).alias("shift"),
        )
    )
    # Spark percent-encodes file names but leaves '+' unescaped, which would otherwise decode to a space.
    file_name = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    return lines.join(materialize(split_offsets), ["file_name", "split"]).select(
        file_name.alias("file_name"),
        (F.col("serial") + F.col("shift")).alias("line_no"),
        F.regexp_extract(file_name, r"^[^-.]*", 0).alias("collection_name"),
        "line_text",
    )


def read_export_lines(
    spark: SparkSession, data_dir: str, json_lines: bool = False
) -> DataFrame:
    """Read export lines from a folder of JSON Lines files or from a snapshot's ``document_exports`` table.

    Parsing a line costs far more than shuffling it, and files may not be splittable. The lines are
    therefore repartitioned across all cores, but only when there are fewer files than cores.
    """
    lines = (
        read_export_folder(spark, data_dir)
        if json_lines
        else read_table(spark, data_dir, "document_exports")
    )
    parallelism = spark.sparkContext.defaultParallelism
    return (
        lines.repartition(parallelism, "line_no")
        if len(lines.inputFiles()) < parallelism
        else lines
    )
