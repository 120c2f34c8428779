"""Corpus preprocessing pipeline: filter, deduplicate, tokenise and pack documents into training batches.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels``
table. All stages except the last preserve the input columns. Null and empty texts pass the toxicity filter
and are dropped by the quality rules; exact duplicate rows are removed by the near-duplicate stage. Null ids
and metadata, very long texts and extra columns are passed through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.byte_bpe import ByteBpe, encode_to_bytes
from staywise.llm.corpus import read_corpus
from staywise.llm.jaccard_join import JaccardJoin
from staywise.llm.packing import pack_batches
from staywise.llm.quality import fit_quality_rules, evaluate_quality
from staywise.llm.substring_dedup import remove_repeated_spans
from staywise.llm.toxicity import fit_toxicity, score_toxicity
from staywise.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the toxicity labels and keep the documents predicted to be non-toxic."""
    model = fit_toxicity(docs, read_corpus(spark, sf_dir, "labels"))
    return _unpack_columns(
        score_toxicity(_pack_columns(docs), model).filter("predicted = 0")
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass both the base rules and the rules learned from the quality labels."""
    rules = fit_quality_rules(docs, read_corpus(spark, sf_dir, "labels"))
    return _unpack_columns(evaluate_quality(_pack_columns(docs), rules).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).representatives()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen spans of 50 or more words, and drop documents that become empty as a result."""
    deduped_df = remove_repeated_spans(_pack_columns(docs), min_words=50).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("others.n_chars")
        )
        deduped_df = deduped_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unpack_columns(deduped_df)


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence with its 32-bit token ids, length bucket and batch position."""
    return pack_batches(
        encode_to_bytes(docs.select("doc_id", "text"), ByteBpe.from_file())
    )


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with columns added by an operator."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("others")
    )


def _unpack_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("others").withField("text", F.col("text")).alias("row")
    ).select("row.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
