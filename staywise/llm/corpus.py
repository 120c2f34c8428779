"""Corpus table schemas and shared helpers for document keys, labelling and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.sources.scratch import materialize
from staywise.sources.snapshot import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}

DOCUMENT_KEY = ["id", "version"]

# Broadcast up to this many labels (about 50 MB). Larger label sets use a shuffle join.
MAX_BROADCAST_LABELS = 1_000_000

_STRATA_PER_HALVING = 16
_ROWS_PER_FILE = 250_000


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one corpus table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def materialize_rows(df: DataFrame, estimated_rows: float) -> DataFrame:
    """Materialize ``df``, capping the file count based on ``estimated_rows`` and the default parallelism."""
    return materialize(
        df.coalesce(
            max(
                int(estimated_rows // _ROWS_PER_FILE),
                df.sparkSession.sparkContext.defaultParallelism,
            )
        )
    )


def document_key_columns() -> list[Column]:
    """Return the composite key ``id, version``, which identifies and orders documents for any ``doc_id``.

    A null ``doc_id`` gets a surrogate id, a text hash offset by 2^62, so those documents sort last. Different
    texts with the same ``doc_id`` differ in ``version``. Rows with the same key are the same document.
    """
    surrogate_id = F.shiftrightunsigned(F.xxhash64("text"), 2) + (1 << 62)
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), surrogate_id).alias("id"),
        F.hash("text").alias("version"),
    ]


def get_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return ``text`` and a boolean ``label`` for documents labelled 0 or 1 in ``label_col`` of ``labels``.

    Null labels and null ids are ignored. Conflicting labels for a document resolve to 1.
    """
    non_null_labels = labels.filter(F.col(label_col).isNotNull())
    doc_labels = non_null_labels.groupBy("doc_id").agg(
        F.bool_or(F.col(label_col).cast("boolean")).alias("label")
    )
    if non_null_labels.count() <= MAX_BROADCAST_LABELS:
        doc_labels = F.broadcast(doc_labels)
    return (
        documents.select("doc_id", "text")
        .join(doc_labels, "doc_id")
        .select("text", "label")
    )


def bounded_sample(
    df: DataFrame, key: Column, budget: int, weight: Column | None = None
) -> DataFrame:
    """Sample rows by a hash of ``key``, limiting the row count, or total ``weight``, to ``budget``.

    Hashes are bucketed into about a thousand strata of geometrically increasing size, and each stratum that
    fits the remaining budget is included in full. The budget is never exceeded, and an input that is
    already within it keeps all its rows.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(key), 11) + 1) / float(1 << 53)
    stratum = F.floor(F.log2(uniform) * _STRATA_PER_HALVING)
    weights_df = df.groupBy(stratum).agg(
        F.count("*") if weight is None else F.sum(F.coalesce(weight, F.lit(0)))
    )
    selected_strata = []
    for stratum_id, total in sorted(weights_df.collect()):
        if total <= budget:
            budget -= total
            selected_strata.append(stratum_id)
    return df.filter(stratum.isin(selected_strata))
