"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.corpus import TABLE_SCHEMAS
from staywise.operators.rows import literal_table
from staywise.sql_text import load_sql

# Column names the operators use internally, plus one that requires quoting.
COLLIDING_COLUMN_NAMES = (
    "id",
    "version",
    "row",
    "node",
    "size",
    "key",
    "spans",
    "cut",
    "marks",
    "label",
    "others",
    "odd name",
)

INSULTS = ["dolt", "nitwit", "oaf", "twerp", "clod", "ninny"]

_VOCABULARY = [
    f"{first}{second}{third}"
    for first in "bcdfghklmé"
    for second in "aeiouy"
    for third in "nprstvwxzß"
]


def random_words(rng: random.Random, count: int) -> list[str]:
    """Sample random words from a vocabulary large enough to make accidental duplicate 5-grams unlikely."""
    return rng.choices(_VOCABULARY, k=count)


def random_text(rng: random.Random, count: int, insults: int = 0) -> str:
    """Generate text from ``count`` random words with the given number of insults shuffled in."""
    words = random_words(rng, count) + rng.choices(INSULTS, k=insults)
    return " ".join(rng.sample(words, len(words)))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame coalesced to two partitions."""
    return literal_table(spark, rows, "doc_id bigint, text string").coalesce(2)


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that may collide with internal ones, each populated with its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in (*COLLIDING_COLUMN_NAMES, *extra_columns)}
    )


def expected(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB and return its result."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(load_sql(query_name)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
