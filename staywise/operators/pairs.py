"""Self-join helpers for pairwise reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.operators.skew import balanced_join


def suffix_columns(df: DataFrame, side: int, exclude: Sequence[str] = ()) -> DataFrame:
    """Suffix all columns not in ``exclude`` with ``_1`` or ``_2`` to identify their side of a pair."""
    return df.withColumnsRenamed(
        {name: f"{name}_{side}" for name in df.columns if name not in exclude}
    )


def self_join_pairs(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Self-join on ``keys`` and return each pair with different ``id_col`` values once, lower ID first.

    Non-key columns appear twice, suffixed ``_1`` and ``_2``. Use this only when the pairs themselves are
    needed; to group rows that share a key, use ``components.link_by_keys`` instead.
    """
    pairs = balanced_join(
        suffix_columns(df, 1, keys), suffix_columns(df, 2, keys), keys
    )
    return pairs.filter(F.col(f"{id_col}_1") < F.col(f"{id_col}_2"))
