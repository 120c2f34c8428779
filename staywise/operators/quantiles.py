"""Exact quantiles computed without collecting a group's values in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions.arithmetic import safe_divide
from staywise.operators.windows import group_sum, with_window_columns, running_sum


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *,
    spread: bool,
    copies: str | None = None,
) -> DataFrame:
    """Return one row per group with its ``rows`` count, ``mean`` and a column per quantile.

    Quantiles are linearly interpolated between the n sorted values at position ``(n - 1) * quantile``.
    Nulls count only towards ``rows``, so an all-null group has null statistics. With ``spread``, equal
    values are pre-aggregated before sorting and a group may span multiple tasks. ``copies`` names an
    optional column of frequency weights.
    """
    weight = F.col(copies) if copies else F.lit(1)
    if spread:
        df = df.groupBy(*keys, value_col).agg(F.sum(weight).alias("_rows"))
        weight = F.col("_rows")
    non_null_weight = F.when(F.col(value_col).isNotNull(), weight)
    counts = {
        "_up_to": running_sum(non_null_weight),
        "_values": group_sum(non_null_weight),
    }
    return (
        with_window_columns(df, keys, [value_col], counts, spread=spread)
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("rows"),
            safe_divide(
                F.sum(F.col(value_col).cast("double") * weight), F.max("_values")
            ).alias("mean"),
            *(
                _interpolate(value_col, quantile).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    )


def _interpolate(value_col: str, quantile: float) -> Column:
    position = (F.col("_values") - 1) * float(quantile)
    lower = F.min(F.when(F.col("_up_to") > position, F.col(value_col)))
    upper = F.min(F.when(F.col("_up_to") >= position + 1, F.col(value_col)))
    fraction = F.max(position) % 1
    return F.when((fraction == 0) | (lower == upper), lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
