"""Match an incremental batch against a large existing table without a full scan or shuffle."""

import heapq
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.operators.skew import join_group_aggregates

_MAX_DATE_RANGES = 8


def find_existing_rows(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    date_col: str | None = None,
) -> DataFrame:
    """Return the existing rows whose ``keys`` appear in the batch, using null-safe equality.

    If one of the keys is a date, pass it as ``date_col`` to restrict the scan to the batch's dates.
    Spark broadcasts a small batch, which avoids shuffling the existing rows.
    """
    if existing.isEmpty():
        return existing
    pruned = (
        existing.filter(build_date_range_filter(batch, date_col))
        if date_col
        else existing
    )
    return join_group_aggregates(
        pruned, batch.select(*keys).distinct(), keys, "left_semi"
    )


def build_date_range_filter(batch: DataFrame, date_col: str) -> Column:
    """Build a predicate matching a superset of the batch's dates, including null if present.

    The predicate uses a few literal ranges, split at the largest gaps, so that predicate pushdown can
    skip files and pages outside them.
    """
    # Safe to collect: there is at most one row per calendar day.
    distinct_days = {
        row[0] for row in batch.select(F.unix_date(date_col)).distinct().collect()
    }
    predicate = F.col(date_col).isNull() if None in distinct_days else F.lit(False)
    days = sorted(distinct_days - {None})
    gaps = sorted(
        heapq.nlargest(
            _MAX_DATE_RANGES - 1, pairwise(days), key=lambda gap: gap[1] - gap[0]
        )
    )
    starts = days[:1] + [after for _, after in gaps]
    ends = [before for before, _ in gaps] + days[-1:]
    for start, end in zip(starts, ends, strict=True):
        predicate |= F.col(date_col).between(
            F.date_from_unix_date(F.lit(start)), F.date_from_unix_date(F.lit(end))
        )
    return predicate
