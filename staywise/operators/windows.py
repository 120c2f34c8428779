"""Ordered window calculations over groups of any size, up to a whole table.

Spark evaluates each window group in a single task. With ``spread=True``, rows are instead partitioned
into sorted ranges of equal size. Each range is evaluated independently, and its partial results are
merged with summaries of the other ranges. Only groups that span a range boundary need a summary, so
the summary table has at most two rows per shuffle partition and is safe to broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staywise.functions import ColumnOrName, as_column
from staywise.functions.arithmetic import coalesce_zero
from staywise.operators.rows import join_null_safe
from staywise.session import get_shuffle_partitions
from staywise.sources.scratch import materialize


@dataclass(frozen=True)
class WindowCalculation:
    """A window calculation and the rules for merging its partial results across consecutive ranges."""

    inside: Callable[[WindowSpec], Column]
    summarize: Callable[[WindowSpec], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(amount: ColumnOrName) -> WindowCalculation:
    """Build a cumulative sum from the group's first row through the current row, treating null as 0."""
    return WindowCalculation(
        inside=lambda row_window: F.sum(amount).over(_cumulative_frame(row_window)),
        summarize=lambda row_window: F.sum(amount).over(_unbounded_frame(row_window)),
        carry=lambda summary, summary_window: F.sum(summary).over(
            _before(summary_window)
        ),
        merge=lambda partial, carried: coalesce_zero(partial) + coalesce_zero(carried),
    )


def group_sum(amount: ColumnOrName) -> WindowCalculation:
    """Build a sum over the whole group."""
    return WindowCalculation(
        inside=lambda row_window: F.sum(amount).over(_unbounded_frame(row_window)),
        summarize=lambda row_window: F.sum(amount).over(_unbounded_frame(row_window)),
        carry=lambda summary, summary_window: F.sum(summary).over(
            _unbounded_frame(summary_window)
        ),
        merge=lambda partial, carried: F.coalesce(carried, partial),
    )


def latest(value: ColumnOrName) -> WindowCalculation:
    """Build a forward fill that returns the last non-null value up to and including the current row."""
    return WindowCalculation(
        inside=lambda row_window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(row_window)
        ),
        summarize=lambda row_window: F.last(value, ignorenulls=True).over(
            _unbounded_frame(row_window)
        ),
        carry=lambda summary, summary_window: F.last(summary, ignorenulls=True).over(
            _before(summary_window)
        ),
        merge=F.coalesce,
    )


def previous(value: ColumnOrName) -> WindowCalculation:
    """Build a lag that returns the previous row's value, or null for the group's first row."""
    return _build_offset_calculation(value, step=F.lag, edge=F.last)


def following(value: ColumnOrName) -> WindowCalculation:
    """Build a lead that returns the next row's value, or null for the group's last row."""
    return _build_offset_calculation(value, step=F.lead, edge=F.first)


def _build_offset_calculation(
    value: ColumnOrName, step: Callable[..., Column], edge: Callable[..., Column]
) -> WindowCalculation:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in this range.
    value_struct = F.struct(as_column(value).alias("value"))
    return WindowCalculation(
        inside=lambda row_window: step(value_struct).over(row_window),
        summarize=lambda row_window: edge(value_struct).over(
            _unbounded_frame(row_window)
        ),
        carry=lambda summary, summary_window: step(summary).over(summary_window),
        merge=lambda partial, carried: F.coalesce(partial, carried)["value"],
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    calculations: Mapping[str, WindowCalculation],
    *,
    spread: bool,
) -> DataFrame:
    """Add one column per calculation, over a window partitioned by ``keys`` and sorted by ``order_by``.

    Null keys form their own group, and the order of tied rows is undefined. With ``spread=True`` this
    runs eagerly: Spark resamples range boundaries on every evaluation, so the ranges are materialized
    before their summaries are read.
    """
    if not spread:
        row_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {
                name: calc.merge(calc.inside(row_window), F.lit(None))
                for name, calc in calculations.items()
            }
        )

    # The hash lets a range boundary fall between tied rows. Repartitioning by id gives each range its
    # own task, whereas the window's hash shuffle would put several ranges in one.
    range_partitioned = (
        df.repartitionByRange(*keys, *order_by, F.xxhash64(*df.columns))
        .withColumn("_range", F.spark_partition_id())
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_range")
    )
    row_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    is_first_in_range = F.row_number().over(row_window) == 1
    partial_results = materialize(
        range_partitioned.select(
            "*",
            is_first_in_range.alias("_opens_range"),
            *(
                calc.inside(row_window).alias(name)
                for name, calc in calculations.items()
            ),
            *(
                F.when(is_first_in_range, calc.summarize(row_window)).alias(
                    f"_summary_{name}"
                )
                for name, calc in calculations.items()
            ),
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy("_range")
    carried_values = partial_results.filter("_opens_range").select(
        *keys,
        "_range",
        F.count("*").over(_unbounded_frame(summary_window)).alias("_ranges"),
        *(
            calc.carry(F.col(f"_summary_{name}"), summary_window).alias(
                f"_carried_{name}"
            )
            for name, calc in calculations.items()
        ),
    )
    joined = join_null_safe(
        partial_results,
        F.broadcast(carried_values.filter("_ranges > 1")),
        [*keys, "_range"],
        "left",
    )
    merged_columns = (
        calc.merge(F.col(name), F.col(f"_carried_{name}")).alias(name)
        for name, calc in calculations.items()
    )
    return joined.select(*df.columns, *merged_columns)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based global row number, ``position``, and the total row count, ``out_of``.

    ``order_by`` must define a total order. Numbering needs no window over the rows, so this takes one
    shuffle where :func:`with_window_columns` takes two.
    """
    range_partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        range_partitioned.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    summary_window = Window.orderBy("_range")
    offsets = (
        numbered.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last_serial"))
        .select(
            "_range",
            (
                F.sum("_rows").over(_cumulative_frame(summary_window))
                - F.col("_last_serial")
            ).alias("_shift"),
            F.sum("_rows").over(_unbounded_frame(summary_window)).alias("out_of"),
        )
    )
    position = F.col("_serial") + F.col("_shift")
    return numbered.join(F.broadcast(offsets), "_range").select(
        *df.columns, position.alias("position"), "out_of"
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``rank`` within groups of any size, and the group sums named in ``totals``.

    As with SQL ``RANK``, ties share a rank and leave a gap. Each row is duplicated: one copy is ranked,
    and the other sorts after all its ties and is counted. This keeps the work distributed across tasks
    even when most of the table is tied.
    """
    is_counted = F.col("_counted")
    duplicated = df.withColumn(
        "_counted", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    calculations = {
        name: group_sum(F.when(is_counted, amount))
        for name, amount in (totals or {}).items()
    }
    calculations["_ahead"] = running_sum(is_counted.cast("int"))
    windowed = with_window_columns(
        duplicated, keys, [*order_by, is_counted], calculations, spread=True
    )
    return (
        windowed.filter(~is_counted)
        .withColumn("rank", F.col("_ahead") + 1)
        .drop("_counted", "_ahead")
    )
