"""Monthly recurring revenue (MRR) at list price. Unpartitioned windows here process only one row per month."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.functions.arithmetic import MONEY_TYPE, safe_divide
from staywise.functions.utc import month_index, month_start
from staywise.operators.temporal import fill_periods
from staywise.sources.snapshot import read_tables
from staywise.vocabulary import DEFAULT_AS_OF

MOVEMENT_COLUMNS = ("new_revenue", "lost_revenue", "expansion", "contraction")


def revenue_changes(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return ``customer_id, month, change, revenue`` for each month in which a subscription starts or ends.

    ``revenue`` is the customer's MRR at month end. Each subscription produces a start and an end delta
    instead of a row per month, and the window processes at most one row per customer and month.
    """

    def build_delta(month: Column, sign: int) -> Column:
        return F.struct(
            month.alias("month"), (F.col("monthly_price_usd") * sign).alias("change")
        )

    # A subscription that ends during or before its start month is reversed in the start month.
    end_month = F.when(
        F.col("end_date").isNotNull(), month_index(F.greatest("start_date", "end_date"))
    )
    return (
        subscriptions.join(plans, "plan_id")
        .dropna(subset=["customer_id", "start_date", "monthly_price_usd"])
        .select(
            "customer_id",
            F.inline(
                F.array(
                    build_delta(month_index("start_date"), 1),
                    build_delta(end_month, -1),
                )
            ),
        )
        .dropna(subset=["month"])
        .groupBy("customer_id", "month")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "revenue",
            F.sum("change").over(Window.partitionBy("customer_id").orderBy("month")),
        )
    )


def recurring_revenue_movements(
    subscriptions: DataFrame, plans: DataFrame, as_of: date
) -> DataFrame:
    """Compute MRR per month, with its change split into new, lost, expansion and contraction revenue."""
    change = F.col("change")
    revenue = F.col("revenue")
    movement = (
        F.when(revenue == change, "new_revenue")
        .when(revenue == 0, "lost_revenue")
        .when(change > 0, "expansion")
        .otherwise("contraction")
    )
    monthly_movements = (
        revenue_changes(subscriptions, plans)
        .groupBy(F.col("month").alias("period"))
        .agg(
            F.sum(change).alias("change"),
            *(
                F.sum(F.when(movement == name, change)).alias(name)
                for name in MOVEMENT_COLUMNS
            ),
        )
    )
    return fill_periods(
        monthly_movements, [], "period", through=month_index(as_of)
    ).select(
        month_start("period").alias("month"),
        F.sum("change")
        .over(Window.orderBy("period"))
        .cast(MONEY_TYPE)
        .alias("revenue"),
        *(F.col(name).cast(MONEY_TYPE).alias(name) for name in MOVEMENT_COLUMNS),
    )


def net_revenue_retention(
    subscriptions: DataFrame, plans: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Compute monthly net and gross revenue retention for customers who were paying ``months`` earlier.

    Net retention includes upgrades; gross retention caps each customer at its starting MRR. A customer's
    contribution changes only when its MRR does and again ``months`` later, so only those deltas are summed.
    """
    prior_mrr = F.col("then")
    current_mrr = F.col("now")
    metrics = {
        "customers": F.lit(1),
        "starting": prior_mrr,
        "net": current_mrr,
        "gross": F.least(prior_mrr, current_mrr),
    }
    customer_window = Window.partitionBy("customer_id").orderBy("period")

    def compute_delta(metric: Column) -> Column:
        contribution = F.when(prior_mrr > 0, metric).otherwise(0)
        return contribution - F.lag(contribution, default=0).over(customer_window)

    monthly_deltas = (
        revenue_changes(subscriptions, plans)
        .withColumn("delay", F.explode(F.lit([0, months])))
        .withColumn("period", F.col("month") + F.col("delay"))
        .withColumn(
            "now",
            F.sum(F.when(F.col("delay") == 0, F.col("change"))).over(customer_window),
        )
        .withColumn(
            "then",
            F.sum(F.when(F.col("delay") > 0, F.col("change"))).over(customer_window),
        )
        .select(
            "period",
            *(compute_delta(metric).alias(name) for name, metric in metrics.items()),
        )
        .groupBy("period")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    return (
        fill_periods(monthly_deltas, [], "period", through=month_index(as_of))
        .withColumns(
            {name: F.sum(name).over(Window.orderBy("period")) for name in metrics}
        )
        .filter("customers > 0")
        .select(
            month_start("period").alias("month"),
            "customers",
            F.col("starting").cast(MONEY_TYPE).alias("starting_revenue"),
            safe_divide("net", "starting").alias("net_retention"),
            safe_divide("gross", "starting").alias("gross_retention"),
        )
    )


def run_recurring_revenue_movements(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute monthly recurring revenue and its new, lost, expansion and contraction movements."""
    return recurring_revenue_movements(
        *read_tables(spark, data_dir, "subscriptions", "plans"), as_of
    )


def run_net_revenue_retention(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute year-over-year net and gross revenue retention."""
    return net_revenue_retention(
        *read_tables(spark, data_dir, "subscriptions", "plans"), as_of
    )
