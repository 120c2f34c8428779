"""Contingency tables and chi-square tests of association between feature usage and churn."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.functions.arithmetic import coalesce_zero, safe_divide
from staywise.functions.statistics import (
    CONTINGENCY_CELLS,
    chi_square_p_value,
    verdict,
    yates_chi_square,
)
from staywise.plans.engagement.cleaning import read_accounts_and_events
from staywise.plans.engagement.merge import subscriber_usage, subscribers
from staywise.vocabulary import KEY_FEATURE

SIGNIFICANCE_LEVEL = 0.05


def count_contingency_cells(usage: DataFrame) -> DataFrame:
    """Count joined subscription-event rows by feature usage and churn, reducing ``subscriber_usage`` to one row.

    Each subscription counts once per event from its customer, or once if the customer has no events.
    """

    def count_joined_rows(used: bool, churned: bool) -> Column:
        subscription_count = (
            F.col("ended") if churned else F.col("subscriptions") - F.col("ended")
        )
        row_count = subscription_count * F.greatest("events", F.lit(1))
        return coalesce_zero(F.sum(F.when(F.col("used_feature_x") == used, row_count)))

    return usage.agg(
        *(
            count_joined_rows(*flags).alias(cell)
            for cell, flags in CONTINGENCY_CELLS.items()
        )
    )


def with_chi_square(cells: DataFrame, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Add ``chi2, dof, p_value, verdict`` to rows of 2x2 cell counts. The test is undefined if a marginal total is 0."""
    return (
        cells.withColumn("chi2", yates_chi_square())
        .withColumns(
            {
                "dof": F.when(F.col("chi2").isNotNull(), 1),
                "p_value": chi_square_p_value(F.col("chi2")),
            }
        )
        .withColumn("verdict", verdict(F.col("p_value"), alpha))
    )


def feature_churn_test(
    usage: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run a chi-square test of feature usage against ended subscriptions over the joined rows.

    Rows from the same customer are not independent, so the p-value overstates significance.
    :func:`feature_churn_screen` counts each customer once.
    """
    return with_chi_square(count_contingency_cells(usage), alpha)


def feature_churn_contingency(usage: DataFrame) -> DataFrame:
    """Build the contingency table for :func:`feature_churn_test`, with expected counts under independence."""
    cells = F.array(
        *(
            F.struct(
                F.lit(used).alias("used_feature_x"),
                F.lit(churned).alias("churned"),
                F.col(cell).alias("observed"),
            )
            for cell, (used, churned) in CONTINGENCY_CELLS.items()
        )
    )

    def sum_observed(*partition_cols: str) -> Column:
        return (
            F.sum("observed").over(Window.partitionBy(*partition_cols)).cast("double")
        )

    return (
        count_contingency_cells(usage)
        .select(F.inline(cells))
        .withColumn(
            "expected",
            safe_divide(
                sum_observed("used_feature_x") * sum_observed("churned"), sum_observed()
            ),
        )
        .filter("expected > 0")
    )


def feature_churn_screen(
    customers: DataFrame,
    subscriptions: DataFrame,
    cleaned_events: DataFrame,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run one chi-square test per feature against ``churned_at``, counting each subscriber once."""
    accounts = subscribers(customers, subscriptions).select("customer_id", "churned_at")
    retained_count = F.count_if(F.col("churned_at").isNull())
    churned_count = F.count("churned_at")
    usage = (
        cleaned_events.filter("event_type != ''")
        .selectExpr("customer_id", "event_type AS feature")
        .distinct()
    )
    cells = (
        usage.join(accounts, "customer_id")
        .groupBy("feature")
        .agg(retained_count.alias("n10"), churned_count.alias("n11"))
        .withColumn(
            "all",
            accounts.agg(
                F.struct(retained_count.alias("stayed"), churned_count.alias("left"))
            ).scalar(),
        )
        .selectExpr(
            "feature", "all.stayed - n10 AS n00", "all.left - n11 AS n01", "n10", "n11"
        )
    )
    return with_chi_square(cells, alpha).drop("dof")


def run_feature_churn_test(
    spark: SparkSession,
    data_dir: str,
    feature: str = KEY_FEATURE,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run a chi-square test of key-feature usage against churn."""
    return feature_churn_test(
        subscriber_usage(*read_accounts_and_events(spark, data_dir), feature), alpha
    )


def run_feature_churn_contingency(
    spark: SparkSession, data_dir: str, feature: str = KEY_FEATURE
) -> DataFrame:
    """Report observed and expected counts for the churn test."""
    return feature_churn_contingency(
        subscriber_usage(*read_accounts_and_events(spark, data_dir), feature)
    )


def run_feature_churn_screen(
    spark: SparkSession, data_dir: str, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test every feature for association with churn, counting each customer once."""
    return feature_churn_screen(*read_accounts_and_events(spark, data_dir), alpha)
