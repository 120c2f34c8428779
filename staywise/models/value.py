"""Lifetime value models for customers and plans."""

import math
from collections.abc import Sequence
from datetime import date

import numpy as np
from dateutil.relativedelta import relativedelta
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.arithmetic import to_money, coalesce_zero, safe_divide
from staywise.models import features
from staywise.models.training import fit, report
from staywise.operators.rows import literal_table
from staywise.plans.subscriptions.lifetimes import build_plan_intervals
from staywise.sources.files import write_table
from staywise.sources.scratch import materialize, resolve_output_folder
from staywise.sources.snapshot import read_validated_tables, read_tables
from staywise.vocabulary import DEFAULT_AS_OF

HORIZON_MONTHS = 6

# The latest cutoff with a full six months of subsequent invoices on the default as-of date.
DEFAULT_CUTOFF = date(2024, 10, 1)

PREDICTORS = (
    "price",
    "last_charge",
    "billed_30d",
    "billed_90d",
    "billed_180d",
    "charge_under_strain",
)

# Monthly discount factor for converting future revenue to present value.
MONTHLY_DISCOUNT = 0.99


def build_value_examples(
    customers: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    invoices: DataFrame,
    tickets: DataFrame,
    cutoffs: Sequence[date],
) -> DataFrame:
    """Build the :data:`PREDICTORS` and the past and future invoice totals per at-risk customer and cutoff."""
    examples = features.assemble_features(
        features.with_price(
            features.customers_at_risk(customers, subscriptions, cutoffs), plans
        ),
        features.billing_features(subscriptions, invoices, cutoffs),
        features.ticket_features(tickets, cutoffs),
        features.invoiced_values(subscriptions, invoices, cutoffs, HORIZON_MONTHS),
    )
    return examples.withColumn(
        "charge_under_strain", F.log1p("recent_tickets") * F.col("last_charge")
    )


def train_value_model(examples: DataFrame) -> PipelineModel:
    """Fit a linear regression on rows from :func:`build_value_examples` with known outcomes.

    All features are monetary amounts, so the model extrapolates to customers larger than any seen in training.
    """
    return fit(
        LinearRegression(solver="normal", regParam=1e-3),
        examples,
        PREDICTORS,
        "known_value",
    )


def predict_value(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each customer's predicted six-month value and actual invoice totals before and after the cutoff."""
    return model.transform(examples).select(
        "customer_id",
        to_money("past_value").alias("past_value"),
        to_money("actual_value").alias("actual_value"),
        F.round(F.greatest("prediction", F.lit(0.0)), 2).alias("predicted_value"),
    )


def evaluate_forecast(predictions: DataFrame) -> DataFrame:
    """Return one row with the forecast RMSE, the ``past_value`` baseline RMSE and the actuals' standard deviation."""
    actual = F.col("actual_value").cast("double")
    return predictions.agg(
        F.sqrt(F.avg((actual - F.col("predicted_value")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((actual - F.col("past_value")) ** 2)).alias("rmse_of_past_value"),
        F.stddev_pop(actual).alias("standard_deviation"),
    )


def count_plan_transitions(
    customers: DataFrame, subscriptions: DataFrame, plans: DataFrame, as_of: date
) -> DataFrame:
    """Count month-to-month plan transitions, returning ``plan_id, next_plan_id, steps``.

    Churn, or a transition to a plan missing from ``plans``, counts as an exit and has a null ``next_plan_id``.
    """
    self_transitions = F.struct(
        F.col("plan_id").alias("target"),
        F.expr("last_month - first_month").alias("steps"),
    )
    final_transition = F.struct(
        F.when(~F.col("churned"), F.col("next_plan_id")).alias("target"),
        F.lit(1).alias("steps"),
    )
    return (
        build_plan_intervals(customers, subscriptions, as_of)
        .select("plan_id", F.inline(F.array(self_transitions, final_transition)))
        .join(
            plans.selectExpr("plan_id AS target", "plan_id AS next_plan_id"),
            "target",
            "left",
        )
        .groupBy("plan_id", "next_plan_id")
        .agg(F.sum("steps").alias("steps"))
    )


def plan_lifetime_value(
    customers: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    as_of: date,
    discount: float = MONTHLY_DISCOUNT,
) -> DataFrame:
    """Compute expected discounted revenue per customer on each plan, modelling plan changes as a Markov chain.

    Spark aggregates the history to one row per plan, and the driver solves ``V = price + discount * P V``.
    The transition matrix is sparse, so this scales to a large number of plans.
    """
    if not 0 < discount < 1:
        raise ValueError("the discount must be between 0 and 1")
    is_retained = F.col("next_plan_id").isNotNull()
    chain = materialize(
        plans.join(
            count_plan_transitions(customers, subscriptions, plans, as_of),
            "plan_id",
            "left",
        )
        .groupBy(
            "plan_id", coalesce_zero("monthly_price_usd").cast("double").alias("price")
        )
        .agg(
            coalesce_zero(F.sum("steps")).alias("customer_months"),
            safe_divide(
                F.sum(F.when(is_retained, 0).otherwise(F.col("steps"))), F.sum("steps")
            ).alias("exit_rate"),
            F.collect_list(
                F.when(is_retained, F.struct("next_plan_id", "steps"))
            ).alias("moves"),
        )
    )
    states = chain.collect()
    plan_index = {state.plan_id: i for i, state in enumerate(states)}
    transitions = [
        (source, plan_index[next_plan_id], discount * count / state.customer_months)
        for source, state in enumerate(states)
        for next_plan_id, count in state.moves
    ]
    transitions = np.array(
        transitions, [("source", int), ("target", int), ("weight", float)]
    )
    values = prices = np.array([state.price for state in states])
    # Each iteration extends the horizon by one month, until the truncation error is below double precision.
    for _ in range(math.ceil(math.log(np.finfo(float).eps, discount))):
        values = prices + np.bincount(
            transitions["source"],
            transitions["weight"] * values[transitions["target"]],
            len(states),
        )
    rows = zip(plan_index, values, strict=True)
    plan_values = literal_table(
        plans.sparkSession, rows, "plan_id bigint, expected_value double"
    )
    return chain.join(plan_values, "plan_id").drop("price", "moves")


def run_lifetime_value_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train, save and apply a six-month revenue forecast model, and report its error.

    Training uses the cutoff six months earlier, so all labels are known by ``cutoff``. If ``model_dir``
    is given, training is skipped and the model saved there is applied instead.
    """
    table_names = [
        "customers",
        "subscriptions",
        "plans",
        "billing_invoices",
        "support_tickets",
    ]
    cutoffs = (
        [cutoff]
        if model_dir
        else [cutoff - relativedelta(months=HORIZON_MONTHS), cutoff]
    )
    examples = materialize(
        build_value_examples(
            *read_validated_tables(spark, data_dir, *table_names), cutoffs
        )
    )
    folder = resolve_output_folder(spark, output_dir)
    if not model_dir:
        model_dir = f"{folder}/value_model"
        train_value_model(
            examples.filter(F.col("cutoff") < cutoff)
        ).write().overwrite().save(model_dir)
    forecast = predict_value(
        PipelineModel.load(model_dir), examples.filter(F.col("cutoff") == cutoff)
    )
    predictions = write_table(forecast, f"{folder}/lifetime_value_prediction")
    report(evaluate_forecast(predictions), f"{folder}/value_model_quality")
    return predictions


def run_plan_lifetime_value(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the expected discounted future revenue of a customer on each plan."""
    return plan_lifetime_value(
        *read_tables(spark, data_dir, "customers", "subscriptions", "plans"), as_of
    )
