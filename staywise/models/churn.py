"""Churn prediction and churn driver analysis."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.models import features
from staywise.models.logistic import fit_logistic
from staywise.models.training import fit, log_transform, report
from staywise.operators.rows import literal_table
from staywise.plans.activity.log import with_customer, with_time
from staywise.sources.files import write_table
from staywise.sources.scratch import materialize, resolve_output_folder
from staywise.sources.snapshot import read_validated_tables, read_tables

# The latest cut-off whose 90-day outcome window is complete on the default as-of date.
DEFAULT_CUTOFF = date(2025, 1, 1)

PREDICTORS = (
    "subscriptions",
    "tenure_days",
    "days_on_plan",
    "price",
    "billed_90d",
    "tickets",
    "recent_tickets",
    "ticket_rate",
    "sessions",
    "recent_sessions",
    "feature_sessions",
    "used_feature_x",
    "idle_days",
)

# Round for reproducibility: further digits depend on task completion order.
_PROBABILITY_DIGITS = 6


def churn_examples(
    customers: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    invoices: DataFrame,
    tickets: DataFrame,
    logs: DataFrame,
    cutoffs: Sequence[date],
) -> DataFrame:
    """Build the :data:`PREDICTORS` and the ``churned`` label for each at-risk customer at each cut-off."""
    customer_features = features.assemble_features(
        features.with_price(
            features.customers_at_risk(customers, subscriptions, cutoffs), plans
        ),
        features.billing_features(subscriptions, invoices, cutoffs),
        features.ticket_features(tickets, cutoffs),
        features.ticket_history(tickets, cutoffs),
        features.usage_features(with_time(with_customer(logs)), cutoffs),
    ).withColumns(
        {
            "ticket_rate": F.col("all_tickets")
            / (1 + F.col("tenure_days") / features.WINDOW_DAYS),
            "used_feature_x": F.signum("feature_sessions"),
            "idle_days": features.WINDOW_DAYS - F.col("freshness"),
        }
    )
    return log_transform(customer_features, PREDICTORS).select(
        *features.KEYS, "churned", *PREDICTORS
    )


def train_churn_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on :func:`churn_examples` rows with known outcomes."""
    return fit(
        LogisticRegression(family="binomial", regParam=0.01),
        examples,
        PREDICTORS,
        "churned",
    )


def predict_churn(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each customer's probability of churning within 90 days, with the observed ``churned`` label."""
    probability = F.round(vector_to_array(F.col("probability"))[1], _PROBABILITY_DIGITS)
    return model.transform(examples).select(
        "customer_id", probability.alias("churn_probability"), "churned"
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC and the predicted and actual churn rates.

    The AUC is null unless there are both churned and retained customers.
    """
    labelled = predictions.withColumn("label", F.col("churned").cast("double"))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", numBins=0
    ).evaluate(labelled)
    return labelled.agg(
        F.when(F.min("label") < F.max("label"), auc).alias("auc"),
        F.avg("churn_probability").alias("predicted_share"),
        F.avg("label").alias("churned_share"),
    )


def churn_drivers(
    customers: DataFrame,
    subscriptions: DataFrame,
    tickets: DataFrame,
    logs: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Estimate how sessions, tickets and key feature usage each relate to churn, controlling for the others.

    The coefficients minimise the summed log loss plus an L2 penalty of half the squared input coefficients,
    on unscaled inputs. The result is empty unless there are both churned and retained customers.
    """
    terms = {
        "log_sessions": F.log1p("sessions"),
        "log_tickets": F.log1p("tickets"),
        "used_feature_x": F.signum("feature_sessions"),
    }
    customer_features = features.assemble_features(
        features.customers_at_risk(customers, subscriptions, [cutoff]),
        features.ticket_features(tickets, [cutoff]),
        features.usage_features(
            with_time(with_customer(logs)), [cutoff], count_late_rows=True
        ),
    )
    examples = materialize(
        customer_features.select(
            "churned", *(value.alias(term) for term, value in terms.items())
        )
    )
    coefficients = fit_logistic(examples, list(terms), "churned")
    coefficients_df = literal_table(
        customers.sparkSession, coefficients.items(), "term string, coefficient double"
    )
    return coefficients_df.withColumn("odds_ratio", F.exp("coefficient"))


def run_churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train, save and apply a 90-day churn model, and report its ROC AUC.

    Training uses the cut-off 90 days earlier, whose outcomes are all known by ``cutoff``. If
    ``model_dir`` is given, the model saved there by an earlier run is applied instead.
    """
    table_names = [
        "customers",
        "subscriptions",
        "plans",
        "billing_invoices",
        "support_tickets",
        "user_activity_logs",
    ]
    cutoffs = (
        [cutoff]
        if model_dir
        else [cutoff - timedelta(days=features.WINDOW_DAYS), cutoff]
    )
    examples = materialize(
        churn_examples(*read_validated_tables(spark, data_dir, *table_names), cutoffs)
    )
    folder = resolve_output_folder(spark, output_dir)
    if not model_dir:
        model_dir = f"{folder}/churn_model"
        train_churn_model(
            examples.filter(F.col("cutoff") < cutoff)
        ).write().overwrite().save(model_dir)
    scored = predict_churn(
        PipelineModel.load(model_dir), examples.filter(F.col("cutoff") == cutoff)
    )
    predictions = write_table(scored, f"{folder}/churn_prediction")
    report(evaluate_predictions(predictions), f"{folder}/churn_model_quality")
    return predictions


def run_churn_drivers(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute churn odds ratios for activity, tickets and key feature usage."""
    return churn_drivers(
        *read_tables(
            spark,
            data_dir,
            "customers",
            "subscriptions",
            "support_tickets",
            "user_activity_logs",
        ),
        cutoff,
    )
