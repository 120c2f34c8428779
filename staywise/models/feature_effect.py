"""Effect of key feature adoption on churn, estimated with propensity score weighting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.arithmetic import safe_divide
from staywise.functions.parsing import whole_number
from staywise.functions.utc import utc_day
from staywise.models import features
from staywise.models.churn import DEFAULT_CUTOFF
from staywise.models.logistic import fit_logistic, log_odds
from staywise.models.training import log_transform
from staywise.plans.engagement.cleaning import read_accounts_and_events
from staywise.sources.scratch import materialize
from staywise.sources.snapshot import read_tables

COVARIATES = (
    "other_sessions",
    "tickets",
    "members",
    "price",
    "tenure_days",
    "subscriptions",
)

# Critical z-value for a two-sided 95% confidence interval.
_Z_95 = 1.959964


def build_adoption_study(
    customers: DataFrame,
    subscriptions: DataFrame,
    cleaned_events: DataFrame,
    plans: DataFrame,
    tickets: DataFrame,
    members: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return the customers at risk at ``cutoff``, with ``adopted``, ``churned`` and the log-scaled covariates.

    An adopter used the key feature in the 90 days before the cut-off, and churn is measured over the 90 days
    after it, so usage always precedes the outcome. Seats have no date, so the current count is used.
    """
    events = cleaned_events.select(
        whole_number("customer_id").alias("customer_id"),
        utc_day("timestamp").alias("event_date"),
        "event_type",
    )
    customer_features = features.assemble_features(
        features.with_price(
            features.customers_at_risk(customers, subscriptions, [cutoff]), plans
        ),
        features.usage_features(events, [cutoff], count_late_rows=True),
        features.ticket_features(tickets, [cutoff]),
        members.groupBy("customer_id").agg(
            F.lit(cutoff).alias("cutoff"), F.count("*").alias("members")
        ),
    ).withColumns(
        {
            "adopted": F.expr("feature_sessions > 0"),
            "other_sessions": F.expr("sessions - feature_sessions"),
        }
    )
    return log_transform(customer_features, COVARIATES).select(
        "adopted", "churned", *COVARIATES
    )


def estimate_effect(
    study: DataFrame, covariates: Sequence[str] = COVARIATES
) -> DataFrame:
    """Estimate the adopter minus non-adopter churn rate, with a 95% confidence interval, by three methods.

    'unadjusted' compares the unweighted groups. The other two weight customers by propensity score:
    'like_adopters' reweights non-adopters to resemble adopters (ATT), and 'overlap', the recommended
    estimate, emphasises customers who could plausibly be in either group (Li, Morgan and Zaslavsky, 2018).
    ``imbalance`` is the largest standardised mean difference in a covariate after weighting; below 0.1
    is good. Unmeasured confounding remains, and the interval treats the weights as fixed.
    """
    study = materialize(study)
    propensity_expr = 1 / (
        1 + F.exp(-log_odds(fit_logistic(study, covariates, "adopted")))
    )
    adopted = F.col("adopted")
    propensity = F.col("chance")
    churned = F.col("churned").cast("double")
    weights = {
        "unadjusted": F.lit(1.0),
        "like_adopters": F.when(adopted, 1.0).otherwise(
            F.try_divide(propensity, 1 - propensity)
        ),
        "overlap": F.when(adopted, 1 - propensity).otherwise(propensity),
    }
    methods = F.array(
        *(
            F.struct(F.lit(name).alias("method"), w.alias("weight"))
            for name, w in weights.items()
        )
    )
    imbalances = (
        safe_divide(
            F.abs(
                _weighted_mean(F.col(name), adopted)
                - _weighted_mean(F.col(name), ~adopted)
            ),
            F.stddev_pop(name),
        )
        for name in covariates
    )
    margin = F.col("standard_error") * _Z_95
    return (
        study.withColumn("chance", propensity_expr)
        .select(*study.columns, F.inline(methods))
        .groupBy("method")
        .agg(
            F.count_if(adopted).alias("adopters"),
            F.count_if(~adopted).alias("others"),
            _weighted_mean(churned, adopted).alias("adopter_churn_rate"),
            _weighted_mean(churned, ~adopted).alias("other_churn_rate"),
            (
                _weighted_mean(churned, adopted) - _weighted_mean(churned, ~adopted)
            ).alias("effect"),
            F.sqrt(
                _variance_of_rate(churned, adopted)
                + _variance_of_rate(churned, ~adopted)
            ).alias("standard_error"),
            F.array_max(F.array(*imbalances)).alias("imbalance"),
        )
        .withColumns(
            {
                "effect_low": F.col("effect") - margin,
                "effect_high": F.col("effect") + margin,
            }
        )
    )


def _weighted_mean(value: Column, in_group: Column) -> Column:
    weight = F.when(in_group, F.col("weight"))
    return safe_divide(F.sum(weight * value), F.sum(weight))


def _variance_of_rate(outcome: Column, in_group: Column) -> Column:
    weight = F.when(in_group, F.col("weight"))
    rate = _weighted_mean(outcome, in_group)
    squared_errors = (
        F.sum(weight**2 * outcome) * (1 - rate) ** 2
        + F.sum(weight**2 * (1 - outcome)) * rate**2
    )
    return safe_divide(squared_errors, F.sum(weight) ** 2)


def run_feature_effect_on_churn(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate the difference in churn between adopters of the key feature and comparable customers."""
    tables = read_tables(spark, data_dir, "plans", "support_tickets", "team_members")
    return estimate_effect(
        build_adoption_study(
            *read_accounts_and_events(spark, data_dir), *tables, cutoff
        )
    )
