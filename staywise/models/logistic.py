"""Logistic regression for small feature sets where precise coefficients are required.

Spark ML's quasi-Newton solver takes dozens of iterations and is accurate to about seven digits. With
few features, a single aggregation yields the exact gradient and Hessian, so Newton's method converges
to machine precision in about six iterations.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-6


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label: str, penalty: float = 1.0
) -> dict[str, float]:
    """Fit an L2-regularised logistic regression and return its coefficients.

    Minimises the total log loss plus ``penalty / 2`` times the sum of squared coefficients, excluding
    the intercept. ``label`` must be a boolean column. If either class is missing there is no optimum and
    the result is empty. ``examples`` is scanned once per iteration, so it should be materialized.
    """
    row_count, positive_count = examples.agg(F.count("*"), F.count_if(label)).first()
    if not 0 < positive_count < row_count:
        return {}
    terms = [INTERCEPT, *feature_cols]
    term_exprs = ["1D", *feature_cols]
    gradient_sql = ", ".join(
        f"sum((_chance - int({label})) * {expr})" for expr in term_exprs
    )
    hessian_sql = ", ".join(
        f"sum(_chance * (1 - _chance) * {min(a, b)} * {max(a, b)})"
        for a in term_exprs
        for b in term_exprs
    )
    loss_sql = (
        f"sum(greatest(_odds, 0) + log1p(exp(-abs(_odds))) - int({label}) * _odds)"
    )
    ridge = np.diag([0.0] + [penalty] * len(feature_cols))

    best_coefs = np.array(
        [np.log(positive_count / (row_count - positive_count))]
        + [0.0] * len(feature_cols)
    )
    best_loss, step = np.inf, np.zeros(len(terms))
    for _ in range(_MAX_ITERATIONS):
        trial_coefs = best_coefs - step
        sums = (
            examples.withColumn(
                "_odds", log_odds(dict(zip(terms, trial_coefs.tolist(), strict=True)))
            )
            .selectExpr("*", "1 / (1 + exp(-_odds)) AS _chance")
            .selectExpr(
                f"{loss_sql} AS loss",
                f"array({gradient_sql}) AS gradient",
                f"array({hessian_sql}) AS curvature",
            )
            .first()
        )
        trial_loss = sums.loss + trial_coefs @ ridge @ trial_coefs / 2
        if trial_loss > best_loss * (1 + 1e-9):
            step /= 2
            continue
        best_coefs, best_loss = trial_coefs, trial_loss
        step = np.linalg.solve(
            np.reshape(sums.curvature, ridge.shape) + ridge,
            sums.gradient + ridge @ best_coefs,
        )
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return dict(zip(terms, (best_coefs - step).tolist(), strict=True))
    raise RuntimeError(
        f"the model of {label} did not converge in {_MAX_ITERATIONS} passes"
    )


def log_odds(coefficients: Mapping[str, float]) -> Column:
    """Return a fitted model's linear predictor, or 0 (probability 0.5) if there are no coefficients."""
    products = (
        f"{value!r}D" if term == INTERCEPT else f"{value!r}D * {term}"
        for term, value in coefficients.items()
    )
    return F.expr(" + ".join(products) or "0D")
