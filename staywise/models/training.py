"""Shared training utilities for the supervised models."""

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.sources.files import write_table

log = logging.getLogger(__name__)


def log_transform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``ln(1 + x)`` to long-tailed columns, clipping negative values to 0."""
    return df.withColumns(
        {name: F.log1p(F.greatest(name, F.lit(0))) for name in columns}
    )


def fit(
    estimator: Estimator, examples: DataFrame, feature_cols: Sequence[str], label: str
) -> PipelineModel:
    """Fit a pipeline on ``feature_cols``. If ``examples`` is empty, the model always predicts 0."""
    examples = examples.withColumn("label", F.col(label).cast("double"))
    if examples.isEmpty():
        log.warning("there are no past outcomes to learn %s from", label)
        examples = examples.sparkSession.range(1).select(
            *(F.lit(0.0).alias(name) for name in (*feature_cols, "label"))
        )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(examples)


def report(metrics: DataFrame, path: str) -> None:
    """Write and log a single row of model evaluation metrics."""
    log.info("%s: %s", path, write_table(metrics, path).first().asDict())
