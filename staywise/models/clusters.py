"""K-means engagement clusters based on the volume, regularity and breadth of usage."""

from operator import attrgetter

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.arithmetic import coalesce_zero
from staywise.functions.text import null_if_empty
from staywise.plans.activity.log import with_customer, with_time
from staywise.sources.files import write_table
from staywise.sources.scratch import materialize, resolve_output_folder
from staywise.sources.snapshot import read_validated_tables

MEASURES = ("sessions", "active_days", "features")


def usage_measures(logs: DataFrame) -> DataFrame:
    """Count each customer's sessions, distinct active days and distinct features."""
    return (
        with_time(with_customer(logs))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct("event_date").alias("active_days"),
            F.count_distinct(null_if_empty("event_type")).alias("features"),
        )
    )


def fit_clusters(measures: DataFrame, k: int = 3, seed: int = 1) -> DataFrame:
    """Fit k-means and return one row with the ``means`` and ``deviations`` of the log measures, and the ``centres``.

    Centres are sorted by ascending mean sessions. Customers with identical measures form one weighted point.
    """
    moments = measures.agg(
        F.array(*(F.avg(F.log1p(name)) for name in MEASURES)).alias("means"),
        F.array(*(F.stddev_pop(F.log1p(name)) for name in MEASURES)).alias(
            "deviations"
        ),
    ).first()
    scaling_cols = {
        name: F.lit(values).cast("array<double>")
        for name, values in moments.asDict().items()
    }
    weighted_measures = measures.groupBy(*MEASURES).count().withColumns(scaling_cols)
    centres = _fit_centres(
        materialize(
            weighted_measures.withColumn(
                "point", array_to_vector(_standardise_measures())
            )
        ),
        k,
        seed,
    )
    centres_col = F.array(*(F.lit(centre.tolist()) for centre in centres)).cast(
        "array<array<double>>"
    )
    return (
        measures.sparkSession.range(1, numPartitions=1)
        .withColumns({**scaling_cols, "centres": centres_col})
        .drop("id")
    )


def _fit_centres(points: DataFrame, k: int, seed: int) -> list[np.ndarray]:
    first_rows = points.take(k + 1)
    if len(first_rows) <= k:
        return [
            row.point.toArray()
            for row in sorted(first_rows, key=attrgetter("sessions"))
        ]
    # The default k-means|| initialisation favours outliers and would give one huge customer its own cluster.
    kmeans = KMeans(
        k=k,
        seed=seed,
        initMode="random",
        maxIter=100,
        tol=1e-3,
        featuresCol="point",
        weightCol="count",
    )
    model = kmeans.fit(points)
    mean_sessions = F.sum(F.col("sessions") * F.col("count")) / F.sum("count")
    clusters = (
        model.transform(points)
        .groupBy("prediction")
        .agg(mean_sessions.alias("sessions"))
        .collect()
    )
    return [
        model.clusterCenters()[row.prediction]
        for row in sorted(clusters, key=attrgetter("sessions"))
    ]


def assign_clusters(measures: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``cluster``, the 1-based index of the nearest centre in the saved model."""
    distances = F.transform(
        "centres",
        lambda centre: F.aggregate(
            F.zip_with(centre, _standardise_measures(), lambda a, b: (a - b) ** 2),
            F.lit(0.0),
            lambda acc, x: acc + x,
        ),
    )
    return (
        measures.withColumn("model", model.select(F.struct("*")).scalar())
        .select(*measures.columns, "model.*")
        .withColumn("distances", distances)
        .select(
            *measures.columns,
            F.array_position("distances", F.array_min("distances"))
            .cast("int")
            .alias("cluster"),
        )
    )


def _standardise_measures() -> Column:
    return F.array(
        *(
            coalesce_zero(
                F.try_divide(F.log1p(name) - F.col("means")[i], F.col("deviations")[i])
            )
            for i, name in enumerate(MEASURES)
        )
    )


def run_engagement_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit three engagement clusters, save the model for new customers and assign the current ones."""
    measures = materialize(
        usage_measures(*read_validated_tables(spark, data_dir, "user_activity_logs"))
    )
    model = write_table(
        fit_clusters(measures),
        f"{resolve_output_folder(spark, output_dir)}/cluster_model",
    )
    return assign_clusters(measures, model)
