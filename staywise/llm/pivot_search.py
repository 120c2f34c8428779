"""Exact top-k inner-product search with a pivot-distance index (Jagadish et al., "iDistance", 2005).

An extra coordinate lifts all vectors onto a sphere, where a higher inner product means a shorter distance
(Bachrach et al., 2014). Each vector is keyed by its nearest pivot and its distance from it, and a range
of that key is an *annulus*. By the triangle inequality, the distance from a query to an annulus gives an
upper bound on the scores of its vectors. Each query probes the annuli in descending order of upper bound,
in rounds of increasing size, and stops once its k-th best score exceeds every remaining bound.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.llm.batches import sizes_to_offsets, concat_ranges
from staywise.llm.corpus import bounded_sample, read_corpus
from staywise.operators.rows import literal_table
from staywise.session import get_shuffle_partitions
from staywise.sources.scratch import materialize

MAX_PIVOTS = 1024

_RINGS_PER_PIVOT = 4
_KMEANS_ITERATIONS = 8
_FIRST_SWEEP, _SWEEP_GROWTH = 2, 8
_VECTOR_BATCH_SIZE = 256

# Upper bounds are raised by this fraction of the maximum possible score, well above any rounding error.
_TOLERANCE = 1e-6

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


@dataclass(frozen=True)
class _Geometry:
    """The sphere radius, the pivots, and each pivot's ring boundary distances."""

    radius: float
    pivots: np.ndarray
    ring_edges: np.ndarray

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Lift the vectors onto the sphere and return their distances to each pivot."""
        return _pairwise_distances(_lift_to_sphere(vectors, self.radius), self.pivots)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null, NaN and infinite components become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


class PivotIndex:
    """A pivot-distance index over ``vectors``, which has a ``vec_id`` and an integer array ``vector``.

    Rows with a null id, vector or component are dropped. Ids are deduplicated, keeping the smallest vector.
    Short and empty vectors are zero-padded. Other columns are ignored, and an empty index returns no matches.

    Pivots are fitted on at most ``sample_rows`` vectors, and by default their number grows with the row count.
    Each annulus is hash-partitioned into cells of about ``cell_rows`` rows, even if all its vectors are equal.
    These settings affect performance only.
    """

    def __init__(
        self,
        vectors: DataFrame,
        pivots: int | None = None,
        sample_rows: int = 10_000,
        cell_rows: int = 8192,
    ) -> None:
        cleaned = materialize(_clean_vectors(vectors))
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        count, width, max_norm = cleaned.agg(
            F.count("*"), F.max(F.size("vector")), F.max(F.sqrt(squared_norm))
        ).first()
        sample = (
            bounded_sample(cleaned, F.col("vec_id"), sample_rows)
            .toArrow()
            .sort_by("vec_id")["vector"]
        )
        pivots = min(pivots or math.isqrt(count) // 8 + 1, MAX_PIVOTS)
        self._geometry = geometry = _fit_geometry(
            _to_matrix(sample.combine_chunks(), width or 0), max_norm or 1.0, pivots
        )

        def compute_index_keys(vectors: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [_assign_rings(block, geometry) for block in _blocks(vectors, geometry)]
            )

        index_key = F.arrow_udf(compute_index_keys, "annulus int, distance double")(
            "vector"
        )
        self._entries = materialize(
            cleaned.withColumn("key", index_key).select("vec_id", "vector", "key.*")
        )
        annulus_stats = (
            F.min("distance"),
            F.max("distance"),
            F.ceil(F.count("*") / cell_rows),
        )
        self._annuli = sorted(
            self._entries.groupBy("annulus").agg(*annulus_stats).collect()
        )

    def top_k(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for each query's ``k`` highest inner products, or all if fewer.

        ``queries`` has the same schema and cleaning rules as the indexed table. A query never matches its own id,
        and ties go to the smaller id. Scores are exact, but clamped to the signed 64-bit range.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = queries.sparkSession
        results = literal_table(spark, [], _RESULT_SCHEMA)
        if not self._annuli:
            return results
        cell_counts = [(annulus, n_cells) for annulus, _, _, n_cells in self._annuli]
        cells = F.broadcast(
            literal_table(spark, cell_counts, "annulus int, cells bigint")
        )
        entries = self._entries.join(cells, "annulus").withColumn(
            "part", F.pmod(F.xxhash64("vec_id"), "cells")
        )
        active_queries = _clean_vectors(queries)
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

        start, stop = 0, _FIRST_SWEEP
        while start < len(self._annuli):
            min_scores = (
                results.filter(F.col("rank") == k)
                .select("query_id", "score")
                .toDF("vec_id", "floor")
            )
            bounded_queries = active_queries.select("vec_id", "vector").join(
                min_scores, "vec_id", "left"
            )
            # Upper bounds only decrease and k-th scores only increase, so a query with nothing to probe is complete.
            active_queries = materialize(
                self._routes(bounded_queries, slice(start, stop))
            ).filter("size(route) > 0")
            if active_queries.isEmpty():
                break
            probes = active_queries.withColumn("annulus", F.explode("route")).join(
                cells, "annulus"
            )
            candidates = _search(
                entries,
                probes.withColumn(
                    "part", F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
                ),
                k,
            )
            ranked = (
                results.drop("rank")
                .union(candidates)
                .withColumn("rank", F.row_number().over(rank_window))
            )
            results = materialize(
                ranked.filter(F.col("rank") <= k).select(*results.columns)
            )
            start, stop = stop, stop * _SWEEP_GROWTH
        return results

    def _routes(self, queries: DataFrame, probe_range: slice) -> DataFrame:
        """Add ``route``: the annuli in ``probe_range`` whose upper bound is at least the query's ``floor``, if set."""
        geometry = self._geometry
        annuli = np.array(self._annuli)

        def select_annuli(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            score_blocks = np.split(
                min_scores.to_numpy(),
                range(_VECTOR_BATCH_SIZE, len(min_scores), _VECTOR_BATCH_SIZE),
            )
            blocks = zip(_blocks(vectors, geometry), score_blocks, strict=True)
            return pa.concat_arrays(
                [_route(*block, geometry, annuli, probe_range) for block in blocks]
            )

        min_score = F.coalesce(F.col("floor").cast("double"), F.lit(-math.inf))
        return queries.withColumn(
            "route", F.arrow_udf(select_annuli, "array<int>")("vector", min_score)
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    # Applying this null check as an input filter would make Spark evaluate a derived vector twice.
    valid_vector = F.when(F.forall("vector", F.isnotnull), F.col("vector"))
    by_id = vectors.groupBy(F.col("vec_id").cast("bigint"))
    return by_id.agg(F.min(valid_vector).cast("array<bigint>").alias("vector")).dropna()


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(width, sizes.max(initial=0))), np.int64)
    matrix[np.repeat(np.arange(len(vectors)), sizes), concat_ranges(sizes)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :width]


def _blocks(vectors: pa.ListArray, geometry: _Geometry) -> Iterator[np.ndarray]:
    for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
        yield _to_matrix(
            vectors.slice(start, _VECTOR_BATCH_SIZE), geometry.pivots.shape[1] - 1
        ).astype(float)


def _lift_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(radius**2 - (vectors**2).sum(axis=1), 0))]
    )


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_geometry(sample: np.ndarray, radius: float, n_pivots: int) -> _Geometry:
    """Fit pivots with k-means and split each pivot's vectors into rings by distance quantile."""
    points = _lift_to_sphere(
        sample.astype(float) if len(sample) else np.zeros((1, sample.shape[1])), radius
    )
    pivots = np.random.default_rng(0).permutation(np.unique(points, axis=0))[:n_pivots]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _pairwise_distances(points, pivots).argmin(axis=1)
        clusters = [points[labels == label] for label in np.unique(labels)]
        pivots = np.array([cluster.mean(axis=0) for cluster in clusters])
    cluster_dists = [
        np.linalg.norm(cluster - pivot, axis=1)
        for cluster, pivot in zip(clusters, pivots, strict=True)
    ]
    ring_edges = np.array(
        [
            np.quantile(dists, np.arange(1, _RINGS_PER_PIVOT) / _RINGS_PER_PIVOT)
            for dists in cluster_dists
        ]
    )
    return _Geometry(radius, pivots, ring_edges)


def _assign_rings(vectors: np.ndarray, geometry: _Geometry) -> pa.Array:
    distances = geometry.distances(vectors)
    pivot = distances.argmin(axis=1)
    distance = distances.min(axis=1)
    ring = (distance[:, None] > geometry.ring_edges[pivot]).sum(axis=1)
    return pa.StructArray.from_arrays(
        [(pivot * _RINGS_PER_PIVOT + ring).astype(np.int32), distance],
        ["annulus", "distance"],
    )


def _route(
    queries: np.ndarray,
    min_scores: np.ndarray,
    geometry: _Geometry,
    annuli: np.ndarray,
    probe_range: slice,
) -> pa.Array:
    annulus_ids = annuli[:, 0].astype(np.int32)
    inner_radii = annuli[:, 1]
    outer_radii = annuli[:, 2]
    # Scaling a query onto the sphere preserves its ranking and makes the score a function of distance.
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    pivot_dists = geometry.distances(queries * geometry.radius / np.maximum(norms, 1))[
        :, annulus_ids // _RINGS_PER_PIVOT
    ]
    min_dists = np.maximum(
        np.maximum(inner_radii - pivot_dists, pivot_dists - outer_radii), 0
    )
    upper_bounds = (
        norms
        * geometry.radius
        * (1 + _TOLERANCE - (min_dists / geometry.radius) ** 2 / 2)
    )
    order = np.lexsort((pivot_dists, min_dists))[:, probe_range]
    should_probe = (
        np.take_along_axis(upper_bounds, order, axis=1) >= min_scores[:, None]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(should_probe.sum(axis=1)), annulus_ids[order][should_probe]
    )


def _search(entries: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """Return ``query_id, vec_id, score`` for each probed cell's top entries that score at least the query's ``floor``."""
    cell = (F.shiftleft(F.col("annulus").cast("bigint"), 32) + F.col("part")).alias(
        "cell"
    )
    min_score = F.coalesce("floor", F.lit(-(1 << 63)))
    rows = entries.select(
        cell, F.lit(False).alias("asks"), "vec_id", "vector", F.lit(0).alias("floor")
    ).union(visits.select(cell, F.lit(True), "vec_id", "vector", min_score))
    ordered = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "cell"
    ).sortWithinPartitions("cell", "asks", "vec_id")
    return ordered.mapInArrow(
        partial(_search_cells, k=k), "query_id bigint, vec_id bigint, score bigint"
    )


def _search_cells(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer one cell's entries at a time and score its queries against them batch by batch."""
    for (_, is_query), group in groupby(_split_batches_by_key(batches), itemgetter(0)):
        if not is_query:
            cell = pa.concat_batches([chunk for _, chunk in group])
            width = pc.max(pc.list_value_length(cell["vector"])).as_py()
            ids = cell["vec_id"].to_numpy()
            vectors = _to_matrix(cell["vector"], width)
            continue
        for _, query_batch in group:
            scores = _inner_products(_to_matrix(query_batch["vector"], width), vectors)
            query_ids = query_batch["vec_id"].to_numpy()
            is_candidate = (scores >= query_batch["floor"].to_numpy()[:, None]) & (
                ids != query_ids[:, None]
            )
            exceeds_k = is_candidate.sum(axis=1) > k
            is_candidate[exceeds_k] &= _highest(scores[exceeds_k], k + 1)
            query, entry = np.nonzero(is_candidate)
            yield pa.record_batch(
                {
                    "query_id": query_ids[query],
                    "vec_id": ids[entry],
                    "score": scores[query, entry],
                }
            )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        cell_ids = batch["cell"].to_numpy()
        is_query = batch["asks"].to_numpy(zero_copy_only=False)
        is_boundary = (cell_ids != np.roll(cell_ids, 1)) | (
            is_query != np.roll(is_query, 1)
        )
        is_boundary[::_VECTOR_BATCH_SIZE] = True
        for start, stop in pairwise(
            [*np.flatnonzero(is_boundary).tolist(), len(batch)]
        ):
            yield (cell_ids[start], is_query[start]), batch[start:stop]


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products using the fastest dtype that cannot overflow."""
    left = queries.astype(float)
    right = vectors.astype(float)
    magnitude_bound = np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0)
    if magnitude_bound < 2**52:
        return (left @ right.T).astype(np.int64)
    if magnitude_bound < 2**62:
        return queries @ vectors.T
    return np.clip(
        queries.astype(object) @ vectors.astype(object).T, -(2**63), 2**63 - 1
    ).astype(np.int64)


def _highest(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of each row's ``count`` highest scores, breaking ties by lowest column index."""
    cutoff_index = max(scores.shape[1] - count, 0)
    cutoff = np.partition(scores, cutoff_index, axis=1)[:, [cutoff_index]]
    above, tied = scores > cutoff, scores == cutoff
    return above | tied & (
        tied.cumsum(axis=1) <= count - above.sum(axis=1, keepdims=True)
    )


def run_nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Quantize embeddings to steps of 1/64 and find the top ``k`` matches for ids divisible by ``query_every``."""
    vectors = read_corpus(spark, data_dir, "embeddings").withColumn(
        "vector", quantize(F.col("embedding"), 64)
    )
    return PivotIndex(vectors).top_k(
        vectors.filter(F.col("vec_id") % query_every == 0), k
    )
