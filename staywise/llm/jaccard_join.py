"""Exact Jaccard similarity self-join on word shingles, using prefix filtering over token combinations.

1. The first pass counts all shingles in a fixed number of counters and hashes each document's shingle
   set. Identical sets are deduplicated into a single *node*.
2. The second pass indexes the prefixes (:mod:`staywise.llm.prefixes`) and keeps the shared signatures.
3. Nodes that share signatures are grouped into *tiles* of bounded size, so candidate pairs are never
   materialized as rows. A bitmap sketch of about one bit per shingle prunes most pairs (Sandes et al.,
   "Bitmap filter", 2020), and only the remaining nodes are verified against their texts.

Clustering can skip pairs that are already connected. The nodes of a high-frequency signature are therefore
first verified against its most central node (the *hub*), so a group of near-duplicates of any size takes
linear work. Shingles are compared by their length and a 54-bit hash.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from staywise.llm.batches import as_bytes, limit_arrow_batch_size, map_rows, slice_texts
from staywise.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    materialize_rows,
    read_corpus,
)
from staywise.llm.prefixes import (
    counter_indices,
    frequency_bands,
    prefix_signatures,
    shingle_sets,
)
from staywise.llm.repeated_keys import find_duplicate_key_records
from staywise.operators.components import connected_components
from staywise.operators.rows import union_tables
from staywise.operators.skew import join_group_aggregates
from staywise.session import get_shuffle_partitions
from staywise.sources.scratch import materialize

_COUNTER_STRIPES = 64

# Each first-pass row describes either a document or one stripe of the counters.
_PROFILE_SCHEMA = pa.schema(
    {"id": pa.int64(), "version": pa.int32(), "doc_id": pa.int64()}
    | {"size": pa.int64(), "digest": pa.binary(), "sketch": pa.binary()}
    | {"stripe": pa.int32(), "counts": pa.binary()}
)

# Per-node overhead, in shingles, so that the block size limit also bounds a block's row count.
_NODE_WEIGHT = 100

# Each signature has one posting list per size class. Size classes grow by at least this factor.
_MIN_SIZE_CLASS_RATIO = 1.1


class JaccardJoin:
    """Find pairs of documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle set holds the distinct ``shingle_words``-word n-grams of the full, untruncated text, with A to Z
    lowercased; a shorter text is a single shingle. A null text or one without words has an empty set and matches
    nothing. Duplicate rows are treated as the same document. Rows with a null ``doc_id`` are matched but never
    supply a cluster id, and different texts with the same id are separate documents. Other columns are ignored,
    and empty input produces empty results.

    ``counters`` (a power of two), ``block_shingles`` and ``crowded_nodes`` affect performance only.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        counters: int = 1 << 20,
        block_shingles: int = 100_000,
        crowded_nodes: int = 64,
    ) -> None:
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words at least 1"
            )
        if counters < _COUNTER_STRIPES or counters.bit_count() != 1:
            raise ValueError(
                f"counters must be a power of two, {_COUNTER_STRIPES} or more"
            )
        self._documents = documents
        self._width = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._block_shingles = block_shingles
        self._crowded_nodes = crowded_nodes

        limit_arrow_batch_size(documents.sparkSession)
        texts = documents.select(
            *document_key_columns(), "text", F.col("doc_id").cast("bigint")
        )
        self._rows, bands = self._profile(texts, counters)
        prefix_length = F.col("size") * float(2 * (1 - self._threshold)) + 1
        self._expected_postings = self._rows.agg(F.sum(prefix_length)).first()[0] or 0
        self._nodes = self._store(
            self._rows.groupBy("digest", "size", "sketch")
            .agg(
                F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
                F.min("doc_id").alias("lowest_id"),
            )
            .select(
                "digest",
                "size",
                "sketch",
                "first.*",
                "lowest_id",
                F.monotonically_increasing_id().alias("node"),
            )
        )
        self._crowded, self._sparse = self._index(texts.drop("doc_id"), bands)

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its cluster) for every row."""
        components = self._components()
        component_ids = components.groupBy("component").agg(
            F.min("lowest_id").alias("component_id")
        )
        labelled = join_group_aggregates(
            components, component_ids, ["component"]
        ).select("digest", "component_id")
        return self._rows.join(labelled, "digest").select(
            "doc_id", F.col("size").alias("n_shingles"), "component_id"
        )

    def representatives(self) -> DataFrame:
        """Return one row per cluster: its first document, with all columns."""
        first_keys = (
            self._components()
            .groupBy("component")
            .agg(F.min(F.struct(*DOCUMENT_KEY)).alias("first"))
        )
        rows = self._documents.select(
            *document_key_columns(), F.struct("*").alias("row")
        )
        return (
            rows.join(first_keys.select("first.*"), DOCUMENT_KEY, "left_semi")
            .dropDuplicates(DOCUMENT_KEY)
            .select("row.*")
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id`` and ``set_id`` (the smallest id with the same shingle set) for every row."""
        return self._rows.join(self._nodes, "digest").select(
            "doc_id", F.col("lowest_id").alias("set_id")
        )

    def links(self) -> DataFrame:
        """Return every similar pair of distinct sets: ``set_a``, the later ``set_b`` and their ``jaccard``.

        Unlike :meth:`classes`, the output is quadratic in the size of a near-duplicate group.
        """
        tiles = self._tiles(
            union_tables(
                [self._sparse, self._crowded.withColumnRenamed("hub", "family")]
            )
        )
        edges = self._verify(tiles, self._texts_of(tiles), every_link=True).distinct()
        for side in ("a", "b"):
            sets = self._nodes.select(
                F.col("node").alias(side),
                F.struct(*DOCUMENT_KEY, "lowest_id").alias(f"set_{side}"),
            )
            edges = edges.join(sets, side)
        earlier_id = F.least("set_a", "set_b")["lowest_id"]
        later_id = F.greatest("set_a", "set_b")["lowest_id"]
        return edges.select(
            earlier_id.alias("set_a"), later_id.alias("set_b"), "jaccard"
        )

    def _store(self, df: DataFrame) -> DataFrame:
        return materialize_rows(df, self._expected_postings)

    def _profile(self, texts: DataFrame, counters: int) -> tuple[DataFrame, np.ndarray]:
        """Compute the size, digest and sketch of each row's shingle set, and the frequency band of each counter."""
        profile = partial(
            _profile_sets,
            width=self._width,
            threshold=self._threshold,
            counters=counters,
        )
        profiled = materialize(
            texts.mapInArrow(profile, from_arrow_schema(_PROFILE_SCHEMA))
        )
        stripes = profiled.where(F.col("stripe").isNotNull()).select("stripe", "counts")
        totals = stripes.repartitionById(_COUNTER_STRIPES, "stripe").mapInArrow(
            _sum_stripe_counts, "stripe int, counts binary"
        )
        counts = np.zeros((_COUNTER_STRIPES, counters // _COUNTER_STRIPES), np.int64)
        for stripe, total in totals.collect():
            counts[stripe] = np.frombuffer(total, np.int64)
        return profiled.where(F.col("stripe").isNull()).drop(
            "stripe", "counts"
        ), frequency_bands(counts.ravel())

    def _index(
        self, texts: DataFrame, bands: np.ndarray
    ) -> tuple[DataFrame, DataFrame]:
        """Build postings: ``key, node, hub`` for high-frequency signatures, ``node, family`` for other shared ones."""
        threshold = self._threshold
        broadcast_bands = texts.sparkSession.sparkContext.broadcast(bands)
        extract = partial(
            _extract_signatures,
            width=self._width,
            bands=broadcast_bands,
            threshold=threshold,
        )
        # A candidate missing `depth` of a node's shingles can only meet the threshold if it is small enough.
        scaled_overlap = (F.col("size") - F.col("depth")) * (
            threshold.numerator + threshold.denominator
        )
        max_match_size = F.floor(scaled_overlap / threshold.numerator) - F.col("size")
        min_match_size = F.ceil(
            F.col("size") * threshold.numerator / threshold.denominator
        )
        # Two nodes are compared in the size class of the smaller one.
        size_ratio = max(float(threshold**-2), _MIN_SIZE_CLASS_RATIO)
        class_bounds = (
            F.floor(F.log(size_ratio, size))
            for size in (min_match_size, F.least("size", max_match_size))
        )
        postings = self._store(
            find_duplicate_key_records(
                texts, extract, ["depth"], self._expected_postings
            )
            .join(self._nodes, DOCUMENT_KEY)
            .withColumn("size_class", F.explode(F.sequence(*class_bounds)))
            .withColumn("key", F.xxhash64("key", "size_class"))
            .select(
                "key", "node", "depth", "size", max_match_size.alias("largest_partner")
            )
        )
        # The hub is the node with the fewest shingles before the signature, typically the original of many copies.
        hub = F.min_by(
            "node", F.shiftleft(F.col("depth").cast("bigint"), 32) + F.hash("node")
        )
        key_stats = postings.groupBy("key").agg(
            F.count("*").alias("nodes"), hub.alias("hub"), F.min("size").alias("least")
        )
        hot_keys = self._store(key_stats.where(F.col("nodes") > self._crowded_nodes))
        key_window = Window.partitionBy("key")
        sparse_postings = postings.join(hot_keys, "key", "left_anti").select(
            "node",
            F.when(
                F.count("*").over(key_window) > 1, F.min("node").over(key_window)
            ).alias("family"),
        )
        hot_postings = postings.join(hot_keys, "key").where("least <= largest_partner")
        return (
            self._store(hot_postings.select("key", "node", "hub")),
            sparse_postings.dropna(),
        )

    def _components(self) -> DataFrame:
        """Label each node with its connected ``component``."""
        tiles = self._tiles(union_tables([self._sparse, self._crowded]))
        texts = self._texts_of(tiles.select("node").union(self._crowded.select("node")))
        edges = self._store(self._verify(tiles, texts, every_link=False))
        if not self._crowded.isEmpty():
            postings = self._store(_with_component(self._crowded.drop("hub"), edges))
            counts_by_key = postings.groupBy("key", "component").count().groupBy("key")
            largest_component = F.max(F.struct("count", "component"))["component"]
            families = self._store(
                counts_by_key.agg(
                    F.when(F.count("*") > 1, largest_component).alias("family")
                ).dropna()
            )
            edges = edges.union(
                self._verify(
                    self._tiles(postings.join(families, "key")), texts, every_link=False
                )
            )
        return self._store(_with_component(self._nodes.drop("sketch"), edges))

    def _tiles(self, postings: DataFrame) -> DataFrame:
        """Return ``tile, node, component`` for nodes that may match their ``hub`` or a node in their ``family``.

        A family groups the signatures with the same leading component, so nodes that share many signatures are
        still compared once. It is split into blocks, and each pair of blocks forms a tile unless both belong to
        that component. Each node is also assigned to the *star* of its most frequent hub, whose blocks are
        compared only with that hub.
        """
        defaults = {"hub": F.lit(None).cast("bigint"), "component": F.col("node")}
        hubs = F.array_distinct(
            F.array(
                F.mode("hub"),
                F.max(F.when(F.col("hub") == F.col("node"), F.col("hub"))),
            )
        )
        members = self._store(
            postings.withColumns(
                {
                    name: value
                    for name, value in defaults.items()
                    if name not in postings.columns
                }
            )
            .groupBy("node")
            .agg(
                F.min("component").alias("component"),
                F.array(F.collect_set("family"), hubs).alias("families"),
            )
            .join(self._nodes, "node")
            .select(
                "node",
                "component",
                "size",
                "sketch",
                F.posexplode("families").alias("is_star", "family"),
            )
            .withColumn("family", F.explode(F.array_compact("family")))
        )
        is_inner = F.col("component") == F.col("family")
        block_counts = members.groupBy("family", "is_star").agg(
            self._blocks(~is_inner).alias("outer"),
            self._blocks(is_inner).alias("inner"),
        )
        n_outer = F.col("outer")
        n_inner = F.col("inner")
        node_hash = F.xxhash64("node")
        paired_blocks = F.sequence(
            F.when((F.col("is_star") == 1) & ~is_inner, n_outer).otherwise(0),
            F.when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1,
        )
        assignments = (
            members.join(
                self._store(block_counts.where("outer + inner > 2")),
                ["family", "is_star"],
                "left",
            )
            .fillna({"outer": 1, "inner": 1})
            .withColumn(
                "block",
                F.when(is_inner, n_outer + F.pmod(node_hash, n_inner)).otherwise(
                    F.pmod(node_hash, n_outer)
                ),
            )
            .withColumn("other", F.explode(paired_blocks))
            .where("block != other")
        )
        tile_id = F.xxhash64(
            "family", "is_star", F.least("block", "other"), F.greatest("block", "other")
        )
        tiles = _partition_by_tile(
            assignments.select(
                tile_id.alias("tile"), "node", "component", "size", "sketch"
            ),
            "size",
        )
        screen = partial(_screen_tiles, threshold=self._threshold)
        return self._store(
            map_rows(tiles, screen, "tile bigint, node bigint, component bigint")
        )

    def _blocks(self, condition: Column) -> Column:
        weight = F.sum(
            F.when(
                condition,
                F.least(F.col("size") + _NODE_WEIGHT, F.lit(self._block_shingles)),
            )
        )
        return F.greatest(F.ceil(weight / self._block_shingles), F.lit(1))

    def _texts_of(self, nodes: DataFrame) -> DataFrame:
        node_keys = self._store(
            self._nodes.join(nodes, "node", "left_semi").select(*DOCUMENT_KEY, "node")
        )
        texts = self._documents.select(*document_key_columns(), "text").join(
            node_keys, DOCUMENT_KEY
        )
        return self._store(
            texts.dropDuplicates(DOCUMENT_KEY).select(
                "node", F.col("text").cast("binary")
            )
        )

    def _verify(
        self, tiles: DataFrame, texts: DataFrame, every_link: bool
    ) -> DataFrame:
        tile_texts = (
            tiles.repartition("node")
            .distinct()
            .join(texts, "node")
            .select("tile", "node", "component", "text")
        )
        verify = partial(
            _verify_tiles,
            width=self._width,
            threshold=self._threshold,
            every_link=every_link,
        )
        return map_rows(
            _partition_by_tile(tile_texts), verify, "a bigint, b bigint, jaccard double"
        )


def _partition_by_tile(rows: DataFrame, *sort_cols: str) -> DataFrame:
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "tile"
    ).sortWithinPartitions("tile", *sort_cols, "node")


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _profile_sets(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction, counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document, followed by one row per stripe of this task's counters."""

    def build_batch(rows: int, **columns: object) -> pa.RecordBatch:
        return pa.record_batch(
            [columns.get(name, [None] * rows) for name in _PROFILE_SCHEMA.names],
            schema=_PROFILE_SCHEMA,
        )

    # A lower threshold allows larger set differences, so sketches need more bits to prune a pair.
    bits_per_shingle = max(math.ceil(5 * (1 - threshold)), 1)
    counts = np.zeros(counters, np.uint32)
    for chunk in (
        batch[rows] for batch in batches for rows in slice_texts(batch["text"])
    ):
        sets = shingle_sets(as_bytes(chunk["text"]), width)
        np.add.at(counts, counter_indices(np.concatenate(sets), counters), np.uint32(1))
        # Empty sets must not match each other, so use the document key as their digest.
        digests = [
            (
                xxhash.xxh3_128_digest(tokens)
                if len(tokens)
                else f"{chunk['id'][i]} {chunk['version'][i]}".encode()
            )
            for i, tokens in enumerate(sets)
        ]
        keys = {name: chunk[name] for name in [*DOCUMENT_KEY, "doc_id"]}
        sketches = [_build_sketch(tokens, bits_per_shingle) for tokens in sets]
        yield build_batch(
            len(chunk),
            **keys,
            size=[len(tokens) for tokens in sets],
            digest=digests,
            sketch=sketches,
        )
    if counts.any():
        stripes = [
            stripe.T.tobytes()
            for stripe in counts.view(np.uint8).reshape(
                _COUNTER_STRIPES, -1, counts.itemsize
            )
        ]
        yield build_batch(
            _COUNTER_STRIPES, stripe=list(range(_COUNTER_STRIPES)), counts=stripes
        )


def _build_sketch(tokens: np.ndarray, bits_per_shingle: int) -> bytes:
    """Build an XOR bitmap. The Hamming distance of two is a lower bound on their sets' symmetric difference."""
    n_bits = 1 << max(len(tokens) * bits_per_shingle, 63).bit_length()
    return np.packbits(
        np.bincount(counter_indices(tokens, n_bits), minlength=n_bits) & 1
    ).tobytes()


def _fold_sketch(sketch: bytes) -> dict[int, int]:
    """Return the sketch and its shorter XOR-folded equivalents, keyed by length in bytes."""
    folded = {len(sketch): int.from_bytes(sketch)}
    size = len(sketch)
    while size := size // 2:
        folded[size] = (folded[2 * size] >> 8 * size) ^ (
            folded[2 * size] & ((1 << 8 * size) - 1)
        )
    return folded


def _sum_stripe_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, byte_planes in zip(
            batch["stripe"].to_pylist(), batch["counts"], strict=True
        ):
            counts = (
                np.frombuffer(byte_planes.as_py(), np.uint8)
                .reshape(4, -1)
                .T.ravel()
                .view(np.uint32)
            )
            totals[stripe] = totals.get(stripe, 0) + counts.astype(np.int64)
    for stripe, total in totals.items():
        yield pa.record_batch(
            {"stripe": pa.array([stripe], pa.int32()), "counts": [total.tobytes()]}
        )


def _extract_signatures(
    texts: list[bytes], width: int, bands: Broadcast, threshold: Fraction
) -> list[np.ndarray]:
    signatures = [
        prefix_signatures(tokens, bands.value, threshold)
        for tokens in shingle_sets(texts, width)
    ]
    keys, depths = zip(*signatures, strict=True)
    text_indices = np.repeat(
        np.arange(len(texts)), [len(text_keys) for text_keys in keys]
    )
    return [text_indices, np.concatenate(keys), np.concatenate(depths)]


def _screen_tiles(rows: Iterator[tuple], threshold: Fraction) -> Iterator[tuple]:
    """Cluster each tile's nodes by the pairs that pass the bitmap filter. Identical clusters share an id across tiles."""
    # The symmetric difference of two similar sets is at most this fraction of their combined size.
    numerator, denominator = ((1 - threshold) / (1 + threshold)).as_integer_ratio()
    for _, tile in groupby(rows, itemgetter(0)):
        _, nodes, components, sizes, sketches = zip(*tile, strict=True)
        folded = [_fold_sketch(sketch) for sketch in sketches]
        cluster_by_row = [[i] for i in range(len(nodes))]
        for i, size in enumerate(sizes):
            for j in range(bisect_left(sizes, math.ceil(threshold * size)), i):
                if (
                    components[j] == components[i]
                    or cluster_by_row[j] is cluster_by_row[i]
                ):
                    continue
                n_bytes = len(sketches[j])
                if (
                    folded[i][n_bytes] ^ folded[j][n_bytes]
                ).bit_count() * denominator <= (size + sizes[j]) * numerator:
                    smaller, larger = sorted(
                        (cluster_by_row[i], cluster_by_row[j]), key=len
                    )
                    larger += smaller
                    for member in smaller:
                        cluster_by_row[member] = larger
        for i, cluster in enumerate(cluster_by_row):
            if len(cluster) > 1 and cluster[0] == i:
                cluster_id = (
                    xxhash.xxh3_64_intdigest(
                        np.sort([nodes[member] for member in cluster])
                    )
                    >> 1
                )
                yield from (
                    (cluster_id, nodes[member], components[member])
                    for member in cluster
                )


def _verify_tiles(
    rows: Iterator[tuple], width: int, threshold: Fraction, every_link: bool
) -> Iterator[tuple]:
    """Yield the similar pairs in each tile: all of them if ``every_link``, otherwise only a spanning forest."""
    for _, tile in groupby(rows, itemgetter(0)):
        _, nodes, components, texts = zip(*tile, strict=True)
        sets = shingle_sets(texts, width)
        sizes = np.array([len(tokens) for tokens in sets])
        bitmaps = _shared_shingle_bits(sets)
        n_shared = np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        labels = np.array(components)
        for i in range(len(nodes) - 1):
            others = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            others = others[
                _meets_jaccard_threshold(
                    np.minimum(n_shared[others], n_shared[i]),
                    sizes[others] + sizes[i],
                    threshold,
                )
            ]
            overlaps = np.bitwise_count(bitmaps[others] & bitmaps[i]).sum(
                axis=1, dtype=np.int64
            )
            is_match = _meets_jaccard_threshold(
                overlaps, sizes[others] + sizes[i], threshold
            )
            for j, overlap in zip(
                others[is_match].tolist(), overlaps[is_match].tolist(), strict=True
            ):
                if labels[j] != labels[i]:
                    yield nodes[i], nodes[j], overlap / (sizes[i] + sizes[j] - overlap)
                    if not every_link:
                        labels[labels == labels[j]] = labels[i]


def _meets_jaccard_threshold(
    overlaps: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlaps * threshold.denominator
        >= (summed_sizes - overlaps) * threshold.numerator
    )


def _shared_shingle_bits(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap row per set, with a bit for each shingle that occurs in at least two sets."""
    _, shingle_ids, set_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = set_counts > 1
    shared_mask = is_shared[shingle_ids]
    row = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])[shared_mask]
    column = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (row, column // 64), np.uint64(1) << (column % 64).astype(np.uint64)
    )
    return bitmaps


def run_similar_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Assign each document to a near-duplicate cluster by exact Jaccard similarity of word shingles."""
    return JaccardJoin(
        read_corpus(spark, data_dir, "documents"), shingle_words, threshold
    ).classes()
