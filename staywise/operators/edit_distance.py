"""Nearest-neighbour search by edit distance, using blocking to avoid all-pairs comparison.

If a text is split into k + 1 segments, any text within k edits contains one of them unchanged at nearly
the same position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Texts are therefore compared only within
blocks that share a segment. A frequent segment, such as "holdings ltd", produces an oversized block.
Matching texts are still within k edits once that segment is removed, so the remaining text is split
recursively until the blocks are small. Blocking never drops a true match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.operators.rows import union_tables
from staywise.operators.skew import join_group_aggregates
from staywise.sources.scratch import materialize

# A block is split further while it would need more than this many comparisons per text.
MAX_COMPARISONS = 64


def find_nearest_texts(
    texts: DataFrame, max_edits: int, max_comparisons: int = MAX_COMPARISONS
) -> DataFrame:
    """Return ``id, match_id, edits`` for each text with a match within ``max_edits`` in the same scope.

    ``texts`` must have non-null ``id, scope, text`` columns, with each text unique within its scope. The
    match with the fewest edits is chosen, with ties broken by lowest ID. The threshold increases one edit
    at a time and only for unmatched texts, which keeps dense clusters such as numbered names cheap.
    """
    singletons = (
        texts.groupBy("scope")
        .agg(F.min("id").alias("id"), F.count("*").alias("texts"))
        .filter("texts = 1")
    )
    unmatched = texts = materialize(texts.join(singletons, "id", "left_anti"))
    match_dfs = []
    for edits in range(1, max_edits + 1):
        pairs = _find_close_pairs(unmatched, texts, edits, max_comparisons)
        matches = pairs.groupBy("id").agg(
            F.min("match_id").alias("match_id"), F.lit(edits).alias("edits")
        )
        if edits < max_edits:
            matches = materialize(matches)
            unmatched = unmatched.join(matches, "id", "left_anti")
        match_dfs.append(matches)
    return union_tables(match_dfs)


def _find_close_pairs(
    probes: DataFrame, targets: DataFrame, edits: int, max_comparisons: int
) -> DataFrame:
    # Emit each probe once per possible `surplus`: its length minus the match's length, in code points.
    length_diff = F.explode(F.sequence(F.lit(-edits), F.lit(edits)))
    entries = union_tables(
        [
            probes.select(
                "*", F.lit(True).alias("is_probe"), length_diff.alias("surplus")
            ),
            targets.select(
                "*", F.lit(False).alias("is_probe"), F.lit(0).alias("surplus")
            ),
        ]
    ).withColumns({"block": F.xxhash64("scope"), "rest": F.col("text")})

    final_blocks = []
    while not final_blocks or not entries.isEmpty():
        blocked = materialize(
            _filter_candidate_blocks(
                _split_blocks_by_segment(entries, edits), edits, max_comparisons
            )
        )
        final_blocks.append(blocked.filter("NOT crowded"))
        entries = blocked.filter("crowded").drop("crowded")

    block_entries = union_tables(final_blocks)
    candidates = block_entries.filter("NOT is_probe").selectExpr(
        "block", "scope", "id AS match_id", "text AS match"
    )
    pairs = block_entries.filter("is_probe").join(candidates, ["block", "scope"])
    return pairs.filter(
        (F.col("id") != F.col("match_id"))
        & (F.levenshtein("text", "match", edits) >= 0)
    )


def _split_blocks_by_segment(entries: DataFrame, edits: int) -> DataFrame:
    """Assign each entry to one sub-block per candidate segment and remove that segment from ``rest``.

    Every match has an unchanged segment i with at most i edits before it and ``edits - i`` after it,
    which bounds the segment's shift in the probe.
    """
    segment = F.col("segment")
    shift = F.col("shift")
    rest = F.col("rest")
    max_shift = F.when(F.col("is_probe"), segment).otherwise(0)
    length = F.length(rest) - F.col("surplus")
    start = (segment * length / (edits + 1)).cast("int") + shift
    end = ((segment + 1) * length / (edits + 1)).cast("int") + shift
    return (
        entries.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(edits))))
        .withColumn("shift", F.explode(F.sequence(-max_shift, max_shift)))
        .filter(F.abs(F.col("surplus") - shift) <= edits - segment)
        .filter((length >= 0) & (start >= 0) & (end <= F.length(rest)))
        .withColumns(
            {
                "block": F.xxhash64(
                    "block", length, segment, F.substring(rest, start + 1, end - start)
                ),
                "rest": F.concat(F.left(rest, start), F.substr(rest, end + 1)),
            }
        )
        .drop("segment", "shift")
    )


def _filter_candidate_blocks(
    entries: DataFrame, edits: int, max_comparisons: int
) -> DataFrame:
    """Keep blocks containing a probe and a different target, and flag those that need further splitting."""
    probe_count = F.count_if("is_probe")
    target_count = F.count_if(~F.col("is_probe"))
    is_splittable = F.max(F.length("rest") - F.col("surplus")) > edits
    blocks = entries.groupBy("block").agg(
        ((probe_count > 0) & (target_count > 0) & (F.min("id") < F.max("id"))).alias(
            "shared"
        ),
        (
            is_splittable
            & (
                probe_count.cast("double") * target_count
                > (probe_count + target_count) * max_comparisons
            )
        ).alias("crowded"),
    )
    return join_group_aggregates(
        entries, blocks.filter("shared").drop("shared"), ["block"]
    )
