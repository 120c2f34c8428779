"""Build training batches with minimal padding for a given number of length buckets.

Documents are split into sequences, and dynamic programming over the sequence length histogram
chooses the lengths to pad to. Each bucket's sequences are then shuffled and assigned to batches,
filling each batch up to the token budget.
"""

from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.byte_bpe import TOKEN_WIDTH, ByteBpe, encode_texts
from staywise.llm.corpus import read_corpus
from staywise.operators.rows import literal_table
from staywise.operators.windows import with_global_row_number
from staywise.sources.scratch import materialize


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending padded lengths that minimize the total padding."""
    lengths = [0, *sorted(histogram)]
    cum_counts = [0, *accumulate(histogram[length] for length in lengths[1:])]
    costs = [length * count for length, count in zip(lengths, cum_counts, strict=True)]
    backpointers = []
    for _ in range(min(buckets, len(histogram)) - 1):
        costs, starts = _add_bucket(costs, lengths, cum_counts)
        backpointers.append(starts)
    ends = [len(histogram)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return sorted({lengths[end] for end in ends if end})


def _add_bucket(
    costs: list[int], lengths: list[int], cum_counts: list[int]
) -> tuple[list[int], list[int]]:
    """Given one more bucket, return each prefix's minimum padded token count and the start of its last bucket.

    Uses the convex hull trick: each start's cost is linear in the padded length, so the optima form a lower envelope.
    """

    def compute_cost(start: int, end: int) -> int:
        return costs[start] + lengths[end] * (cum_counts[end] - cum_counts[start])

    def is_dominated(left: int, middle: int, right: int) -> bool:
        left_delta = costs[middle] - costs[left]
        right_delta = costs[right] - costs[middle]
        return left_delta * (cum_counts[right] - cum_counts[middle]) >= right_delta * (
            cum_counts[middle] - cum_counts[left]
        )

    envelope, starts = deque([0]), [0]
    for end in range(1, len(lengths)):
        while len(envelope) > 1 and compute_cost(envelope[1], end) <= compute_cost(
            envelope[0], end
        ):
            envelope.popleft()
        starts.append(envelope[0])
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], end):
            envelope.pop()
        envelope.append(end)
    return [compute_cost(start, end) for end, start in enumerate(starts)], starts


def pack_batches(
    documents: DataFrame,
    max_length: int = 8192,
    buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Pack all document tokens into batches of at most ``token_budget`` tokens, including padding.

    ``documents`` has ``doc_id`` and either ``token_bytes`` from ``encode_to_bytes`` or, for planning only,
    ``n_tokens``. Returns one row per sequence: ``doc_id``, ``token_start``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id``, ``slot`` and, if supplied, ``token_bytes``. Numbering is zero-based and
    contiguous, and only a bucket's last batch can be partial.

    A document longer than ``max_length`` is split into several sequences. One with null or no tokens becomes a
    sequence of length 0. Null ids and duplicate rows are packed normally, and ties are broken by a hash seeded
    with ``seed``. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "max_length must be from 1 to token_budget, and buckets at least 1"
        )
    sequences = materialize(_split_into_sequences(documents, max_length))
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bucket_plan = literal_table(
        documents.sparkSession,
        _plan_buckets(histogram, optimal_boundaries(histogram, buckets), token_budget),
        "n_tokens int, bucket int, padded_length int, rows bigint, first_position bigint, first_batch bigint",
    )
    bucketed = sequences.join(F.broadcast(bucket_plan), "n_tokens")
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "token_start", "n_tokens")
    index_in_bucket = F.col("position") - F.col("first_position")
    return with_global_row_number(bucketed, ["bucket", sort_hash]).select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        "padded_length",
        (
            F.col("first_batch")
            + F.call_function("div", index_in_bucket, F.col("rows"))
        ).alias("batch_id"),
        (index_in_bucket % F.col("rows")).cast("int").alias("slot"),
        *sequences.columns[3:],
    )


def _split_into_sequences(documents: DataFrame, max_length: int) -> DataFrame:
    has_tokens = "token_bytes" in documents.columns
    raw_count = (
        F.length("token_bytes") / TOKEN_WIDTH if has_tokens else F.col("n_tokens")
    )
    token_count = F.greatest(raw_count.cast("bigint"), F.lit(0))

    def build_sequence(start: Column) -> Column:
        fields = [
            start.alias("token_start"),
            F.least(token_count - start, F.lit(max_length))
            .cast("int")
            .alias("n_tokens"),
        ]
        tokens = F.substring(
            "token_bytes",
            (start * TOKEN_WIDTH + 1).cast("int"),
            max_length * TOKEN_WIDTH,
        )
        return (
            F.struct(*fields, tokens.alias("token_bytes"))
            if has_tokens
            else F.struct(*fields)
        )

    starts = F.sequence(
        F.lit(0), F.greatest(token_count - 1, F.lit(0)), F.lit(max_length)
    )
    return documents.select(
        "doc_id", F.inline_outer(F.transform(starts, build_sequence))
    )


def _plan_buckets(
    histogram: Mapping[int, int], boundaries: list[int], token_budget: int
) -> list[tuple]:
    """Map each length to its bucket and that bucket's padded length, batch size, first position and first batch id."""
    bucket_by_length = {length: bisect_left(boundaries, length) for length in histogram}
    bucket_sizes = Counter()
    for length, count in histogram.items():
        bucket_sizes[bucket_by_length[length]] += count
    buckets, first_position, first_batch = [], 1, 0
    for bucket, padded_length in enumerate(boundaries):
        batch_size = token_budget // max(padded_length, 1)
        buckets.append((bucket, padded_length, batch_size, first_position, first_batch))
        first_position += bucket_sizes[bucket]
        first_batch += -(-bucket_sizes[bucket] // batch_size)
    return [(length, *buckets[bucket]) for length, bucket in bucket_by_length.items()]


def build_padded_batches(packed: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per ``batch_id``, with ``doc_ids``, ``lengths`` and padded ``token_bytes`` ordered by slot."""
    tokens = F.coalesce("token_bytes", F.lit(b""))
    pad_token = F.lit(pad_id.to_bytes(TOKEN_WIDTH, "little"))
    padded = F.rpad(tokens, F.col("padded_length") * TOKEN_WIDTH, pad_token).alias(
        "padded"
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", padded))
    )
    batches = packed.groupBy("batch_id").agg(sorted_rows.alias("rows"))
    return batches.select(
        "batch_id", "rows.doc_id", "rows.n_tokens", "rows.padded"
    ).toDF("batch_id", "doc_ids", "lengths", "token_bytes")


def run_length_bucket_batches(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Tokenize every document and assign its sequences to batches with minimal padding."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(documents, ByteBpe.from_file(ranks_file))
    return pack_batches(encoded.select("doc_id", F.size("token_ids").alias("n_tokens")))
