"""Substring deduplication using suffix automata built over reference shards.

Text is streamed through an automaton of earlier corpus text, and maximal matches of at least
``min_words`` words are removed. Matching all text against every shard would take quadratic time, so
text is routed to shards by *anchor*. A window's anchor is the minimum hash of its shorter word n-grams,
so identical windows have the same anchor. An *anchor run* is a series of consecutive windows with one anchor.

1. Runs whose anchor occurs nowhere else are skipped.
2. The most duplicated documents form the broadcast shards, up to a fixed byte budget.
3. Unmatched runs are shuffled to their anchor's shard, which holds the earlier runs.

Hashes are used only for routing: every removal is verified by an automaton or lookup on the actual words.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.batches import (
    limit_arrow_batch_size,
    map_rows,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
    slice_texts,
)
from staywise.llm.corpus import DOCUMENT_KEY, document_key_columns, read_corpus
from staywise.llm.repeated_keys import find_duplicate_key_records
from staywise.llm.suffix_automaton import SuffixAutomaton
from staywise.llm.words import HashedWords, ngram_hashes, find_word_boundaries
from staywise.operators.rows import literal_table
from staywise.session import get_shuffle_partitions
from staywise.sources.scratch import materialize

Span = tuple[int, int]

_BYTES_PER_WORD = 5
_SHARD_BYTES = 1 << 18
_MAX_REFERENCE_DOCUMENTS = 10_000
_CACHE_BYTES = 1 << 23

_DEDUP_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>"


def remove_repeated_spans(
    documents: DataFrame,
    min_words: int = 50,
    broadcast_bytes: int = 1 << 20,
    crowded_stretches: int = 5_000,
) -> DataFrame:
    """Remove every word covered by a ``min_words``-word window that also starts earlier in the input.

    Earlier means in a document with a smaller ``doc_id``, or at a prior position in the same document. Each
    row is returned with the remaining ``text`` (whitespace preserved), ``n_words``, ``n_removed`` and
    ``removed_spans`` (zero-based, half-open word ranges). Existing columns with these names are overwritten
    and all others are passed through. Null or empty texts have no words and are unchanged. Duplicate rows
    are treated as one document and get the same result. Null ids sort last, and texts that share an id are
    ordered by hash. Empty input produces empty output, and there is no limit on text length.

    The remaining parameters affect only execution, not the result. Automata covering up to
    ``broadcast_bytes`` of text are broadcast and use about 60 times that much memory per worker. A hot
    anchor, with more than ``crowded_stretches`` runs, is sharded by window instead of going to a single shard.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    limit_arrow_batch_size(documents.sparkSession)
    # Use the same columns in both joins below so Spark shuffles the documents only once.
    aliases = {
        name: "text" if name == "text" else f"column_{i}"
        for i, name in enumerate(documents.columns)
    }
    rows = documents.select(*document_key_columns(), "*").toDF(
        *DOCUMENT_KEY, *aliases.values()
    )
    spans = _find_repeated_spans(rows, min_words, broadcast_bytes, crowded_stretches)
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.array("start", "stop")).alias("spans")
    )
    # Marked nondeterministic so Spark does not inline the UDF into a downstream filter and evaluate it twice.
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, _DEDUP_RESULT_SCHEMA
    ).asNondeterministic()
    deduped_df = rows.join(spans_by_doc, DOCUMENT_KEY, "left").withColumn(
        "cut", remove_spans_udf("text", "spans")
    )
    result_cols = {
        name: f"cut.{name}" for name in deduped_df.schema["cut"].dataType.names
    }
    return deduped_df.select(
        *(F.col(source).alias(name) for name, source in (aliases | result_cols).items())
    )


def _find_repeated_spans(
    rows: DataFrame, min_words: int, broadcast_bytes: int, crowded_stretches: int
) -> DataFrame:
    spark = rows.sparkSession
    texts = rows.select(*DOCUMENT_KEY, "text")
    estimated_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) / _BYTES_PER_WORD
    # With random hashes, the anchor changes about every half window (Schleimer et al., "Winnowing").
    expected_runs = 2 * estimated_words / (_grams_per_window(min_words) + 1)
    extractor = partial(_extract_anchor_runs, min_words=min_words)
    runs = materialize(
        find_duplicate_key_records(
            texts, extractor, ["start", "windows"], expected_runs
        )
    )
    anchors = materialize(
        runs.groupBy("key").agg(F.count("*").alias("uses"), F.min("id").alias("id"))
    )
    shards = spark.sparkContext.broadcast(
        _build_reference_shards(texts, anchors, min_words, broadcast_bytes)
    )

    hot_anchors = anchors.filter(F.col("uses") > crowded_stretches).select(
        "key", F.lit(1).alias("crowded")
    )
    run_record = F.array("start", "windows", "key", F.coalesce("crowded", F.lit(0)))
    flagged_runs = runs.join(materialize(hot_anchors), "key", "left")
    runs_by_doc = flagged_runs.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(run_record).alias("marks")
    )
    # Sort in corpus order so anything a task has already seen is earlier text, and retries are deterministic.
    candidates = rows.join(runs_by_doc, DOCUMENT_KEY).sortWithinPartitions(
        *DOCUMENT_KEY
    )
    unused_cols = [name for name in rows.columns if name not in texts.columns]
    segments = map_rows(
        candidates.select(
            *DOCUMENT_KEY, F.col("text").cast("binary"), "marks", *unused_cols
        ),
        partial(_match_broadcast_shards, shards=shards, min_words=min_words),
        "shard bigint, id bigint, version int, start int, stop int, unmatched binary",
        unread=unused_cols,
    )
    by_shard = segments.repartition(
        get_shuffle_partitions(spark), "shard"
    ).sortWithinPartitions("shard", *DOCUMENT_KEY, "start")
    match_segments = partial(_match_shuffled_shards, min_words=min_words)
    return map_rows(
        by_shard, match_segments, "id bigint, version int, start int, stop int"
    )


def _grams_per_window(min_words: int) -> int:
    return 3 * min_words // 5 + 1


def _extract_anchor_runs(texts: list[bytes], min_words: int) -> list[np.ndarray]:
    """Return the text index, anchor, start word and window count of each anchor run.

    A run that contains its anchor more than once is emitted twice.
    """
    words = HashedWords(texts)
    ngrams_per_window = _grams_per_window(min_words)
    ngrams = ngram_hashes(words.hashes, min_words - ngrams_per_window + 1)
    rolling_min, width = ngrams, 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step

    window_counts = np.maximum(words.counts - min_words + 1, 0)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = concat_ranges(window_counts)
    positions = words.bounds[text_indices] + starts
    anchors = rolling_min[positions]
    run_starts = np.flatnonzero((starts == 0) | (anchors != np.roll(anchors, 1)))
    run_lengths = np.diff(run_starts, append=len(anchors))

    ngram_counts = run_lengths + ngrams_per_window - 1
    ngram_run_starts = np.repeat(run_starts, ngram_counts)
    is_anchor = (
        ngrams[positions[ngram_run_starts] + concat_ranges(ngram_counts)]
        == anchors[ngram_run_starts]
    )
    n_copies = np.minimum(
        np.diff(sizes_to_offsets(is_anchor)[sizes_to_offsets(ngram_counts)]), 2
    )
    return [
        np.repeat(column, n_copies)
        for column in (
            text_indices[run_starts],
            anchors[run_starts],
            starts[run_starts],
            run_lengths,
        )
    ]


def _build_reference_shards(
    texts: DataFrame, anchors: DataFrame, min_words: int, byte_budget: int
) -> list[dict]:
    """Build automata for the documents that eliminate the most runs per byte, up to ``byte_budget`` bytes of text."""
    savings = anchors.groupBy("id").agg(F.sum(F.col("uses") - 1).alias("saved"))
    top_docs = savings.orderBy(F.desc("saved"), "id").limit(_MAX_REFERENCE_DOCUMENTS)
    candidates = texts.join(F.broadcast(top_docs), "id").select(
        *DOCUMENT_KEY, "saved", F.octet_length("text").alias("size")
    )
    ranked_df = (
        candidates.filter("size > 0")
        .distinct()
        .orderBy(F.col("size") / F.col("saved"), *DOCUMENT_KEY)
    )
    selected_keys = []
    for row in ranked_df.take(_MAX_REFERENCE_DOCUMENTS):
        if row.size <= byte_budget:
            byte_budget -= row.size
            selected_keys.append((row.id, row.version))
    keys_df = F.broadcast(
        literal_table(texts.sparkSession, selected_keys, "id bigint, version int")
    )
    reference_df = texts.join(keys_df, DOCUMENT_KEY).withColumn(
        "text", F.col("text").cast("binary")
    )
    reference_docs = sorted(reference_df.distinct().collect())

    shards = []
    for row_slice in slice_by_size(
        np.array([len(row.text) for row in reference_docs]), _SHARD_BYTES
    ):
        passages = [bytes(row.text) for row in reference_docs[row_slice]]
        automaton, doc_offsets = SuffixAutomaton(), [0]
        for passage in passages:
            automaton.add(passage.split())
            doc_offsets.append(automaton.size)
        shards.append(
            {
                "automaton": vars(automaton),
                "documents": [
                    (row.id, row.version) for row in reference_docs[row_slice]
                ],
                "sizes_before": doc_offsets,
                "anchors": set(
                    _extract_anchor_runs(passages, min_words)[1].view(np.int64).tolist()
                ),
            }
        )
    return shards


def _match_broadcast_shards(
    rows: Iterator[tuple], shards: Broadcast, min_words: int
) -> Iterator[tuple]:
    """Yield confirmed duplicate spans, plus unmatched segments with their text for matching after the shuffle."""
    automata = [
        (shard, SuffixAutomaton(**shard["automaton"])) for shard in shards.value
    ]
    seen, seen_bytes = set(), 0
    for doc_key, doc_rows in groupby(rows, itemgetter(0, 1)):
        text, run_records = next(doc_rows)[2:4]
        words = text.split()
        runs = sorted(
            (start, start + n_windows + min_words - 1, *rest)
            for start, n_windows, *rest in run_records
        )
        match_lengths = np.zeros(len(words), np.int64)
        for shard, automaton in automata:
            max_position = shard["sizes_before"][
                bisect_left(shard["documents"], doc_key)
            ]
            for start, stop in _merge_spans(
                run[:2] for run in runs if run[2] in shard["anchors"]
            ):
                lengths = automaton.matching_statistics(words[start:stop], max_position)
                match_lengths[start:stop] = np.maximum(
                    match_lengths[start:stop], lengths
                )

        for run_start, run_stop, anchor, is_hot in runs:
            size = min_words if is_hot else run_stop - run_start
            for stop in range(run_start + size, run_stop + 1):
                if match_lengths[stop - 1] >= size:
                    continue
                segment = b" ".join(words[stop - size : stop])
                # Deduplicate map-side so a shard receives few copies of even the most frequent segment.
                if segment in seen:
                    match_lengths[stop - 1] = size
                    continue
                if seen_bytes > _CACHE_BYTES:
                    seen, seen_bytes = set(), 0
                seen.add(segment)
                seen_bytes += len(segment)
                yield (
                    xxhash.xxh3_64_intdigest(segment) >> 1 if is_hot else anchor
                ), *doc_key, stop - size, stop, segment
        for start, stop in _find_long_matches(match_lengths.tolist(), min_words):
            yield doc_key[0] ^ doc_key[1], *doc_key, start, stop, None


def _match_shuffled_shards(rows: Iterator[tuple], min_words: int) -> Iterator[tuple]:
    """Match each shard's segments, in corpus order, against an automaton of the preceding segments."""
    for _, segments in groupby(rows, itemgetter(0)):
        automaton = SuffixAutomaton()
        for _, *doc_key, start, stop, unmatched_text in segments:
            if unmatched_text is None:
                yield *doc_key, start, stop
                continue
            words = unmatched_text.split()
            if automaton.size and automaton.matching_statistics(words, automaton.size)[
                -1
            ] == len(words):
                yield *doc_key, start, stop
                continue
            for match_start, match_stop in _find_long_matches(
                automaton.add(words), min_words
            ):
                yield *doc_key, start + match_start, start + match_stop


def _find_long_matches(match_lengths: list[int], min_words: int) -> list[Span]:
    return _merge_spans(
        (stop - length, stop)
        for stop, length in enumerate(match_lengths, 1)
        if length >= min_words
    )


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, stop in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, stop))
        elif stop > merged[-1][1]:
            merged[-1] = (merged[-1][0], stop)
    return merged


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    span_type = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
    result_type = pa.struct(
        {
            "text": pa.string(),
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "removed_spans": span_type,
        }
    )
    binary_texts = texts.cast(pa.large_binary())
    return pa.concat_arrays(
        [
            pa.array(
                map(
                    _remove_spans,
                    binary_texts[row_slice].to_pylist(),
                    spans[row_slice].to_pylist(),
                ),
                result_type,
            )
            for row_slice in slice_texts(texts)
        ]
    )


def _remove_spans(text: bytes | None, found: list[Span] | None) -> tuple:
    """Remove each span and its trailing whitespace. If a span ends the text, also strip the whitespace before it."""
    if not found:
        return text, len((text or b"").split()), 0, []
    spans = _merge_spans(found)
    word_offsets = [
        *(find_word_boundaries(b" " + text + b" ")[::2] - 1).tolist(),
        len(text),
    ]
    boundaries = [
        0,
        *(word_offsets[word_index] for span in spans for word_index in span),
        len(text),
    ]
    deduped_text = b"".join(
        text[start:stop]
        for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    n_words = len(word_offsets) - 1
    n_removed = sum(stop - start for start, stop in spans)
    return (
        deduped_text.rstrip() if spans[-1][1] == n_words else deduped_text,
        n_words,
        n_removed,
        spans,
    )


def run_substring_dedup(
    spark: SparkSession, data_dir: str, min_words: int = 20
) -> DataFrame:
    """Return each document's total and removed word counts, and a SHA-256 digest of the remaining words."""
    deduped_df = remove_repeated_spans(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), min_words
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
