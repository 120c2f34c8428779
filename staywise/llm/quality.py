"""Document quality filtering: two fixed rules, then a decision list trained on labelled document statistics."""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.batches import as_bytes, limit_arrow_batch_size, slice_texts
from staywise.llm.corpus import bounded_sample, get_labelled_texts, read_corpus
from staywise.llm.decision_list import DecisionList, learn_decision_list

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each count field to the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_sentence_ends": b".!?",
}
_SPACES_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)

# Features available to the rules in addition to the word count, as (numerator, denominator) fields.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_ends_per_word": ("n_sentence_ends", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def evaluate_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add counts computed over the full ``text``, plus ``base_failed``, ``kept`` and the deciding learned ``rule``.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``
    (words covered by a repeated trigram). A text fails the base rules if it has fewer than 50 words or
    more than half of them are repeated. It is kept if it passes the base rules and ``rules`` accepts it.

    Null or empty texts get zero counts and fail. Rows of any length are evaluated independently, so
    duplicates are preserved. Existing columns with the output names are overwritten and all others are
    passed through. Empty input produces empty output.
    """
    limit_arrow_batch_size(documents.sparkSession)
    # Stage the counts in a column that is overwritten anyway, to avoid colliding with an input column.
    counts = F.col("kept")
    statistics = _compute_statistics(counts)
    base_failed = _fails_base_rules(counts)
    return documents.withColumn("kept", _counts("text")).withColumns(
        {
            **{name: counts[name] for name in BASE_COUNTS},
            "base_failed": base_failed,
            "rule": F.when(~base_failed, rules.reason(statistics)),
            "kept": ~base_failed & rules.verdict(statistics),
        }
    )


def fit_quality_rules(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 200_000
) -> DecisionList:
    """Fit a decision list on ``labels`` (``doc_id, quality``), where 1 means good and null means unlabelled.

    Samples at most ``sample_rows`` labelled documents and excludes those that fail the base rules.
    Identical texts are deduplicated. With no labels, the resulting list accepts every document.
    """
    limit_arrow_batch_size(documents.sparkSession)
    sample = bounded_sample(
        get_labelled_texts(documents, labels, "quality"), F.col("text"), sample_rows
    )
    counts_df = sample.select(
        F.xxhash64("text").alias("draw"), "label", _counts("text").alias("counts")
    )
    valid_df = counts_df.filter(~_fails_base_rules(F.col("counts"))).withColumn(
        "counts", _compute_statistics(F.col("counts"))
    )
    examples = valid_df.select("draw", "label", "counts.*").distinct().toArrow()
    shuffled = examples.sort_by([("draw", "ascending"), ("label", "ascending")])
    statistics = {name: shuffled[name].to_numpy() for name in shuffled.column_names[2:]}
    return learn_decision_list(statistics, shuffled["label"].to_numpy().astype(bool))


def _fails_base_rules(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _compute_statistics(counts: Column) -> Column:
    ratios = (
        (counts[numer] / F.greatest(counts[denom], F.lit(1))).alias(name)
        for name, (numer, denom) in _RATIOS.items()
    )
    return F.struct(counts["n_words"].alias("n_words"), *ratios)


def _counts(text_col: str) -> Column:
    def compute_counts(texts: pa.Array) -> pa.Array:
        rows = [
            _compute_text_counts(text)
            for row_slice in slice_texts(texts)
            for text in as_bytes(texts[row_slice])
        ]
        return pa.array(rows, pa.struct(dict.fromkeys(_COUNT_FIELDS, pa.int64())))

    # Marked nondeterministic so Spark does not inline the UDF into a downstream filter and evaluate it twice.
    return F.arrow_udf(
        compute_counts, ", ".join(f"{name} bigint" for name in _COUNT_FIELDS)
    ).asNondeterministic()(text_col)


def _compute_text_counts(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
        "n_distinct_words": len(set(words)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        **{
            name: len(text) - len(text.translate(None, characters))
            for name, characters in _CHARACTER_CLASSES.items()
        },
    }


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


def run_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the fixed and learned rules."""
    documents = read_corpus(spark, data_dir, "documents")
    rules = fit_quality_rules(documents, read_corpus(spark, data_dir, "labels"))
    return evaluate_quality(documents, rules).select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "rule"
    )
