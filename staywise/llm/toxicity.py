"""Toxicity scoring by compression distance: toxic text compresses better with a toxic-text dictionary.

One Zstandard dictionary is trained on toxic and one on ordinary text. Every window of a document is
compressed with both, and its *gain* is the number of bytes the toxic dictionary saves over the other.

Two preprocessing steps keep a few toxic words from being lost in noise. Each word is replaced by an
8-byte hash, so only whole words match and all have equal weight. Each dictionary is also trained only on
the words distinctive of its class, since common words would end up in either dictionary at random.

Calibration maps gains to evidence (log-likelihood ratios), and the evidence of a text's most toxic
passage to a probability.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.batches import (
    as_bytes,
    limit_arrow_batch_size,
    sizes_to_offsets,
    concat_ranges,
    slice_texts,
)
from staywise.llm.corpus import bounded_sample, get_labelled_texts, read_corpus
from staywise.llm.words import NOT_SPACE_OR_PUNCTUATION, HashedWords, ngram_hashes
from staywise.sources.scratch import materialize

WINDOW_WORDS = 16

_FOLDS = 5
_DICTIONARY_BYTES = 1 << 16
_MIN_TRAINING_BYTES = 1 << 10
_MIN_RATE_RATIO = 5
_MAX_GAIN = 24
_RIDGE_PENALTY = 0.5

# Pad each window: Zstandard stores it raw unless it saves several bytes, and skips matching in the last eight.
_CODES_BEFORE, _CODES_AFTER = 3, 1


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the toxic and ordinary Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gains(self, texts: pa.Array) -> pa.ListArray:
        """Return the compression gain in bytes for each window of each text."""
        toxic_compressor = _make_compressor(self.toxic)
        ordinary_compressor = _make_compressor(self.ordinary)
        gains = [pa.array([], pa.list_(pa.int8()))]
        for batch_slice in slice_texts(texts):
            windows, window_counts = _build_windows(_tokenize_texts(texts[batch_slice]))
            bytes_saved = _compressed_sizes(
                ordinary_compressor, windows
            ) - _compressed_sizes(toxic_compressor, windows)
            clipped = np.clip(bytes_saved, -_MAX_GAIN, _MAX_GAIN).astype(np.int8)
            gains.append(
                pa.ListArray.from_arrays(sizes_to_offsets(window_counts), clipped)
            )
        return pa.concat_arrays(gains)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted dictionaries, a gain-to-evidence lookup, and the intercept and slope mapping evidence to log odds."""

    dictionaries: CompressionDictionaries
    evidence_of_gain: tuple[float, ...]
    weights: tuple[float, float]


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``predicted``, 1 if the score is at least 0.5.

    Every window is scored, so a toxic passage at the end of a very long text is detected. The score depends
    only on the text, so identical texts score the same. Null or empty text has no evidence and scores low.
    Existing columns with these two names are replaced and all others are kept. Empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        evidence = _max_passage_evidence(
            model.dictionaries.gains(texts), model.evidence_of_gain
        )
        return pa.array(_sigmoid(model.weights[0] + model.weights[1] * evidence))

    limit_arrow_batch_size(documents.sparkSession)
    # Mark the UDF nondeterministic so Spark does not inline it into a later filter and score every text twice.
    scored = documents.withColumn(
        "score", F.arrow_udf(score_batch, "double").asNondeterministic()("text")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, sample_bytes: int = 12 << 20
) -> ToxicityModel:
    """Fit a model on the documents labelled in ``labels`` (``doc_id, toxic``), ignoring null labels.

    The dictionaries are trained on at most ``sample_bytes`` of text per class. Calibration uses out-of-fold
    gains for every window of every labelled document. Without labels, nothing is predicted toxic.
    """
    limit_arrow_batch_size(documents.sparkSession)
    examples = get_labelled_texts(documents, labels, "toxic").withColumn(
        "fold", F.pmod(F.hash("text"), F.lit(_FOLDS))
    )
    toxic, ordinary = (
        _ClassSample(examples.filter(F.col("label") == label), sample_bytes)
        for label in (True, False)
    )
    fold_dictionaries = [
        _train_dictionaries(toxic, ordinary, fold) for fold in range(_FOLDS)
    ]

    def compute_out_of_fold_gains(texts: pa.Array, folds: pa.Array) -> pa.Array:
        fold_indices = [
            np.flatnonzero(folds.to_numpy() == fold) for fold in range(_FOLDS)
        ]
        gains = [
            dictionaries.gains(texts.take(indices))
            for dictionaries, indices in zip(
                fold_dictionaries, fold_indices, strict=True
            )
        ]
        return pa.concat_arrays(gains).take(np.argsort(np.concatenate(fold_indices)))

    gains = F.arrow_udf(compute_out_of_fold_gains, "array<tinyint>")("text", "fold")
    labelled_gains = materialize(examples.select("label", gains.alias("gains")))
    evidence_of_gain = _calibrate_windows(labelled_gains)
    weights = _calibrate_documents(labelled_gains, evidence_of_gain)
    return ToxicityModel(
        _train_dictionaries(toxic, ordinary, left_out=-1), evidence_of_gain, weights
    )


def _tokenize_texts(texts: pa.Array) -> HashedWords:
    return HashedWords(
        [text.decode(errors="replace").lower().encode() for text in as_bytes(texts)],
        NOT_SPACE_OR_PUNCTUATION,
    )


def _build_windows(words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return one zero-padded row of word hashes per window, and the number of windows per text."""
    window_counts = -(-words.counts // WINDOW_WORDS)
    windows = np.zeros(
        (window_counts.sum(), _CODES_BEFORE + WINDOW_WORDS + _CODES_AFTER), np.uint64
    )
    positions = np.repeat(
        sizes_to_offsets(window_counts)[1:] * WINDOW_WORDS - words.counts, words.counts
    ) + concat_ranges(words.counts)
    windows[positions // WINDOW_WORDS, _CODES_BEFORE + positions % WINDOW_WORDS] = (
        words.hashes
    )
    return windows, window_counts


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # At this level, with a raw-content dictionary, only matches affect the compressed size.
    params = zstandard.ZstdCompressionParameters.from_level(
        -1, min_match=4, hash_log=17, window_log=17
    )
    padded = content.rjust(_DICTIONARY_BYTES, b"\xff")
    dictionary = zstandard.ZstdCompressionDict(
        padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(
    compressor: zstandard.ZstdCompressor, windows: np.ndarray
) -> np.ndarray:
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )


class _ClassSample:
    """Sampled texts of one class, stored as word hashes.

    Word occurrences (*uses*) are deduplicated by trigram context, so duplicate text does not inflate counts.
    """

    def __init__(self, examples: DataFrame, max_bytes: int) -> None:
        row_bytes = F.octet_length("text") + 8
        sample = (
            bounded_sample(
                examples.filter(row_bytes.isNotNull()),
                F.col("text"),
                max_bytes,
                row_bytes,
            )
            .toArrow()
            .sort_by("text")
        )
        texts = sample["text"].combine_chunks()
        self.folds = sample["fold"].to_numpy()
        tokenized = (
            _tokenize_texts(texts[batch_slice]) for batch_slice in slice_texts(texts)
        )
        self.texts = [
            hashes
            for words in tokenized
            for hashes in np.split(words.hashes, words.bounds[1:-1])
        ]
        separator = np.zeros(1, np.uint64)
        hashes = np.concatenate(
            [separator, *(part for text in self.texts for part in (text, separator))]
        )
        first_indices = np.unique(ngram_hashes(hashes, 3), return_index=True)[1]
        first_indices = first_indices[hashes[first_indices + 1] != 0]
        self._used = hashes[first_indices + 1]
        self._used_in = np.repeat(self.folds, [len(text) + 1 for text in self.texts])[
            first_indices
        ]

    def uses(self, left_out: int) -> np.ndarray:
        """Return the sorted hashes of all word occurrences outside the ``left_out`` fold."""
        return np.sort(self._used[self._used_in != left_out])

    def train(self, vocabulary: np.ndarray, left_out: int) -> bytes:
        """Train a dictionary on the texts outside the ``left_out`` fold, filtered to ``vocabulary``."""
        texts = [
            text
            for text, fold in zip(self.texts, self.folds, strict=True)
            if fold != left_out
        ]
        hashes = np.concatenate([vocabulary[:0], *texts])
        in_vocabulary = pc.is_in(hashes, pa.array(vocabulary)).to_numpy(
            zero_copy_only=False
        )
        split_offsets = sizes_to_offsets(in_vocabulary)[
            sizes_to_offsets([len(text) for text in texts])
        ]
        samples = sorted(
            {part.tobytes() for part in np.split(hashes[in_vocabulary], split_offsets)}
            - {b""}
        )
        if len(samples) < 2 * _FOLDS or sum(map(len, samples)) < _MIN_TRAINING_BYTES:
            return vocabulary.tobytes()
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=64, d=8, split_point=1.0
        ).as_bytes()


def _train_dictionaries(
    toxic: _ClassSample, ordinary: _ClassSample, left_out: int
) -> CompressionDictionaries:
    toxic_hashes = toxic.uses(left_out)
    ordinary_hashes = ordinary.uses(left_out)
    toxic_words, num_significant_toxic = _rank_distinctive_words(
        toxic_hashes, ordinary_hashes
    )
    ordinary_words, num_significant_ordinary = _rank_distinctive_words(
        ordinary_hashes, toxic_hashes
    )
    return CompressionDictionaries(
        toxic.train(toxic_words[:num_significant_toxic], left_out),
        ordinary.train(
            ordinary_words[: max(num_significant_toxic, num_significant_ordinary)],
            left_out,
        ),
    )


def _rank_distinctive_words(
    target: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the words overrepresented in ``target``, ranked by likelihood ratio, and how many are significant."""
    if not len(target) or not len(other):
        return target[:0], 0
    words, target_counts = np.unique(target, return_counts=True)
    other_counts = np.searchsorted(other, words, "right") - np.searchsorted(
        other, words
    )
    pooled_rate = (target_counts + other_counts) / (len(target) + len(other))
    log_ratios = target_counts * np.log(
        target_counts / pooled_rate / len(target)
    ) + other_counts * np.log(np.maximum(other_counts, 1) / pooled_rate / len(other))
    candidates = np.flatnonzero(
        target_counts / len(target) >= _MIN_RATE_RATIO * other_counts / len(other)
    )
    ranked = candidates[np.argsort(-log_ratios[candidates], kind="stable")]
    return words[ranked], int(
        (log_ratios[ranked] > max(math.log(len(words)) - 2, 2)).sum()
    )


def _calibrate_windows(labelled_gains: DataFrame) -> tuple[float, ...]:
    """Estimate each gain's toxic-to-ordinary log-likelihood ratio as a non-decreasing step function."""
    counts = np.zeros((2, 2 * _MAX_GAIN + 1))
    for label, gain, count in (
        labelled_gains.select("label", F.explode("gains"))
        .groupBy("label", "col")
        .count()
        .collect()
    ):
        counts[int(label), gain + _MAX_GAIN] = count
    totals = counts.sum(axis=1)
    if not totals.all():
        return (0.0,) * counts.shape[1]

    def log_ratio(start: int, stop: int) -> float:
        ordinary_rate, toxic_rate = (
            counts[:, start:stop].sum(axis=1) / totals + 1 / totals.sum()
        )
        return math.log(toxic_rate / ordinary_rate)

    # Pool adjacent violators: merge out-of-order neighbouring bins, leaving the thresholds between the steps.
    thresholds = [0]
    for stop in range(1, counts.shape[1] + 1):
        while len(thresholds) > 1 and log_ratio(*thresholds[-2:]) >= log_ratio(
            thresholds[-1], stop
        ):
            thresholds.pop()
        thresholds.append(stop)
    return tuple(
        log_ratio(start, stop)
        for start, stop in pairwise(thresholds)
        for _ in range(start, stop)
    )


def _max_passage_evidence(
    gains: pa.ListArray, evidence_of_gain: Sequence[float]
) -> np.ndarray:
    """Return each text's maximum evidence sum over consecutive windows, arcsinh-scaled to dampen large values.

    By chance alone the maximum grows with the logarithm of the text length, so that term is subtracted.
    """
    window_counts = pc.list_value_length(gains).to_numpy()
    evidence = np.array(evidence_of_gain)[gains.flatten().to_numpy() + _MAX_GAIN]
    max_evidence = np.zeros(len(gains))
    for text_index, (start, stop) in enumerate(
        pairwise(sizes_to_offsets(window_counts).tolist())
    ):
        prefix_sums = np.cumsum(evidence[start:stop])
        max_evidence[text_index] = (
            prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0))
        ).max(initial=0)
    return np.arcsinh(max_evidence - np.log1p(window_counts))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate_documents(
    labelled_gains: DataFrame, evidence_of_gain: Sequence[float]
) -> tuple[float, float]:
    """Fit a logistic regression on all labelled documents, binned by evidence rounded to two decimals."""

    def compute_rounded_evidence(gains: pa.Array) -> pa.Array:
        return pa.array(_max_passage_evidence(gains, evidence_of_gain).round(2))

    binned = labelled_gains.select(
        F.arrow_udf(compute_rounded_evidence, "double")("gains").alias("evidence"),
        "label",
    )
    # Always count one empty, non-toxic text so that a model without examples predicts nothing as toxic.
    bins = [(0, 0, 1), *sorted(binned.groupBy("evidence", "label").count().collect())]
    evidence, label, count = np.array(bins, float).T
    inputs = np.column_stack([np.ones(len(bins)), evidence])
    weights = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (count * (label - predicted)) - _RIDGE_PENALTY * weights
        neg_hessian = inputs.T * (
            count * predicted * (1 - predicted)
        ) @ inputs + _RIDGE_PENALTY * np.eye(2)
        weights += np.linalg.solve(neg_hessian, gradient)
    return tuple(weights.tolist())


def _is_held_out() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A fifth of them, flagged ``held_out``, are excluded from training."""
    documents = read_corpus(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return score_toxicity(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )
