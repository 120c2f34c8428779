"""Shingle sets and prefix-filter signatures built from token combinations.

Implements the filter from Wang et al., "Local similarity search for unstructured text" (2016). Tokens
are globally ordered by ascending frequency. Only a bounded number of a set's tokens can be missing from
a similar set, so their prefixes must overlap. Rare tokens are indexed individually. Frequent tokens would
produce long posting lists, so they are hashed into buckets and indexed as pairs or triples per bucket. The
first one or two tokens in a bucket yield no signature on their own, so the prefix is extended to compensate.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np

from staywise.llm.batches import sizes_to_offsets
from staywise.llm.words import HashedWords, ngram_hashes, mix64

# Token bit layout, high to low: frequency band (4), inverted shingle length (6), shingle hash (54).
_BAND_SHIFT = 60
_SHORTNESS_SHIFT = 54
_MAX_SHINGLE_LENGTH = 63
_MAX_BAND = 15

# Frequency doubles with each band. Band 0 is indexed as single tokens; this band and above use triples.
_FIRST_TRIPLE_BAND = 5
_UNPROVEN_PER_CELL = 1 + 2

_MIN_FREQUENT_COUNT = 16
_NOISE_DEVIATIONS = 8


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle tokens of each text after ASCII lowercasing.

    A text with fewer than ``width`` words forms a single shingle. Long shingles sort first because
    they are the least likely to match by chance.
    """
    words = HashedWords([text.lower() for text in texts])
    offsets = sizes_to_offsets(words.lengths)
    tokens = _tokens(
        ngram_hashes(words.hashes, width), offsets[width:] - offsets[:-width]
    )
    token_sets = []
    for start, count in zip(
        words.bounds[:-1].tolist(), words.counts.tolist(), strict=True
    ):
        if count >= width:
            sorted_tokens = np.sort(tokens[start : start + count - width + 1])
            token_sets.append(
                sorted_tokens[
                    np.concatenate([[True], sorted_tokens[1:] != sorted_tokens[:-1]])
                ]
            )
        elif count:
            text_hash = ngram_hashes(words.hashes[start : start + count], count)
            token_sets.append(
                _tokens(text_hash, offsets[[start + count]] - offsets[start])
            )
        else:
            token_sets.append(tokens[:0])
    return token_sets


def _tokens(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    inverted_lengths = (
        _MAX_SHINGLE_LENGTH - np.minimum(lengths, _MAX_SHINGLE_LENGTH)
    ).astype(np.uint64)
    return inverted_lengths << _SHORTNESS_SHIFT | hashes >> (64 - _SHORTNESS_SHIFT)


def counter_indices(tokens: np.ndarray, counters: int) -> np.ndarray:
    """Map each token to its counter index. ``counters`` must be a power of two."""
    return (tokens & np.uint64(counters - 1)).view(np.int64)


def frequency_bands(counts: np.ndarray) -> np.ndarray:
    """Assign each counter a frequency band based on how far it exceeds the noise floor from rare tokens."""
    noise_floor = np.median(counts)
    min_count = max(_MIN_FREQUENT_COUNT, _NOISE_DEVIATIONS * math.sqrt(noise_floor))
    return np.minimum(
        np.ceil(np.log2(np.maximum((counts - noise_floor) / min_count, 1))), _MAX_BAND
    ).astype(np.uint8)


def prefix_signatures(
    tokens: np.ndarray, bands: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's prefix signatures and their depths. Every similar set shares at least one signature.

    A set that shares no signature with depth less than d is missing at least d of this set's tokens.
    """
    ranked = np.sort(
        bands[counter_indices(tokens, len(bands))].astype(np.uint64) << _BAND_SHIFT
        | tokens
    )
    min_overlap = -(-len(tokens) * threshold.numerator // threshold.denominator)
    max_missing = len(tokens) - min_overlap
    n_rare = min(
        int(np.searchsorted(ranked, np.uint64(1 << _BAND_SHIFT))), max_missing + 1
    )
    if n_rare > max_missing or not len(tokens):
        return ranked[:n_rare], np.arange(n_rare)

    # Both sets must use the same buckets, so the count is based on the smaller size rounded down to a power of two.
    combined = [
        signature
        for level in range(min_overlap.bit_length() - 1, len(tokens).bit_length())
        for signature in _combinations(
            ranked[n_rare:],
            _cell_count(1 << level, threshold),
            range(n_rare, max_missing + 1),
        )
    ]
    signatures, depths = zip(*combined, strict=True)
    return np.concatenate(
        [ranked[:n_rare], np.array(signatures, np.uint64)]
    ), np.concatenate([np.arange(n_rare), depths])


def _cell_count(set_size: int, threshold: Fraction) -> int:
    """Choose a bucket count that limits combinations without exhausting the tokens of a set of this size."""
    return min(
        int(2 * (1 - threshold) * set_size) + 1,
        (math.ceil(threshold * set_size) - 1) // _UNPROVEN_PER_CELL,
    )


def _combinations(
    frequent_tokens: np.ndarray, n_buckets: int, depths: range
) -> Iterator[tuple[int, int]]:
    hashes = mix64(frequent_tokens).tolist()
    if not n_buckets:
        yield from zip(hashes, depths, strict=False)
        return
    combination_sizes = np.where(
        frequent_tokens >> _BAND_SHIFT >= _FIRST_TRIPLE_BAND, 3, 2
    ).tolist()
    buckets = defaultdict(list)
    depth = depths.start
    for token_hash, size in zip(hashes, combination_sizes, strict=True):
        bucket = buckets[size, token_hash % n_buckets]
        for other_hashes in combinations(bucket, size - 1):
            yield (token_hash + sum(other_hashes) + n_buckets) % (1 << 64), depth
        bucket.append(token_hash)
        depth += len(bucket) >= size
        if depth == depths.stop:
            return
