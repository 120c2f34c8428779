"""Vectorized tokenization of texts into 64-bit word hashes, without a Python object per word.

A word is a run of bytes other than ASCII whitespace, matching the behaviour of ``bytes.split``.
"""

from collections.abc import Sequence

import numpy as np

from staywise.llm.batches import sizes_to_offsets, concat_ranges

# Lookup tables marking which byte values belong to a word.
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))
NOT_SPACE_OR_PUNCTUATION = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    for shift, factor in _MIX_STEPS:
        values = (values ^ (values >> shift)) * factor
    return values ^ (values >> 31)


def find_word_boundaries(data: bytes, word_bytes: bytes = NOT_SPACE) -> np.ndarray:
    """Return alternating word start and stop offsets. ``data`` must begin and end with a space."""
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    return np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1


class HashedWords:
    """Word ``hashes`` and byte ``lengths`` for a batch of texts. The words of text ``i`` start at ``bounds[i]``."""

    def __init__(self, texts: Sequence[bytes], word_bytes: bytes = NOT_SPACE) -> None:
        data = b" ".join([b"", *texts, b" " * 8])
        boundaries = find_word_boundaries(data, word_bytes)
        starts = boundaries[::2]
        self.lengths = boundaries[1::2] - starts
        self.bounds = np.searchsorted(
            starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)
        self.hashes = _hash_ranges(data, starts, self.lengths)


def _hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content = uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(content + remaining.astype(np.uint64) * _GOLDEN_GAMMA)

    hashes = hash_block(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, extra_block_counts)
    offsets = 8 * (concat_ranges(extra_block_counts) + 1)
    np.add.at(
        hashes,
        word_indices,
        hash_block(starts[word_indices] + offsets, lengths[word_indices] - offsets),
    )
    return hashes


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` words, including those that span text boundaries."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = np.zeros(count, np.uint64)
    for offset in range(width):
        ngrams *= _GOLDEN_GAMMA
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)
