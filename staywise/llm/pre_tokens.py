"""Vectorized pre-tokenization using the split pattern of the public byte-level BPE vocabularies.

A match boundary depends only on the few characters around it, so all boundaries are found with
array comparisons, without creating a Python object per match.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from staywise.llm.batches import sizes_to_offsets

# Matches contractions, then runs of letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Maps each character class to its placeholder character.
_CLASSES = {r"\p{L}": "a", r"\p{N}": "0", r"\s": " ", "[^a0 ]": "!"}


def pre_tokenize(texts: Sequence[bytes]) -> pa.ListArray:
    """Split each UTF-8 text into the matches of :data:`SPLIT_PATTERN`."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    char_classes = _classify_bytes(joined)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[text_offsets] = True
    is_match_start = is_text_start.copy()
    is_match_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split the last whitespace character before a word from its run, and attach it to the word if it is a space.
    after_space = (
        np.flatnonzero(
            (char_classes == ord(" ")) & is_match_start[1:] & ~is_text_start[1:]
        )
        + 1
    )
    last_space = after_space - 1
    while (is_continuation_byte := data[last_space] >> 6 == 0b10).any():
        last_space -= is_continuation_byte
    is_match_start[last_space] = True
    is_match_start[after_space] = data[last_space] != ord(" ")

    apostrophes = np.flatnonzero((data == ord("'")) & is_match_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes + 1
        for letter in suffix:
            positions = positions[~is_text_start[positions]]
            positions = positions[data[positions] == letter] + 1
        is_match_start[positions - len(suffix)] = False
        is_match_start[positions] = True

    match_offsets = np.flatnonzero(is_match_start)
    buffers = [None, pa.py_buffer(match_offsets), pa.py_buffer(joined)]
    matches = pa.Array.from_buffers(pa.large_binary(), len(match_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        np.searchsorted(match_offsets, text_offsets), matches
    )


def _classify_bytes(text: bytes) -> np.ndarray:
    """Map each byte to the class placeholder of the character it belongs to."""
    data = np.frombuffer(text, np.uint8)
    char_classes = np.frombuffer(
        text.translate(_classify_code_points(range(256))), np.uint8
    ).copy()
    non_ascii_idx = np.flatnonzero(data > 127)
    non_ascii = data[non_ascii_idx]
    code_points, inverse = np.unique(
        np.frombuffer(non_ascii.tobytes().decode().encode("utf-32-le"), "<u4"),
        return_inverse=True,
    )
    char_idx = np.cumsum(non_ascii >> 6 == 0b11) - 1
    char_classes[non_ascii_idx] = np.frombuffer(
        _classify_code_points(code_points.tolist()), np.uint8
    )[inverse[char_idx]]
    return char_classes


def _classify_code_points(code_points: Sequence[int]) -> bytes:
    # The tokenizers regex engine has the same Unicode classes as tiktoken; Python's follow other Unicode versions.
    normalizer = normalizers.Sequence(
        [
            normalizers.Replace(Regex(pattern), char)
            for pattern, char in _CLASSES.items()
        ]
    )
    return normalizer.normalize_str("".join(map(chr, code_points))).encode()
