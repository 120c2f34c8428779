"""Byte-level BPE tokenization using a SentencePiece model built directly from a ranks file.

Each byte maps to a unique character, and each token becomes a piece made of those characters, scored by
its negative rank. SentencePiece merges the adjacent pair whose merged piece scores highest, so with
normalisation disabled it merges exactly in rank order. Decoding maps the characters back to bytes.
"""

import base64
import codecs
import hashlib
import os
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.batches import (
    as_bytes,
    limit_arrow_batch_size,
    sizes_to_offsets,
    slice_by_size,
    slice_texts,
)
from staywise.llm.corpus import read_corpus
from staywise.llm.pre_tokens import pre_tokenize

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Bytes per token id in the binary format (unsigned, little-endian).
TOKEN_WIDTH = 4

# Byte b maps to the character U+0100 + b. None of these characters is special to SentencePiece.
_BYTE_TO_CHAR = "".join(chr(0x100 + value) for value in range(256))
_CHAR_TO_BYTE = {ord(char): value for value, char in enumerate(_BYTE_TO_CHAR)}

_SLICE_BYTES = 1 << 21
_SLICE_TOKENS = 1 << 20
_PARTS_PER_CALL = 16
_CACHE_BYTES = 1 << 23


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary stored as a serialised SentencePiece ``model`` whose piece ids are the token ranks."""

    model: bytes

    @classmethod
    def from_tokens(cls, tokens: Sequence[bytes]) -> "ByteBpe":
        """Build the model from tokens ordered by rank."""
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        return cls(_serialise_model_proto(tokens))

    @classmethod
    def from_file(cls, ranks_file: str | None = None) -> "ByteBpe":
        """Load a file with one Base64 token and rank per line. Defaults to the ranks file in ``TOKENIZER_DIR``."""
        path = (
            Path(ranks_file)
            if ranks_file
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        )
        lines = (line.split() for line in path.read_bytes().splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens) != list(range(len(tokens))):
            raise ValueError(f"the ranks in {path} do not count up from 0")
        return cls.from_tokens([tokens[rank] for rank in range(len(tokens))])


def _bytes_to_chars(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def _serialise_model_proto(tokens: Sequence[bytes]) -> bytes:
    """Serialise a ``ModelProto`` message, using the field numbers from ``sentencepiece_model.proto``."""
    pieces = [
        _encode_message({1: _bytes_to_chars(token).encode(), 2: float(-rank)})
        for rank, token in enumerate(tokens)
    ]
    # SentencePiece requires an UNKNOWN piece, even though the vocabulary covers every byte.
    pieces.append(_encode_message({1: b"<unk>", 3: 2}))
    # Set the model type to BPE.
    trainer_spec = _encode_message({3: 2})
    # Do not add a leading space, collapse whitespace or escape it.
    normaliser_spec = _encode_message({1: b"identity", 3: 0, 4: 0, 5: 0})
    return b"".join(_encode_message({1: piece}) for piece in pieces) + _encode_message(
        {2: trainer_spec, 3: normaliser_spec}
    )


def _encode_message(fields: dict[int, bytes | float | int]) -> bytes:
    encoded = b""
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


class _Encoder:
    """Encodes deduplicated pre-tokens with SentencePiece, caching results until the cache is full."""

    def __init__(self, model: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        pre_tokens = pre_tokenize(as_bytes(texts))
        dict_encoded = pre_tokens.values.dictionary_encode()
        ids = self._encode_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_tokens.offsets), ids.values
        )

    def _encode_distinct(self, pre_tokens: pa.Array) -> pa.ListArray:
        # Look up cached entries in the input, rather than the reverse, to build the smaller hash table.
        positions = pc.index_in(self._known, pre_tokens).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pre_tokens), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        cache_misses = pre_tokens.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._known_ids, self._merge(cache_misses)])
        if self._known.nbytes + cache_misses.nbytes <= _CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, cache_misses]),
                ids,
            )
        return ids.take(cache_indices)

    def _merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode pre-tokens in batches. Each pre-token ends with an out-of-vocabulary delimiter, which never merges."""
        delimited = [
            _bytes_to_chars(pre_token) + "|"
            for pre_token in pre_tokens.to_numpy(zero_copy_only=False)
        ]
        lines = [
            "".join(delimited[i : i + _PARTS_PER_CALL])
            for i in range(0, len(delimited), _PARTS_PER_CALL)
        ]
        ids = np.fromiter(
            chain.from_iterable(map(self._processor.encode, lines)), np.int32
        )
        is_delimiter = ids == self._processor.unk_id()
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(is_delimiter) - np.arange(len(pre_tokens))),
            ids[~is_delimiter],
        )


class _Decoder:
    """Decodes token ids by mapping the characters of each piece back to bytes."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.unk_id())))
        self._tokens = pa.array(
            [
                codecs.charmap_encode(piece, "strict", _CHAR_TO_BYTE)[0]
                for piece in pieces
            ]
        )

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains an unknown id."""
        ids = lists.flatten()
        offsets = sizes_to_offsets(_list_lengths(lists))
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))),
            ids,
            None,
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(valid_ids), mask=lists.is_null()
            ),
            b"",
        )


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def encode_texts(documents: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add ``token_ids`` by encoding ``text`` without special tokens.

    Null or empty text yields no tokens. Rows are encoded independently and never truncated, and duplicates are
    kept. Replaces any existing ``token_ids`` column and preserves all others. Empty input yields empty output.
    """
    return documents.withColumn(
        "token_ids",
        _build_encoding_column(documents, vocabulary, lambda ids: ids, "array<int>"),
    )


def encode_to_bytes(documents: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Like :func:`encode_texts`, but add ``token_bytes``: packed ids, which are much cheaper to store and transfer."""
    return documents.withColumn(
        "token_bytes",
        _build_encoding_column(documents, vocabulary, _token_ids_to_bytes, "binary"),
    )


def _build_encoding_column(
    documents: DataFrame,
    vocabulary: ByteBpe,
    convert: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    limit_arrow_batch_size(documents.sparkSession)
    model = documents.sparkSession.sparkContext.broadcast(vocabulary.model)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model.value)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    convert(encoder.encode(texts[rows]))
                    for rows in slice_texts(texts, _SLICE_BYTES)
                ]
            )

    # Mark the UDF nondeterministic so Spark does not inline it into every expression that uses it.
    return F.arrow_udf(encode, return_type).asNondeterministic()(
        F.make_valid_utf8("text")
    )


def _token_ids_to_bytes(lists: pa.ListArray) -> pa.Array:
    flat_ids = lists.flatten().to_numpy().astype(f"<u{TOKEN_WIDTH}")
    return pa.array(
        [
            ids.tobytes()
            for ids in np.split(flat_ids, np.cumsum(_list_lengths(lists))[:-1])
        ],
        pa.binary(),
    )


def decode_tokens(encoded_df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Add ``decoded`` by decoding ``token_ids`` to bytes. A partial token sequence may not be valid UTF-8.

    An empty list yields empty bytes. A null list, null id or out-of-vocabulary id yields null. Replaces any
    existing ``decoded`` column and preserves all others. Empty input yields empty output.
    """
    limit_arrow_batch_size(encoded_df.sparkSession)
    model = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.model)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model.value)
        for lists in batches:
            yield pa.concat_arrays(
                [
                    decoder.decode(lists[rows])
                    for rows in slice_by_size(_list_lengths(lists), _SLICE_TOKENS)
                ]
            )

    return encoded_df.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def compute_round_trip_digests(documents: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Encode and decode each text, returning ``doc_id, n_tokens, ids_sha256, decoded_sha256`` for auditing.

    Ids are hashed as little-endian 32-bit integers. Equivalent to :func:`encode_texts` followed by
    :func:`decode_tokens`, but runs in a single UDF so the tokens never leave the Python worker.
    """
    limit_arrow_batch_size(documents.sparkSession)
    model = documents.sparkSession.sparkContext.broadcast(vocabulary.model)
    field_names = ["n_tokens", "ids_sha256", "decoded_sha256"]

    def compute_digests(ids: pa.ListArray, decoder: _Decoder) -> pa.Array:
        byte_columns = as_bytes(_token_ids_to_bytes(ids)), as_bytes(decoder.decode(ids))
        digests = (
            [hashlib.sha256(value).hexdigest() for value in column]
            for column in byte_columns
        )
        return pa.StructArray.from_arrays([_list_lengths(ids), *digests], field_names)

    def audit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model.value)
        decoder = _Decoder(model.value)
        for texts in batches:
            encoded = (
                encoder.encode(texts[rows]) for rows in slice_texts(texts, _SLICE_BYTES)
            )
            yield pa.concat_arrays([compute_digests(ids, decoder) for ids in encoded])

    audit_col = F.arrow_udf(
        audit, "{} bigint, {} string, {} string".format(*field_names)
    )(F.make_valid_utf8("text"))
    return documents.select("doc_id", audit_col.alias("audit")).select(
        "doc_id", "audit.*"
    )


def run_token_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count with digests of the ids and the bytes."""
    return compute_round_trip_digests(
        read_corpus(spark, data_dir, "documents"), ByteBpe.from_file(ranks_file)
    )
