"""Tests that the serialised SentencePiece model matches tiktoken's encoding and decodes to the original bytes."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from staywise.llm.byte_bpe import (
    DEFAULT_RANKS,
    ByteBpe,
    decode_tokens,
    encode_texts,
    run_token_round_trip,
)
from staywise.llm.corpus import read_corpus
from staywise.llm.pre_tokens import SPLIT_PATTERN
from staywise.operators.rows import literal_table
from tests.llm.support import COLLIDING_COLUMN_NAMES, documents, with_colliding_columns
from tests.support import assert_rows_equal, collect_rows

BYTE_TOKENS = [bytes([value]) for value in range(256)]


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(1)
    encoding = build_tiktoken_encoding(name)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\x00▁Āà中😀٣\u0301\u088f\U00011de0'.!1a"
    ]
    fragments += ["  ", "the", "<unk>", "'s", "'ll", "'re", "'ve", "'d", "'S", "m", "l"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)]
    texts += [
        None,
        "",
        "<|endoftext|>",
        "a" * 20_000,
        " " * 5_000 + "x",
        "many words\n" * 250_000,
    ]
    texts.append(
        "\n".join(
            token.decode(errors="ignore") for token in encoding.token_byte_values()
        )
    )
    tokenizer = ByteBpe.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    actual = sorted(
        collect_rows(
            decode_tokens(
                encode_texts(documents(spark, enumerate(texts)), tokenizer), tokenizer
            )
        )
    )
    for text, (_, _, token_ids, decoded) in zip(texts, actual, strict=True):
        matches_reference = (
            token_ids == encoding.encode_ordinary(text or "")
            and decoded == (text or "").encode()
        )
        assert matches_reference, text[:80]


def test_sample_digests_match_tiktoken(spark, data_root):
    encoding = build_tiktoken_encoding(DEFAULT_RANKS)
    expected_rows = []
    for doc_id, text, *_ in read_corpus(
        spark, f"{data_root}/sf0.01", "documents"
    ).collect():
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected_rows.append((doc_id, len(ids), *digests))
    assert_rows_equal(run_token_round_trip(spark, f"{data_root}/sf0.01"), expected_rows)


def test_merges_lower_ranks_first_and_preserves_other_columns(spark):
    tokenizer = ByteBpe.from_tokens([*BYTE_TOKENS, b"bc", b"ab", b"aa"])
    df = with_colliding_columns(
        documents(spark, [(None, "abc"), (None, "abc"), (1, "aaa")]), "token_ids"
    )
    expected_rows = [(None, "abc", *COLLIDING_COLUMN_NAMES, [97, 256])] * 2 + [
        (1, "aaa", *COLLIDING_COLUMN_NAMES, [258, 97])
    ]
    assert_rows_equal(encode_texts(df, tokenizer), expected_rows)
    assert_rows_equal(
        decode_tokens(encode_texts(documents(spark, []), tokenizer), tokenizer), []
    )
    assert_rows_equal(
        decode_tokens(encode_texts(documents(spark, [(1, "")]), tokenizer), tokenizer),
        [(1, "", [], b"")],
    )


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[255, 97], [], None, [None], [256], [-1]]
    decoded = decode_tokens(
        literal_table(spark, zip(id_lists), "token_ids array<int>"),
        ByteBpe.from_tokens(BYTE_TOKENS),
    )
    assert_rows_equal(
        decoded, zip(id_lists, [b"\xffa", b"", None, None, None, None], strict=True)
    )


def test_rejects_vocabulary_with_missing_byte_token():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe.from_tokens(BYTE_TOKENS[1:])
