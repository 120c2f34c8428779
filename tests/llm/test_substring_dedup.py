"""Tests for the suffix automaton and substring deduplication against brute-force implementations."""

import random

import pytest

from staywise.llm.substring_dedup import remove_repeated_spans, run_substring_dedup
from staywise.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    documents,
    expected,
    get_physical_plan,
    random_text,
    with_colliding_columns,
    random_words,
)
from tests.support import assert_rows_equal, assert_tables_equal


def get_words_after_dedup(texts: list[str], width: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for text in texts:
        words, removed_positions = text.split(), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            removed_positions.update(
                range(start, start + width) if window in seen else ()
            )
            seen.add(window)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


def longest_match_length(text: str, stop: int, reference_text: str) -> int:
    return max(
        length
        for length in range(stop + 1)
        if text[stop - length : stop] in reference_text
    )


def test_matching_statistics_return_longest_previous_match_lengths():
    rng = random.Random(1)
    for _ in range(200):
        automaton, indexed_text = SuffixAutomaton(), ""
        for passage in (
            "".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(3)
        ):
            stops = range(1, len(passage) + 1)
            prefix_length = rng.randint(0, automaton.size)
            match_lengths = automaton.matching_statistics(passage, prefix_length)
            assert match_lengths == [
                longest_match_length(passage, stop, indexed_text[:prefix_length])
                for stop in stops
            ]
            assert automaton.add(passage) == [
                longest_match_length(passage, stop, indexed_text + passage[: stop - 1])
                for stop in stops
            ]
            indexed_text += passage + "|"


@pytest.mark.parametrize(
    ("min_words", "route"),
    [
        (8, {}),
        (8, {"broadcast_bytes": 0}),
        (20, {"broadcast_bytes": 600, "crowded_stretches": 3}),
        (1, {"broadcast_bytes": 0, "crowded_stretches": 0}),
    ],
)
def test_all_dedup_strategies_match_brute_force(strained, min_words, route):
    rng = random.Random(min_words)
    shared_passages = [random_words(rng, 45) for _ in range(4)]

    def generate_fragment() -> list[str]:
        excerpt = rng.choice(shared_passages)[rng.randrange(20) : rng.randrange(20, 46)]
        repeated_phrase = random_words(rng, rng.randint(1, 4)) * rng.randrange(12)
        binary_sequence = rng.choices("ab", k=30)
        return rng.choice(
            [
                excerpt,
                excerpt,
                repeated_phrase,
                binary_sequence,
                random_words(rng, rng.randrange(25)),
            ]
        )

    texts = [
        " ".join(word for _ in range(rng.randrange(5)) for word in generate_fragment())
        for _ in range(150)
    ]
    texts += rng.choices(texts, k=20) + [" ".join(shared_passages[0])] * 80
    documents_df = documents(strained, rng.sample(list(enumerate(texts)), len(texts)))
    actual_rows = sorted(
        remove_repeated_spans(documents_df, min_words, **route).collect()
    )
    assert [row.text.split() for row in actual_rows] == get_words_after_dedup(
        texts, min_words
    )
    assert all(
        row.n_words
        == len(texts[row.doc_id].split())
        == row.n_removed + len(row.text.split())
        for row in actual_rows
    )


def test_handles_edge_cases_and_column_collisions(strained):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\n\na\tb  c y\u00a0z\n"),
        (3, "w \na b c "),
        (4, None),
        (5, ""),
    ]
    documents_df = with_colliding_columns(
        documents(strained, [*rows, (None, "a b c")]), "n_words"
    )
    deduplicated_df = remove_repeated_spans(documents_df, min_words=3)
    assert deduplicated_df.columns == [
        *documents_df.columns,
        "n_removed",
        "removed_spans",
    ]
    expected_rows = [
        (1, "a b c", 3, 0, []),
        (1, "a b c", 3, 0, []),
        (2, " x\n\ny\u00a0z\n", 5, 3, [{"start": 1, "stop": 4}]),
        (3, "w", 4, 3, [{"start": 1, "stop": 4}]),
        (4, None, 0, 0, []),
        (5, "", 0, 0, []),
        (None, "", 3, 3, [{"start": 0, "stop": 3}]),
    ]
    assert_rows_equal(
        deduplicated_df,
        [(*row[:2], *COLLIDING_COLUMN_NAMES, *row[2:]) for row in expected_rows],
    )


def test_detects_duplicate_span_at_end_of_long_document(spark):
    rng = random.Random(1)
    shared_passage = random_text(rng, 50)
    filler = random_text(rng, 300_000) + " " + "x" * 100_000
    deduplicated_df = remove_repeated_spans(
        documents(
            spark, [(1, f"{filler} {shared_passage}"), (2, f"{shared_passage} end")]
        )
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "n_words", "n_removed"),
        [(1, 300_051, 0), (2, 51, 50)],
    )


def test_handles_empty_input(spark):
    assert_rows_equal(remove_repeated_spans(documents(spark, [])), [])


def test_matches_reference_sql_and_reuses_exchange_on_sample_data(strained, data_root):
    result_df = run_substring_dedup(strained, f"{data_root}/sf0.01")
    assert_tables_equal(
        result_df, expected(f"{data_root}/sf0.01", "words_left_by_dedup")
    )
    assert "ReusedExchange" in get_physical_plan(result_df)
