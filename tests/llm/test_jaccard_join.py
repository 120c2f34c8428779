"""Tests for token-combination prefix signatures and the Jaccard join, using a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from staywise.llm.jaccard_join import JaccardJoin, run_similar_documents
from staywise.llm.prefixes import prefix_signatures
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    documents,
    expected,
    with_colliding_columns,
    random_words,
)
from tests.support import assert_rows_equal, assert_tables_equal


def build_shingles(text: str, width: int) -> frozenset:
    words = text.encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(2)
        )
    return edited


@pytest.mark.parametrize(
    "threshold",
    [Fraction(1, 10), Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)],
)
def test_similar_sets_share_signature_within_depth_bound(threshold):
    rng = np.random.default_rng(1)
    for _ in range(400):
        bands = rng.choice(rng.choice([0, 1, 3, 5, 9], 2), 64).astype(np.uint8)
        union = rng.integers(0, 1 << 60, rng.integers(1, 90)).astype(np.uint64)
        # Worst case: the sets differ as much as the threshold allows, and the differing tokens are the rarest.
        union = union[np.lexsort((union, bands[union % 64]))]
        diff_size = int(len(union) * (1 - threshold))
        in_first = rng.random(diff_size) < rng.choice([0, 0.5, 1])
        signature_sets = []
        for exclusive in (union[:diff_size][in_first], union[:diff_size][~in_first]):
            signatures, depths = prefix_signatures(
                np.concatenate([exclusive, union[diff_size:]]), bands, threshold
            )
            signature_sets.append(set(signatures[depths <= len(exclusive)].tolist()))
        assert signature_sets[0] & signature_sets[1]


def test_indexes_rare_tokens_individually_and_frequent_tokens_only_in_combination():
    tokens = np.random.default_rng(1).integers(0, 1 << 60, 199).astype(np.uint64)
    tokens[99] = 0
    for band, should_overlap in ((0, True), (1, False), (9, False)):
        bands = np.full(64, band, np.uint8)
        left, right = (
            set(prefix_signatures(subset, bands, Fraction(4, 5))[0])
            for subset in (tokens[:100], tokens[99:])
        )
        assert bool(left & right) == should_overlap


@pytest.mark.parametrize(
    ("width", "threshold", "tuning"),
    [
        (5, 0.8, {}),
        (3, 0.9, {"counters": 4096, "block_shingles": 1_500, "crowded_nodes": 4}),
    ],
)
def test_clusters_and_edges_match_brute_force(spark, width, threshold, tuning):
    rng = random.Random(width)
    template, chained, texts = random_words(rng, 90), random_words(rng, 120), []
    for _ in range(60):
        chained = apply_random_edits(rng, chained, 1)
        original = random_words(rng, rng.randint(1, 140))
        texts += [
            apply_random_edits(rng, template, rng.randrange(4)),
            chained,
            original,
            apply_random_edits(rng, original, rng.randrange(3)),
        ]
    texts = [" ".join(text) for text in rng.sample(texts, len(texts)) if text]
    sets = [build_shingles(text, width) for text in texts]
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    ]
    edges = [pair for pair in pairs if pair[2] >= threshold]
    component_ids = list(range(len(sets)))
    for a, b, _ in edges:
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_id if component_id == max_id else component_id
            for component_id in component_ids
        ]
    set_ids = [sets.index(shingles) for shingles in sets]

    join = JaccardJoin(documents(spark, enumerate(texts)), width, threshold, **tuning)
    assert_rows_equal(
        join.classes(),
        zip(range(len(sets)), map(len, sets), component_ids, strict=True),
    )
    assert_rows_equal(join.membership(), enumerate(set_ids))
    assert_rows_equal(
        join.links(),
        [
            (a, b, jaccard)
            for a, b, jaccard in edges
            if (set_ids[a], set_ids[b]) == (a, b)
        ],
    )


def test_handles_edge_case_rows_long_texts_and_column_name_collisions(spark):
    words = random_words(random.Random(1), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Ab É"),
        (5, "aB\tÉ"),
        (5, "aB\tÉ"),
        (6, "ab é"),
        (6, "ab é"),
    ]
    rows += [(None, "AB É"), (None, "alone")]
    rows += [
        (7, " ".join(words)),
        (8, " ".join(words[15_000:])),
        (9, " ".join(words[:500])),
    ]
    df = with_colliding_columns(documents(spark, rows))
    join = JaccardJoin(df)
    short_doc_classes = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (6, 1, 6),
    ]
    assert_rows_equal(
        join.classes(),
        [
            *short_doc_classes,
            (None, 1, 4),
            (None, 1, None),
            (7, 99_996, 7),
            (8, 84_996, 7),
            (9, 496, 9),
        ],
    )
    assert_rows_equal(
        join.representatives(),
        [(*rows[i], *COLLIDING_COLUMN_NAMES) for i in (0, 1, 2, 3, 6, 9, 10, 12)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(JaccardJoin(documents(spark, [])).classes(), [])


def test_sample_matches_reference_sql(strained, data_root):
    sample_dir = f"{data_root}/sf0.01"
    assert_tables_equal(
        run_similar_documents(strained, sample_dir),
        expected(sample_dir, "similar_document_classes"),
    )
