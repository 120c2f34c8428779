"""Unsupervised record linkage to estimate the probability that two accounts are the same company.

Implements the Fellegi-Sunter (1969) model, fitted by expectation-maximisation (EM). Spark generates
and compares candidate pairs. Fitting needs only the pair count for each of the 64 possible agreement
patterns and the rate at which two random accounts agree (the u-probabilities).
"""

import math
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.arithmetic import coalesce_zero, safe_divide
from staywise.functions.text import core_name, email_domain, folded
from staywise.operators.pairs import self_join_pairs, suffix_columns
from staywise.operators.rows import literal_table, union_tables
from staywise.operators.skew import (
    join_group_aggregates,
    filter_rows_with_duplicate_keys,
)
from staywise.operators.windows import (
    with_window_columns,
    previous,
    with_global_row_number,
)
from staywise.plans.accounts.duplicates import (
    DUPLICATE_MATCH_KEYS,
    build_duplicate_match_keys,
    normalize_member_emails,
    find_similar_company_names,
    count_team_members,
)
from staywise.session import run_concurrently
from staywise.sources.files import write_table
from staywise.sources.scratch import materialize, resolve_output_folder
from staywise.sources.snapshot import read_validated_tables

# Each signal is 0 (disagreement), 1 (weak agreement), 2 (strong agreement) or UNKNOWN.
SIGNALS = ["name_agreement", "domain_agreement", "team_agreement"]
UNKNOWN = -1

_PAIR_KEYS = ["customer_id_1", "customer_id_2"]
_MAX_TYPO_EDITS = 2

# A single shared member may be an adviser, so it is weak evidence below this Jaccard similarity.
_STRONG_OVERLAP = 0.25

# A domain with more company names than this is treated as an email provider, so sharing it is weak evidence.
_MAX_NAMES_PER_COMPANY_DOMAIN = 10

# Prior pseudocounts for each agreement level. They initialise the fit and stabilise it on small samples.
_PRIOR_MATCHES = np.array([0.2, 0.4, 1.4])
_ITERATIONS = 200

_FIELDS = ("name", "domain", "address")


def build_account_profiles(
    customers: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return account profiles (``name``, ``domain``, ``team`` size) and seats with a shared email ``address``."""
    normalized = materialize(
        customers.withColumns(
            {
                "name": core_name("company_name"),
                "domain": folded(email_domain("contact_email")),
            }
        )
    )
    emails = normalize_member_emails(members).distinct()
    domains = normalized.groupBy("domain").agg(
        (F.count_distinct("name") > _MAX_NAMES_PER_COMPANY_DOMAIN).alias("on_provider")
    )
    profiles = join_group_aggregates(normalized, domains, ["domain"]).join(
        count_team_members(emails), "customer_id", "left"
    )
    return materialize(profiles), materialize(
        filter_rows_with_duplicate_keys(emails, ["address"]).join(
            normalized, "customer_id"
        )
    )


def generate_candidate_pairs(
    profiles: DataFrame, shared_seats: DataFrame, members: DataFrame
) -> DataFrame:
    """Return distinct candidate account pairs, with ``customer_id_1 < customer_id_2``.

    Includes all pairs that share a name, domain and member, by either the duplicate match keys or the
    normalised profile fields, plus each account's closest name match within its domain. Accounts sharing
    only one or two of the fields are chained, which connects large groups without enumerating every pair.
    """
    match_keys = build_duplicate_match_keys(profiles, members)
    pair_tasks = [
        lambda: self_join_pairs(shared_seats, _FIELDS, "customer_id").select(
            *_PAIR_KEYS
        ),
        lambda: self_join_pairs(
            materialize(match_keys), DUPLICATE_MATCH_KEYS, "customer_id"
        ).select(*_PAIR_KEYS),
        lambda: find_similar_company_names(
            profiles.withColumn("company_name", F.col("name"))
        ).drop("edits"),
        lambda: _link_adjacent_accounts(profiles, shared_seats),
    ]
    links = union_tables(
        pairs.toDF("a", "b")
        for pairs in run_concurrently(profiles.sparkSession, pair_tasks)
    ).filter("a != b")
    return (
        links.select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF(*_PAIR_KEYS)
        .distinct()
    )


def _link_adjacent_accounts(profiles: DataFrame, shared_seats: DataFrame) -> DataFrame:
    """Link each account to the previous ID in each block. An email provider domain alone is not a blocking key."""
    blocking_rules = [
        (profiles, ["name"]),
        (profiles.filter("NOT on_provider"), ["domain"]),
        (profiles, ["name", "domain"]),
        (shared_seats, ["address"]),
        (shared_seats, ["name", "address"]),
        (shared_seats, ["domain", "address"]),
    ]
    blocks = union_tables(
        df.select("customer_id", *keys).dropna() for df, keys in blocking_rules
    )
    chained = with_window_columns(
        blocks,
        _FIELDS,
        ["customer_id"],
        {"older": previous("customer_id")},
        spread=True,
    )
    return chained.select("older", "customer_id")


def compare_accounts(
    pairs: DataFrame, profiles: DataFrame, shared_seats: DataFrame
) -> DataFrame:
    """Return each pair with its names, domains, ``shared_members`` count and the three :data:`SIGNALS`."""
    pairs = materialize(
        pairs.join(suffix_columns(profiles, 1), "customer_id_1").join(
            suffix_columns(profiles, 2), "customer_id_2"
        )
    )
    edit_distance = F.levenshtein("name_1", "name_2", _MAX_TYPO_EDITS)
    shared_count = coalesce_zero("count")
    jaccard = safe_divide(
        shared_count, F.col("team_1") + F.col("team_2") - shared_count
    )
    same_domain = F.col("domain_1") == F.col("domain_2")
    agreements = {
        "name_agreement": (edit_distance >= 0, edit_distance == 0),
        "domain_agreement": (same_domain, same_domain & ~F.col("on_provider_1")),
        "team_agreement": (
            jaccard > 0,
            (jaccard >= _STRONG_OVERLAP) | (shared_count > 1),
        ),
    }
    return pairs.join(
        _count_shared_members(pairs, shared_seats), _PAIR_KEYS, "left"
    ).select(
        F.col("customer_id_1").alias("customer_1"),
        F.col("customer_id_2").alias("customer_2"),
        *(
            f"{column}_{side}"
            for column in ("company_name", "domain")
            for side in (1, 2)
        ),
        shared_count.alias("shared_members"),
        *(
            F.coalesce(weak.cast("long") + strong.cast("long"), F.lit(UNKNOWN)).alias(
                signal
            )
            for signal, (weak, strong) in agreements.items()
        ),
    )


def _count_shared_members(pairs: DataFrame, seats: DataFrame) -> DataFrame:
    """Count shared members per pair, expanding only the smaller team to limit join fan-out on large accounts."""
    return (
        pairs.dropna(subset=["team_1", "team_2"])
        .selectExpr(
            *_PAIR_KEYS,
            "if(team_1 <= team_2, customer_id_1, customer_id_2) AS customer_id",
        )
        .join(seats, "customer_id")
        .withColumn(
            "customer_id",
            F.expr("if(customer_id = customer_id_1, customer_id_2, customer_id_1)"),
        )
        .join(seats, ["customer_id", "address"], "left_semi")
        .groupBy(*_PAIR_KEYS)
        .count()
    )


def estimate_chance_agreement(
    profiles: DataFrame, shared_seats: DataFrame, comparisons: DataFrame
) -> np.ndarray:
    """Estimate the u-probabilities: the fraction of all account pairs at each level of each signal.

    Exact agreement is counted from value frequencies across all accounts, because candidate pairs agree on
    something by construction. Only typos and strong overlaps, which cannot be derived from frequencies,
    are counted from ``comparisons``.
    """

    def count_pairs_by_key(df: DataFrame, *keys: str) -> float:
        return (
            df.select(*keys)
            .dropna()
            .groupBy(*keys)
            .count()
            .selectExpr("sum(count / 2 * (count - 1))")
            .first()[0]
        )

    count_tasks = [
        lambda: comparisons.filter("name_agreement = 1").count(),
        lambda: count_pairs_by_key(profiles, "name"),
        lambda: count_pairs_by_key(profiles.filter("on_provider"), "domain"),
        lambda: count_pairs_by_key(profiles.filter("NOT on_provider"), "domain"),
        lambda: count_pairs_by_key(shared_seats, "address"),
        lambda: comparisons.filter("team_agreement = 2").count(),
    ]
    agreement_counts = np.reshape(
        [count or 0 for count in run_concurrently(profiles.sparkSession, count_tasks)],
        (len(SIGNALS), 2),
    )
    level_counts = (
        np.column_stack(
            [
                np.maximum(
                    math.comb(profiles.count(), 2) - agreement_counts.sum(axis=1), 0
                ),
                agreement_counts,
            ]
        )
        + 1
    )
    return level_counts / level_counts.sum(axis=1, keepdims=True)


def fit_match_model(
    comparisons: DataFrame, u_probs: np.ndarray, all_pairs: float
) -> DataFrame:
    """Fit the model and return the ``pairs`` count and ``match_probability`` of every possible agreement pattern."""
    observed_counts = {
        tuple(row[:-1]): row[-1]
        for row in comparisons.groupBy(*SIGNALS).count().collect()
    }
    patterns = list(product(range(UNKNOWN, 3), repeat=len(SIGNALS)))
    pair_counts = [observed_counts.get(pattern, 0) for pattern in patterns]
    probabilities = _estimate_match_probabilities(
        np.array(patterns), np.array(pair_counts), u_probs, all_pairs
    ).tolist()
    rows = [
        (*pattern, *stats)
        for pattern, *stats in zip(patterns, pair_counts, probabilities, strict=True)
    ]
    schema = ", ".join(f"{name} bigint" for name in [*SIGNALS, "pairs"])
    return literal_table(
        comparisons.sparkSession, rows, f"{schema}, match_probability double"
    )


def _estimate_match_probabilities(
    patterns: np.ndarray, pair_counts: np.ndarray, u_probs: np.ndarray, all_pairs: float
) -> np.ndarray:
    """Run EM, alternately estimating the expected matches per pattern and refitting the m-probabilities."""
    # Indexed by [pattern, signal, level]. An unknown signal sets no level, so it contributes no evidence.
    level_mask = patterns[:, :, None] == np.arange(3)
    probabilities = ((patterns > 0).sum(axis=1) > 1).astype(float)
    for _ in range(_ITERATIONS):
        matches = pair_counts * probabilities
        counts = np.tensordot(matches, level_mask, axes=1) + _PRIOR_MATCHES
        # Enforce monotonicity so that stronger agreement never gets a lower weight than weaker agreement.
        bayes_factors = np.maximum.accumulate(
            counts / counts.sum(axis=1, keepdims=True) / u_probs, axis=1
        )
        odds = (
            (matches.sum() + 1)
            / (all_pairs - matches.sum() + 1)
            * np.where(level_mask, bayes_factors, 1).prod(axis=(1, 2))
        )
        probabilities = 1 - 1 / (1 + odds)
    return probabilities


def rank_for_review(comparisons: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``match_probability`` and ``review_rank`` to the compared pairs, ranking the most likely match first."""
    scored = comparisons.join(model, SIGNALS).select(
        *comparisons.columns, "match_probability"
    )
    order = [
        F.desc("match_probability"),
        F.desc("shared_members"),
        "customer_1",
        "customer_2",
    ]
    return (
        with_global_row_number(scored, order)
        .drop("out_of")
        .withColumnRenamed("position", "review_rank")
    )


def run_duplicate_account_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the account match model, then rank candidate pairs for review."""
    customers, members = read_validated_tables(
        spark, data_dir, "customers", "team_members"
    )
    profiles, shared_seats = build_account_profiles(customers, members)
    comparisons = materialize(
        compare_accounts(
            generate_candidate_pairs(profiles, shared_seats, members),
            profiles,
            shared_seats,
        )
    )
    u_probs = estimate_chance_agreement(profiles, shared_seats, comparisons)
    fitted = fit_match_model(
        comparisons, u_probs, all_pairs=math.comb(profiles.count(), 2)
    )
    model = write_table(
        fitted, f"{resolve_output_folder(spark, output_dir)}/match_model"
    )
    return rank_for_review(comparisons, model)
