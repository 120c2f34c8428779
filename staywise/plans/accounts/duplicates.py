"""Duplicate account detection based on company name, email domain and team members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.arithmetic import safe_divide
from staywise.functions.text import email_domain, folded
from staywise.operators.edit_distance import find_nearest_texts
from staywise.operators.pairs import self_join_pairs
from staywise.operators.rows import repeat_rows, union_tables
from staywise.operators.skew import (
    balanced_join,
    join_group_aggregates,
    filter_rows_with_duplicate_keys,
)
from staywise.sources.scratch import materialize
from staywise.sources.snapshot import read_table, read_tables

# Two accounts are duplicates if they match on all three columns.
DUPLICATE_MATCH_KEYS = ["name", "domain", "email"]


def build_duplicate_match_keys(customers: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``customer_id, company_name``, the match keys and ``seats`` per account and member email.

    Only the name is lowercased and nothing is trimmed. Most accounts have a unique name and domain
    combination and are filtered out before the join to members.
    """
    accounts = customers.dropna(subset=["company_name", "contact_email"]).select(
        "customer_id",
        "company_name",
        F.lower("company_name").alias("name"),
        email_domain("contact_email").alias("domain"),
    )
    candidates = filter_rows_with_duplicate_keys(accounts, ["name", "domain"])
    return (
        balanced_join(members, candidates, ["customer_id"], right_keys=customers)
        .filter("email IS NOT NULL")
        .groupBy("customer_id", "company_name", *DUPLICATE_MATCH_KEYS)
        .agg(F.count("*").alias("seats"))
    )


def duplicate_accounts(customers: DataFrame, members: DataFrame) -> DataFrame:
    """Return account pairs with the same name and domain, one row per pair of seats with the same email."""
    pairs = self_join_pairs(
        materialize(build_duplicate_match_keys(customers, members)),
        DUPLICATE_MATCH_KEYS,
        "customer_id",
    )
    return repeat_rows(pairs, F.col("seats_1") * F.col("seats_2")).selectExpr(
        "customer_id_1 AS customer_1",
        "customer_id_2 AS customer_2",
        "company_name_1 AS company_1",
        "company_name_2 AS company_2",
        "domain AS domain_1",
        "domain AS domain_2",
        "email AS overlapping_member_email",
    )


def normalize_customer_identities(customers: DataFrame) -> DataFrame:
    """Return ``customer_id`` with the trimmed, lowercased ``name`` and ``domain``. Blank values become null."""
    return customers.select(
        "customer_id",
        folded("company_name").alias("name"),
        folded(email_domain("contact_email")).alias("domain"),
    )


def normalize_member_emails(members: DataFrame) -> DataFrame:
    """Return each seat's ``customer_id`` and trimmed, lowercased email ``address``, dropping rows missing either."""
    return members.select("customer_id", folded("email").alias("address")).dropna()


def count_team_members(member_emails: DataFrame) -> DataFrame:
    """Count each account's members as ``customer_id, team``. Expects deduplicated ``member_emails``."""
    return member_emails.groupBy("customer_id").agg(F.count("*").alias("team"))


def shared_member_pairs(customers: DataFrame, members: DataFrame) -> DataFrame:
    """Return account pairs that share member emails, with overlap metrics and name and domain match flags.

    An email shared by n accounts produces n(n - 1)/2 rows. ``shared_member_networks`` groups the same
    accounts with linear output size.
    """
    member_emails = normalize_member_emails(members).distinct()
    profiles = normalize_customer_identities(customers).join(
        count_team_members(member_emails), "customer_id"
    )
    shared_seats = materialize(
        join_group_aggregates(
            filter_rows_with_duplicate_keys(member_emails, ["address"]),
            profiles,
            ["customer_id"],
        )
    )
    return (
        self_join_pairs(shared_seats, ["address"], "customer_id")
        .groupBy(
            F.col("customer_id_1").alias("customer_1"),
            F.col("customer_id_2").alias("customer_2"),
        )
        .agg(
            F.count("*").alias("shared_members"),
            safe_divide(F.count("*"), F.expr("max(team_1 + team_2) - count(*)")).alias(
                "jaccard"
            ),
            F.bool_or(F.expr("(name_1 = name_2) IS TRUE")).alias("same_name"),
            F.bool_or(F.expr("(domain_1 = domain_2) IS TRUE")).alias("same_domain"),
        )
    )


def find_similar_company_names(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find each account's closest name match within ``max_edits`` among other accounts on its email domain.

    Exact matches are found by grouping, so the edit-distance search processes each distinct name only once.
    """
    accounts = (
        normalize_customer_identities(customers)
        .dropna()
        .toDF("customer_id", "text", "scope")
    )
    distinct_names = materialize(
        accounts.groupBy("scope", "text").agg(
            F.min("customer_id").alias("id"), F.count("*").alias("accounts")
        )
    )
    duplicate_names = distinct_names.filter("accounts > 1")
    duplicate_pairs = join_group_aggregates(
        accounts, duplicate_names, ["scope", "text"]
    ).filter("customer_id != id")
    symmetric_pairs = F.array(
        F.struct("customer_id", F.col("id").alias("match_id")),
        F.struct(
            F.col("id").alias("customer_id"), F.col("customer_id").alias("match_id")
        ),
    )
    exact_matches = (
        duplicate_pairs.select(F.inline(symmetric_pairs))
        .groupBy("customer_id")
        .agg(F.min("match_id").alias("match_id"), F.lit(0).alias("edits"))
    )
    fuzzy_matches = find_nearest_texts(distinct_names.drop("accounts"), max_edits).join(
        duplicate_names, "id", "left_anti"
    )
    return union_tables(
        [exact_matches, fuzzy_matches.withColumnRenamed("id", "customer_id")]
    )


def run_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that share a company name, an email domain and a team member."""
    return duplicate_accounts(
        *read_tables(spark, data_dir, "customers", "team_members")
    )


def run_shared_member_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with team members in common."""
    return shared_member_pairs(
        *read_tables(spark, data_dir, "customers", "team_members")
    )


def run_similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's closest exact or fuzzy name match on the same email domain."""
    return find_similar_company_names(read_table(spark, data_dir, "customers"))
