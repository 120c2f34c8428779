"""Connected components of accounts that are linked directly or transitively."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.arithmetic import to_money
from staywise.operators.components import connected_components, link_by_keys
from staywise.operators.skew import join_group_aggregates
from staywise.plans.accounts.duplicates import (
    DUPLICATE_MATCH_KEYS,
    build_duplicate_match_keys,
    normalize_member_emails,
)
from staywise.plans.revenue.lifetime_value import compute_customer_lifetime_values
from staywise.sources.scratch import materialize
from staywise.sources.snapshot import read_tables


def duplicate_account_groups(
    customers: DataFrame,
    members: DataFrame,
    subscriptions: DataFrame,
    invoices: DataFrame,
) -> DataFrame:
    """Return each account with its duplicate group's canonical id, size and total lifetime value."""
    edges = link_by_keys(
        materialize(build_duplicate_match_keys(customers, members)),
        DUPLICATE_MATCH_KEYS,
        "customer_id",
    )
    account_components = customers.join(
        _find_account_components(edges), "customer_id", "left"
    ).select("customer_id", F.coalesce("component", "customer_id").alias("component"))
    group_stats = (
        account_components.join(
            compute_customer_lifetime_values(subscriptions, invoices),
            "customer_id",
            "left",
        )
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("group_id"),
            F.count("*").alias("group_size"),
            to_money(F.sum("lifetime_value")).alias("group_lifetime_value"),
        )
    )
    return join_group_aggregates(account_components, group_stats, ["component"]).drop(
        "component"
    )


def shared_member_networks(customers: DataFrame, members: DataFrame) -> DataFrame:
    """Return each account that shares a member with another, with its network's size and churn count."""
    member_emails = normalize_member_emails(members).join(
        customers, "customer_id", "left_semi"
    )
    account_components = _find_account_components(
        link_by_keys(member_emails, ["address"], "customer_id")
    )
    network_stats = (
        account_components.join(customers, "customer_id")
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("network_id"),
            F.count("*").alias("network_size"),
            F.count("churned_at").alias("churned_accounts"),
        )
    )
    return join_group_aggregates(account_components, network_stats, ["component"]).drop(
        "component"
    )


def _find_account_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).withColumnRenamed("node", "customer_id")


def run_duplicate_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate accounts transitively and compute each group's combined lifetime value."""
    return duplicate_account_groups(
        *read_tables(
            spark,
            data_dir,
            "customers",
            "team_members",
            "subscriptions",
            "billing_invoices",
        )
    )


def run_shared_member_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find networks of accounts connected by shared team members and report their churn."""
    return shared_member_networks(
        *read_tables(spark, data_dir, "customers", "team_members")
    )
