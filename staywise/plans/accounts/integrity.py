"""Data integrity checks for business records that reports would silently drop or duplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.arithmetic import coalesce_zero
from staywise.operators.rows import union_tables
from staywise.operators.skew import filter_rows_with_duplicate_keys

# Integrity check names by entity type.
CHECKS = {
    "customer": ["customer_without_subscription"],
    "subscription": [
        "subscription_without_customer",
        "subscription_without_plan",
        "subscription_without_invoice",
        "subscription_ends_before_start",
        "subscription_with_twin",
    ],
    "invoice": ["invoice_without_subscription"],
    "ticket": ["ticket_without_customer"],
    "member": ["member_without_customer"],
}


def integrity_violations(
    plans: DataFrame,
    customers: DataFrame,
    subscriptions: DataFrame,
    invoices: DataFrame,
    tickets: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Return ``check_name, row_id`` for every violation. Null foreign keys count as unmatched."""
    creation_keys = ["customer_id", "created_at"]
    subscriber_ids = subscriptions.select("customer_id").distinct()
    invoiced_ids = invoices.select("subscription_id").distinct()
    violations_by_check = {
        "customer_without_subscription": customers.join(
            subscriber_ids, "customer_id", "left_anti"
        ),
        "subscription_without_customer": subscriptions.join(
            customers, "customer_id", "left_anti"
        ),
        "subscription_without_plan": subscriptions.join(plans, "plan_id", "left_anti"),
        "subscription_without_invoice": subscriptions.join(
            invoiced_ids, "subscription_id", "left_anti"
        ),
        "subscription_ends_before_start": subscriptions.filter("end_date < start_date"),
        "subscription_with_twin": filter_rows_with_duplicate_keys(
            subscriptions.dropna(subset=creation_keys), creation_keys
        ),
        "invoice_without_subscription": invoices.join(
            subscriptions, "subscription_id", "left_anti"
        ),
        "ticket_without_customer": tickets.join(customers, "customer_id", "left_anti"),
        "member_without_customer": members.join(customers, "customer_id", "left_anti"),
    }
    return union_tables(
        violations_by_check[check].select(
            F.lit(check).alias("check_name"), F.col(f"{entity}_id").alias("row_id")
        )
        for entity, checks in CHECKS.items()
        for check in checks
    )


def integrity_summary(
    violations: DataFrame,
    customers: DataFrame,
    subscriptions: DataFrame,
    invoices: DataFrame,
    tickets: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Return ``check_name, rows_checked, violations`` for every check, including those with no violations."""
    tables = {
        "customer": customers,
        "subscription": subscriptions,
        "invoice": invoices,
        "ticket": tickets,
        "member": members,
    }
    checked_counts = union_tables(
        tables[entity]
        .agg(F.count("*").alias("rows_checked"))
        .select(F.explode(F.lit(checks)).alias("check_name"), "rows_checked")
        for entity, checks in CHECKS.items()
    )
    summary = checked_counts.join(
        violations.groupBy("check_name").count(), "check_name", "left"
    )
    return summary.select(
        "check_name", "rows_checked", coalesce_zero("count").alias("violations")
    )
