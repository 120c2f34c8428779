"""Detection of billing errors that inflate customer lifetime value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.operators.skew import join_group_aggregates
from staywise.sources.snapshot import read_table

_DUPLICATE_CHARGE_KEYS = ["subscription_id", "invoice_date", "total_usd"]


def find_double_billed_invoices(invoices: DataFrame) -> DataFrame:
    """Return invoices that duplicate the subscription, date and amount of an invoice with a lower ID.

    ``original_invoice_id`` is the lowest ID in each duplicate group. Credit notes and zero-amount
    invoices are excluded because they do not overcharge the customer.
    """
    charges = invoices.dropna(subset=_DUPLICATE_CHARGE_KEYS).filter("total_usd > 0")
    duplicate_groups = (
        charges.groupBy(*_DUPLICATE_CHARGE_KEYS)
        .agg(
            F.min("invoice_id").alias("original_invoice_id"),
            F.count("*").alias("invoices"),
        )
        .filter("invoices > 1")
    )
    return (
        join_group_aggregates(charges, duplicate_groups, _DUPLICATE_CHARGE_KEYS)
        .filter("invoice_id > original_invoice_id")
        .select("invoice_id", "original_invoice_id", *_DUPLICATE_CHARGE_KEYS)
    )


def run_double_billed_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refund candidates: invoices that duplicate an earlier charge under a new ID."""
    return find_double_billed_invoices(read_table(spark, data_dir, "billing_invoices"))
