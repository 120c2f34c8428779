"""Schema definitions for the input tables."""

_SUBSCRIPTION_FIELDS = {
    "subscription_id": "bigint",
    "customer_id": "bigint",
    "plan_id": "bigint",
    "status": "string",
    "created_at": "timestamp",
    "start_date": "date",
    "end_date": "date",
}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "plans": {
        "plan_id": "bigint",
        "plan_name": "string",
        "plan_tier": "string",
        "monthly_price_usd": "decimal(18,2)",
    },
    "customers": {
        "customer_id": "bigint",
        "company_name": "string",
        "contact_email": "string",
        "churned_at": "timestamp",
    },
    "subscriptions": _SUBSCRIPTION_FIELDS,
    "billing_invoices": {
        "invoice_id": "bigint",
        "subscription_id": "bigint",
        "invoice_date": "date",
        "total_usd": "decimal(18,2)",
    },
    "support_tickets": {
        "ticket_id": "bigint",
        "customer_id": "bigint",
        "created_at": "timestamp",
    },
    "team_members": {"member_id": "bigint", "customer_id": "bigint", "email": "string"},
    "user_activity_logs": {
        "log_id": "bigint",
        "customer_id": "string",
        "customerid": "string",
        "member_id": "bigint",
        "userid": "bigint",
        "raw_timestamp": "string",
        "event_type": "string",
        "session_duration_sec": "double",
        "plan_tier": "string",
        "received_at": "timestamp",
    },
    "product_events": {
        "event_id": "bigint",
        "user_id": "bigint",
        "customer_id": "string",
        "event_type": "string",
        "raw_timestamp": "string",
        "session_duration": "double",
        "client_info": "struct<device:string,page_path:string>",
        "received_at": "timestamp",
    },
    "document_exports": {
        "file_name": "string",
        "line_no": "bigint",
        "collection_name": "string",
        "line_text": "string",
    },
    "subscription_changes": {
        "change_id": "bigint",
        "change_kind": "string",
        "changed_at": "timestamp",
        **_SUBSCRIPTION_FIELDS,
    },
}

BUSINESS_TABLES = (
    "plans",
    "customers",
    "subscriptions",
    "billing_invoices",
    "support_tickets",
    "team_members",
)

# Document fields that may be missing from a collection entirely. Missing fields are read as null.
OPTIONAL_COLUMNS = {
    "user_activity_logs": {"customerid", "userid", "session_duration_sec", "plan_tier"},
    "product_events": set(TABLE_SCHEMAS["product_events"]),
}


def get_table_ddl(table: str) -> str:
    """Return a table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_SCHEMAS[table].items()
    )
