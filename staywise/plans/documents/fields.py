"""Field definitions for the two collections, and parsing of export lines into those columns."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions.json_values import (
    as_identifier,
    as_integer,
    as_number,
    as_object_id,
    as_string,
    as_time_text,
    parse_declared_fields,
    nested,
)

QUARANTINE_COLUMNS = ["file_name", "line_no", "collection_name", "line_text"]


class Field(NamedTuple):
    """A document field's exact source name and the function that converts its value to a column."""

    name: str
    read: Callable[[Column], Column]


def _as_client_info(value: Column) -> Column:
    return F.struct(
        *(
            as_string(nested(value, name)).alias(name)
            for name in ("device", "page_path")
        )
    )


COLLECTIONS: Mapping[str, Mapping[str, Field]] = {
    "user_activity_logs": {
        "doc_id": Field("_id", as_object_id),
        "customer_id": Field("customer_id", as_identifier),
        "customerid": Field("customerId", as_identifier),
        "member_id": Field("member_id", as_integer),
        "userid": Field("userId", as_integer),
        "raw_timestamp": Field("timestamp", as_time_text),
        "event_type": Field("event_type", as_string),
        "session_duration_sec": Field("session_duration_sec", as_number),
        "plan_tier": Field("plan_tier", as_string),
    },
    "product_events": {
        "user_id": Field("user_id", as_integer),
        "customer_id": Field("customer_id", as_identifier),
        "event_type": Field("event_type", as_string),
        "raw_timestamp": Field("timestamp", as_time_text),
        "session_duration": Field("session_duration", as_number),
        "client_info": Field("client_info", _as_client_info),
    },
}


def parse_collection_lines(lines: DataFrame, collection: str) -> DataFrame:
    """Parse a collection's lines into its declared columns, keeping ``line_text`` only for malformed lines.

    This lets a single parsing pass produce both the valid documents and the quarantined records.
    """
    fields = COLLECTIONS[collection]
    parsed = lines.filter(F.col("collection_name") == collection).withColumn(
        "document",
        parse_declared_fields("line_text", (field.name for field in fields.values())),
    )
    document = F.col("document")
    raw_values = parsed.select(
        "file_name",
        "line_no",
        "collection_name",
        F.when(document.isNull(), F.col("line_text")).alias("line_text"),
        *(document[field.name].alias(column) for column, field in fields.items()),
    )
    return raw_values.withColumns(
        {column: field.read(F.col(column)) for column, field in fields.items()}
    )
