"""Field profiling and schema inference for documents without a declared schema."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from staywise.functions.arithmetic import safe_divide
from staywise.functions.json_values import (
    json_type,
    parse_tagged_fields,
    parse_document,
    untag_json,
)
from staywise.operators.rows import with_non_null_column
from staywise.operators.skew import join_group_aggregates
from staywise.sources.exports import read_export_lines
from staywise.sources.scratch import materialize

# A field with more distinct nested keys than this is assumed to have dynamic keys and is kept as a JSON string.
_MAX_STRUCT_FIELDS = 1_000

# Matches integers long enough to risk losing precision as a double.
_LONG_INTEGER_PATTERN = r"(?:\A|[\[:,\s])-?\d{16}"

_ORIGIN_COLUMNS = ["collection_name", "file_name", "line_no"]

# Match a field name and its colon, or a type that may need replacing, in a variant schema string.
_FIELD_NAME_PATTERN = r"(?:`(?:[^`]++|``)*+`|\w+):"
_FIELD_NAME_OR_VARIANT_TYPE_PATTERN = re.compile(
    rf"{_FIELD_NAME_PATTERN}|(OBJECT<>|OBJECT|VARIANT|VOID|DOUBLE)"
)
_COLUMN_TYPES = {
    "OBJECT<>": "STRING",
    "OBJECT": "STRUCT",
    "VARIANT": "STRING",
    "VOID": "STRING",
}


def document_field_profile(lines: DataFrame) -> DataFrame:
    """Count documents by collection, top-level field and JSON type, including those missing the field."""
    counts = materialize(
        _explode_fields(lines)
        .groupBy(
            "collection_name",
            "field_name",
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(F.count("*").alias("documents"))
    )
    collection_totals = counts.filter("field_name IS NULL").selectExpr(
        "collection_name", "documents AS all_documents"
    )
    present = join_group_aggregates(
        counts.filter("field_name IS NOT NULL"), collection_totals, ["collection_name"]
    )
    absent = present.groupBy("collection_name", "field_name", "all_documents").agg(
        F.lit("absent").alias("json_type"),
        (F.col("all_documents") - F.sum("documents")).alias("documents"),
    )
    return present.unionByName(absent.filter("documents > 0")).select(
        *counts.columns, safe_divide("documents", "all_documents").alias("share")
    )


def infer_document_table(lines: DataFrame) -> DataFrame:
    """Return one row per document, with source metadata and a column for every top-level field found.

    Inference scans all documents so rare fields are not missed. Objects become structs and arrays stay
    arrays. Values with no lossless common type fall back to strings, with objects and arrays serialized
    as JSON. Case-insensitive column name collisions are resolved with a numeric suffix.
    """
    schema = _infer_schema(lines)
    parsed = with_non_null_column(
        lines, "document", parse_document("line_text", schema)
    )
    return parsed.select(*_ORIGIN_COLUMNS, "document.*").toDF(
        *_make_names_unique(_ORIGIN_COLUMNS + schema.names)
    )


def _infer_schema(lines: DataFrame) -> StructType:
    value = F.col("value")
    json_text = F.when(json_type(value) == "string", '""').otherwise(
        F.coalesce(untag_json(value), F.lit("null"))
    )
    # A duplicate nested key fails variant parsing for the whole document. Parse per field and treat that one as a string.
    sample_value = F.coalesce(
        "variant", F.try_parse_json("text"), F.parse_json(F.lit('""'))
    )
    field_schemas = materialize(
        _explode_fields(lines)
        .filter("field_name IS NOT NULL")
        .withColumn("text", json_text)
        .groupBy("field_name", F.schema_of_variant(sample_value).alias("shape"))
        .agg(
            F.first(sample_value).alias("example"),
            F.bool_or(F.col("text").rlike(_LONG_INTEGER_PATTERN)).alias(
                "has_long_integer"
            ),
        )
    )
    nested_keys = field_schemas.select(
        "field_name",
        F.explode(F.regexp_extract_all("shape", F.lit(_FIELD_NAME_PATTERN), 0)),
    ).distinct()
    dynamic_key_fields = [
        row[0]
        for row in nested_keys.groupBy("field_name")
        .count()
        .filter(f"count > {_MAX_STRUCT_FIELDS}")
        .collect()
    ]
    grouped = field_schemas.filter(
        ~F.col("field_name").isin(dynamic_key_fields)
    ).groupBy("field_name")
    merged_schemas = grouped.agg(
        F.schema_of_variant_agg("example"), F.bool_or("has_long_integer")
    ).collect()
    field_types = {
        name: _infer_column_type(*type_info) for name, *type_info in merged_schemas
    } | dict.fromkeys(dynamic_key_fields, StringType())
    return StructType(
        [StructField(name, field_types[name]) for name in sorted(field_types)]
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    """Explode each document into one row per ``field_name``, plus a null-named row used to count documents."""
    field_names = F.array_append(
        F.array_distinct(F.map_keys("fields")), F.lit(None).cast("string")
    )
    return (
        lines.withColumn("fields", parse_tagged_fields("line_text"))
        .withColumn("variants", F.from_json("line_text", "map<string,variant>"))
        .withColumn("name", F.explode(field_names))
        .withColumn("field_name", F.expr("substr(name, 2)"))
        .selectExpr(
            "collection_name",
            "field_name",
            "fields[name] AS value",
            "variants[field_name] AS variant",
        )
    )


def _infer_column_type(variant_schema: str, has_long_integer: bool) -> DataType:
    type_mapping = _COLUMN_TYPES | ({"DOUBLE": "STRING"} if has_long_integer else {})
    return DataType.fromDDL(
        _FIELD_NAME_OR_VARIANT_TYPE_PATTERN.sub(
            lambda match: type_mapping.get(match[1], match[0]), variant_schema
        )
    )


def _make_names_unique(names: list[str]) -> list[str]:
    used_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names[candidate.lower()] = candidate
    return list(used_names.values())


def run_document_field_profile(
    spark: SparkSession, data_dir: str, json_lines: bool = False
) -> DataFrame:
    """Profile exported document fields, reporting their types and how often they are null or absent."""
    return document_field_profile(read_export_lines(spark, data_dir, json_lines))


def run_infer_document_table(
    spark: SparkSession,
    data_dir: str,
    collection: str | None = None,
    json_lines: bool = False,
) -> DataFrame:
    """Load exported documents from one or all collections into a table with an inferred schema."""
    lines = read_export_lines(spark, data_dir, json_lines)
    return infer_document_table(
        lines
        if collection is None
        else lines.filter(F.col("collection_name") == collection)
    )
