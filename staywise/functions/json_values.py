"""Typed parsers for JSON documents with mixed-type fields.

Fields are parsed as variants. Each parser returns null for a missing field, an explicit null or an
unsupported value, so one malformed field does not invalidate the whole document.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from staywise.functions import ColumnOrName, as_column
from staywise.functions.parsing import DECIMAL_NUMBER, INTEGER

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the content and closing quote of a JSON string.
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+")'

# Maps the first character of a tagged value to its JSON type. Any other character indicates a number.
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def is_document(line: ColumnOrName) -> Column:
    """Check whether a line is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the line is wrapped in an
    array and followed by a sentinel object containing the line's hash. The sentinel is parsed as the
    second element only if the line has no trailing content.
    """
    line_hash = F.xxhash64(line).cast("string")
    wrapped_json = F.concat(
        F.lit("["), line, F.lit(',{"line_hash":'), line_hash, F.lit("}]")
    )
    objects = F.from_json(wrapped_json, "array<struct<line_hash:string>>", _STRICT_JSON)
    return as_column(line).rlike(r"\A\s*\{") & F.get(objects, 1)[
        "line_hash"
    ].eqNullSafe(line_hash)


def parse_document(line: ColumnOrName, schema: StructType | str) -> Column:
    """Parse a line into a struct or map, or return null if it is not exactly one JSON object."""
    return F.when(is_document(line), F.from_json(line, schema))


def parse_declared_fields(line: ColumnOrName, field_names: Iterable[str]) -> Column:
    """Parse a JSON object into a struct of variant fields. Field names are case-sensitive."""
    return parse_document(
        line, StructType([StructField(name, VariantType()) for name in field_names])
    )


def parse_tagged_fields(line: ColumnOrName) -> Column:
    """Parse a line into a string-to-string map, or return null if it is not exactly one JSON object.

    Every key and string value is tagged with an 's' prefix to distinguish "7" from 7 after unquoting.
    Unlike a variant, this representation supports objects with duplicate keys.
    """
    tagged_json = F.regexp_replace(line, f'"{_STRING_TAIL_PATTERN}', '"s$1')
    return F.when(is_document(line), F.from_json(tagged_json, "map<string,string>"))


def json_type(tagged: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'object', 'array' or 'null' for a :func:`parse_tagged_fields` value."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    return F.when(tagged.isNull(), "null").otherwise(
        F.coalesce(type_map[F.left(tagged, F.lit(1))], F.lit("number"))
    )


def untag_json(tagged: Column) -> Column:
    """Strip the tags from a non-string :func:`parse_tagged_fields` value and return its JSON text."""
    return F.regexp_replace(tagged, f'"s{_STRING_TAIL_PATTERN}', '"$1')


def nested(value: Column, field_name: str) -> Column:
    """Extract a field from a variant object."""
    return F.try_variant_get(value, f'$["{field_name}"]', "variant")


def as_string(value: Column) -> Column:
    """Return the value if it is a string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_identifier(value: Column) -> Column:
    """Return strings unchanged and format integral numbers as digits: 7, 7.0 and 7e0 all become '7'."""
    data_type = F.schema_of_variant(value)
    text = value.try_cast("string")
    number = value.try_cast("double")
    return F.when((data_type == "STRING") | text.rlike(INTEGER), text).when(
        (data_type == "DOUBLE") & (number % 1 == 0),
        F.format_string("%.0f", number + 0.0),
    )


def as_integer(value: Column) -> Column:
    """Cast an integral number or integer string to a long, returning null on overflow."""
    parsed_long = F.regexp_extract(as_identifier(value), INTEGER, 0).try_cast("long")
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("long")).otherwise(
        parsed_long
    )


def as_number(value: Column) -> Column:
    """Cast a number or decimal string to a double."""
    is_number = F.schema_of_variant(value).isin("BIGINT", "DOUBLE") | value.try_cast(
        "string"
    ).rlike(DECIMAL_NUMBER)
    return F.when(is_number, value.try_cast("double"))


def as_time_text(value: Column) -> Column:
    """Extract the raw timestamp string from a string, epoch milliseconds or ``{"$date": ...}``."""
    return F.coalesce(as_string(nested(value, "$date")), as_identifier(value))


def as_object_id(value: Column) -> Column:
    """Extract the ObjectId string from ``{"$oid": ...}``."""
    return as_string(nested(value, "$oid"))
