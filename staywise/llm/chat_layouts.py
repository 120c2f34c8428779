"""Normalize chat records of different layouts into turns by schema fingerprinting. Uses only Spark SQL functions.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. Each distinct
fingerprint is matched to the first layout whose required paths it contains. The layout defines how to extract turns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.sources.scratch import materialize


@dataclass(frozen=True)
class Turn:
    """Extracts one turn with a fixed role by joining the fields at ``paths`` with blank lines.

    The first field is required unless the turn is ``optional``. Optional turns with no text are omitted.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def required(self) -> list[str]:
        """Return the field paths a record must contain."""
        return [] if self.optional else [self.paths[0]]

    def turns(self, record: Column) -> Column:
        """Extract the turns from a parsed record."""
        text = F.concat_ws(
            "\n\n",
            *(
                F.nullif(_get_variant_field(record, path), F.lit(""))
                for path in self.paths
            ),
        )
        turns = F.array(_turn(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """Extracts one turn per element of the array at ``path``. ``roles`` renames roles; unmapped ones are unchanged.

    If the text is an array of parts, their ``part_text`` fields are concatenated.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    part_text: str = "text"

    def required(self) -> list[str]:
        """Return the field paths a record must contain."""
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        """Extract the turns from a parsed record."""
        return F.transform(
            _get_variant_field(record, self.path, "array<variant>"),
            lambda message: self._turn(message),
        )

    def _turn(self, message: Column) -> Column:
        role = _get_variant_field(message, self.role)
        role_cases = [
            F.when(role == source, target) for source, target in self.roles.items()
        ]
        parts = F.transform(
            _get_variant_field(message, self.text, "array<variant>"),
            lambda part: _get_variant_field(part, self.part_text),
        )
        return _turn(
            F.coalesce(*role_cases, role),
            F.coalesce(F.array_join(parts, ""), _get_variant_field(message, self.text)),
        )


Layouts = Mapping[str, Sequence[Turn | Messages]]

_SYSTEM = Turn("system", ("system",), optional=True)

# Common layouts of instruction and chat data, in priority order: the first match is used.
LAYOUTS: Layouts = {
    "messages": (_SYSTEM, Messages("messages", "role", "content")),
    "speakers": (
        _SYSTEM,
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "parts": (Messages("contents", "role", "parts", {"model": "assistant"}),),
    "request_log": (
        Messages("request.messages", "role", "content"),
        Turn("assistant", ("response.message.content",)),
    ),
    "instruction": (
        _SYSTEM,
        Turn("user", ("instruction", "input")),
        Turn("assistant", ("output",)),
    ),
    "instruction_context": (
        _SYSTEM,
        Turn("user", ("instruction", "context")),
        Turn("assistant", ("response",)),
    ),
    "prompt_completion": (
        _SYSTEM,
        Turn("user", ("prompt",)),
        Turn("assistant", ("completion",)),
    ),
    "prompt_response": (
        _SYSTEM,
        Turn("user", ("prompt",)),
        Turn("assistant", ("response",)),
    ),
}


def normalize_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Parse the JSON in ``record`` and add its ``fingerprint``, ``layout`` name and ``turns`` (role, text).

    Records that are null, empty, not a JSON object, over Spark's size limit for a JSON value or in an unknown
    layout are kept with null layout and turns. Null roles and texts become empty strings, and unknown fields
    are ignored. Duplicates are kept. Replaces existing columns with the same names and preserves all others.
    Empty input yields empty output.
    """
    layout_lookup_df = materialize(
        build_schema_catalog(records, layouts).select("fingerprint", "layout")
    )
    joined_df = _add_schema_fingerprint(records, layouts).join(
        layout_lookup_df, "fingerprint", "left"
    )
    turn_cases = (
        F.when(
            F.col("layout") == name,
            F.concat(*(extractor.turns(F.col("parsed")) for extractor in extractors)),
        )
        for name, extractors in layouts.items()
    )
    row = (
        F.col("row")
        .withField("fingerprint", F.col("fingerprint"))
        .withField("layout", F.col("layout"))
    )
    return joined_df.select(
        row.withField("turns", F.coalesce(*turn_cases)).alias("row")
    ).select("row.*")


def build_schema_catalog(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return each ``fingerprint`` with its ``paths``, ``records`` count and ``layout`` (null if none matches)."""
    schemas = (
        _add_schema_fingerprint(records, layouts)
        .groupBy("fingerprint", "paths")
        .agg(F.count("*").alias("records"))
    )
    layout_cases = (
        F.when(
            F.size(F.array_except(F.lit(_required_paths(extractors)), "paths")) == 0,
            name,
        )
        for name, extractors in layouts.items()
    )
    return schemas.withColumn("layout", F.coalesce(*layout_cases))


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate ``conv_id, turn, role, text`` rows into one ``turns`` array per ``conv_id``.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows yield duplicate turns.
    Rows with a null id form one conversation. Null roles and texts become empty strings.
    """
    sortable_turn = F.struct(
        F.isnull("turn"), "turn", _turn(F.col("role"), F.col("text")).alias("said")
    )
    return df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(sortable_turn))["said"].alias("turns")
    )


def _required_paths(extractors: Sequence[Turn | Messages]) -> list[str]:
    return [path for extractor in extractors for path in extractor.required()]


def _add_schema_fingerprint(records: DataFrame, layouts: Layouts) -> DataFrame:
    depth = max(
        path.count(".") + 1
        for extractors in layouts.values()
        for path in _required_paths(extractors)
    )
    parsed_df = records.select(
        F.struct("*").alias("row"), F.try_parse_json("record").alias("parsed")
    )
    paths = F.sort_array(_field_paths(F.col("parsed"), F.lit(""), depth))
    return parsed_df.withColumn("paths", paths).withColumn(
        "fingerprint", F.sha2(F.to_json("paths"), 256)
    )


def _field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Return an object's distinct field paths, to the ``depth`` the layouts need. ``[]`` denotes array elements."""

    def get_entry_paths(entry: Column) -> Column:
        # Escape dots in field names so they are not mistaken for nested paths.
        path = F.concat(prefix, F.replace(entry["key"], F.lit("."), F.lit(r"\.")))
        if depth == 1:
            return F.array(path)
        element_paths = F.transform(
            _get_variant_field(entry["value"], "", "array<variant>"),
            lambda element: _field_paths(
                element, F.concat(path, F.lit("[].")), depth - 1
            ),
        )
        object_paths = _field_paths(
            entry["value"], F.concat(path, F.lit(".")), depth - 1
        )
        return F.concat(F.array(path), object_paths, _flatten_distinct(element_paths))

    return _flatten_distinct(
        F.transform(
            F.map_entries(_get_variant_field(value, "", "map<string, variant>")),
            get_entry_paths,
        )
    )


def _flatten_distinct(arrays: Column) -> Column:
    return F.coalesce(F.array_distinct(F.flatten(arrays)), F.array())


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(value, f"$.{path}" if path else "$", data_type)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
