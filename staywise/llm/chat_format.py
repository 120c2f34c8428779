"""Format normalized turns as training text with a loss mask, and parse them back. Uses only Spark SQL functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.chat_layouts import LAYOUTS, Layouts, normalize_turns


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``begin``, role, ``separator``, text, ``end``.

    Roles and texts are escaped to prevent turn injection. A backslash is inserted after the first character
    of these markers and of the ``reserved`` markers from other templates. Any such first character that is
    already followed by a backslash is escaped the same way.
    """

    begin: str = "<|turn|>"
    separator: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError(
                "a control string needs at least two characters and no backslash"
            )
        markers = self._controls[:3]
        suffixes = [
            (marker[pos:], i, pos)
            for i, marker in enumerate(markers)
            for pos in range(len(marker))
        ]
        for i, marker in enumerate(markers):
            if any(
                suffix[: len(marker)] == marker[: len(suffix)] and (j, pos) != (i, 0)
                for suffix, j, pos in suffixes
            ):
                raise ValueError(
                    f"{marker!r} overlaps a marker, so the end of a text could be mistaken for it"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.begin, self.separator, self.end, *self.reserved

    @property
    def _before_backslash(self) -> str:
        return (
            "(["
            + "".join(sorted({re.escape(control[0]) for control in self._controls}))
            + r"])\\"
        )

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        escape_pattern = "|".join(
            [*map(re.escape, self._controls), self._before_backslash]
        )
        return F.regexp_replace(
            text, f"(?s)(?={self._before_backslash[:-2]})(?={escape_pattern}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, self._before_backslash, "$1")

    def segments(self, turns: Column) -> Column:
        """Format turns as ordered ``text`` segments, each flagged with whether it counts towards the ``loss``."""

        def build_segments(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.begin), self.escape(turn["role"]), F.lit(self.separator)
            )
            body = self.escape(turn["text"]), turn["role"].isin(*self.trained_roles)
            parts = (header, F.lit(False)), body, (F.lit(self.end), F.lit(False))
            return F.array(
                *(
                    F.struct(text.alias("text"), loss.alias("loss"))
                    for text, loss in parts
                )
            )

        return F.flatten(F.transform(turns, build_segments))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into turns."""

        def parse_turn(formatted_turn: Column) -> Column:
            role = F.substring_index(formatted_turn, self.separator, 1)
            text = F.substring_index(
                F.substring_index(formatted_turn, self.end, 1), self.separator, -1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.begin)), ""), parse_turn
        )

    def trained_text(self, segments: Column) -> Column:
        """Unescape and concatenate the segments that count towards the loss, in order."""
        loss_segments = F.filter(segments, lambda segment: segment["loss"])
        return F.array_join(
            F.transform(loss_segments, lambda segment: self.unescape(segment["text"])),
            "",
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    records: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    layouts: Layouts = LAYOUTS,
) -> DataFrame:
    """Add the :func:`normalize_turns` columns, the ``formatted`` text, and its loss mask as ``segments``.

    Text is never truncated, and null text yields an empty turn. Null, empty or unrecognised records are kept
    with null outputs. Duplicates are kept. Replaces existing columns with the same names and preserves all
    others. Empty input yields empty output.
    """
    segmented_df = normalize_turns(records, layouts).withColumn(
        "segments", template.segments(F.col("turns"))
    )
    return segmented_df.withColumn(
        "formatted", F.array_join(F.col("segments")["text"], "")
    )


def audit_formatted_chats(
    chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute counts and digests of the turns and the training target text, using only the formatted output."""
    parsed_df = chats.withColumns(
        {
            "turns": template.parse(F.col("formatted")),
            "trained": template.trained_text(F.col("segments")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parsed_df.select(
        "conv_id",
        F.array_size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "layout",
    )


def run_format_chats(spark: SparkSession, json_lines_dir: str) -> DataFrame:
    """Format chat records from JSON Lines files. Rows matching no layout keep their raw ``record`` for review."""
    chats = format_chats(spark.read.text(json_lines_dir).toDF("record"))
    unmatched_record = F.when(F.col("layout").isNull(), F.col("record"))
    return chats.select(
        "fingerprint",
        "layout",
        "formatted",
        "segments",
        unmatched_record.alias("record"),
    )
