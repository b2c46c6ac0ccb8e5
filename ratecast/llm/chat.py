"""Format chat turns as training texts with loss masks, and parse them back, using only DataFrame operations."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.arrays import let, prefix_scan, runs
from ratecast.llm.corpus import null_to_empty
from ratecast.skew import join_dimension, add_row_numbers
from ratecast.workspace import materialize

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that delimit turns, with escaping to prevent delimiter injection.

    A conversation consists of ``begin``, its messages and ``end``. A message consists of ``role_open``,
    the role, ``role_close``, the texts of that role's consecutive turns separated by ``joiner``, and
    ``message_end``. ``reserved`` lists additional special tokens of the model's tokenizer.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each
    control string. A control string must not contain a backslash, be a single character or overlap another.
    """

    begin: str = "<s>"
    role_open: str = "<|role|>"
    role_close: str = "<|text|>"
    joiner: str = "<|more|>"
    message_end: str = "<|end|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        for control in self.controls:
            suffixes = [control[i:] for i in range(1, len(control))]
            overlaps = any(
                c.startswith(suffix) or suffix.startswith(c)
                for suffix in suffixes
                for c in self.controls
            )
            if (
                not suffixes
                or overlaps
                or "\\" in control
                or sum(c.startswith(control) for c in self.controls) > 1
            ):
                raise ValueError(
                    f"The control string {control!r} could not be told apart from the text around it"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return (
            self.begin,
            self.role_open,
            self.role_close,
            self.joiner,
            self.message_end,
            self.end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        control_pattern = "|".join(map(re.escape, self.controls))
        return F.regexp_replace(text, rf"(?s)(?=\\|{control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of its original turns, as (``role``, ``text``) structs."""
        open_re, close_re, end_re = map(
            re.escape, (self.role_open, self.role_close, self.message_end)
        )
        message_pattern = F.lit(f"(?s){open_re}(.*?){close_re}(.*?){end_re}")

        def parse_message(role: Column, body: Column) -> Column:
            return F.transform(
                F.split(body, re.escape(self.joiner)),
                lambda text: F.struct(
                    self.unescape(role).alias("role"), self.unescape(text).alias("text")
                ),
            )

        roles, bodies = (
            F.regexp_extract_all(formatted, message_pattern, group) for group in (1, 2)
        )
        return F.flatten(F.zip_with(roles, bodies, parse_message))

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate and unescape the text covered by ``loss_spans``."""
        span_texts = F.transform(
            loss_spans,
            lambda span: formatted.substr(
                span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return self.unescape(F.array_join(span_texts, ""))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), merging consecutive turns with the same role.

    Returns ``conv_id``, ``part``, ``n_parts``, ``n_messages``, ``text`` and ``loss_spans``: the
    ``start`` and exclusive ``end`` offsets, in code points, of each text of the trained role. Each row has at
    most ``turns_per_part`` turns. Longer conversations are split into parts, numbered from 0, whose texts
    concatenate to exactly the unsplit text. Each part has its own spans and counts the messages that start in it.

    Turns are ordered by ``turn``, nulls last, then by role and text. Duplicate rows are preserved. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces empty output.
    """
    sort_cols = F.col("turn").isNull().alias("comes_last"), "turn"
    content_cols = null_to_empty("role").alias("role"), null_to_empty("text").alias(
        "text"
    )
    keyed_turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(*sort_cols, *content_cols).alias("turn"),
    )
    parts = _assign_parts(keyed_turns, turns_per_part).groupBy(
        "conversation", "part", "n_parts"
    )
    open_role = F.get(F.collect_list("open_role"), 0).alias("open_role")
    sorted_turns = parts.agg(
        F.sort_array(F.collect_list("turn")).alias("turns"), open_role
    )

    def build_prefix(role: Column, index: Column) -> Column:
        """Build the markup between the previous turn and a message's first text. A part can start mid-message."""
        header = F.concat(
            F.lit(template.role_open), template.escape(role), F.lit(template.role_close)
        )
        delimiter = F.when(
            (index == 0) & (F.col("part") == 0), template.begin
        ).otherwise(template.message_end)
        return F.when(
            (index == 0) & (role == F.col("open_role")), template.joiner
        ).otherwise(F.concat(delimiter, header))

    role_changes = F.transform(
        "turns", lambda turn, i: turn["role"] != F.get("turns", i - 1)["role"]
    )
    merged = sorted_turns.withColumn("messages", runs(F.col("turns"), role_changes))
    body = F.transform(
        "messages",
        lambda msg, i: _message_segments(
            msg, build_prefix(msg[0]["role"], i), template
        ),
    )
    suffix = F.when(
        F.col("part") == F.col("n_parts") - 1, template.message_end + template.end
    ).otherwise("")
    rendered = merged.withColumn(
        "pieces", F.concat(F.flatten(body), _literal_segments(suffix))
    )

    def to_loss_span(segment: Column, end: Column) -> Column:
        return F.when(
            segment["trained"],
            F.struct(
                (end - F.length(segment["text"])).alias("start"), end.alias("end")
            ),
        )

    is_continuation = F.col("turns")[0]["role"].eqNullSafe(F.col("open_role"))
    end_offsets = prefix_scan(
        F.transform("pieces", lambda segment: F.length(segment["text"]))
    )
    return rendered.select(
        "conversation.conv_id",
        "part",
        "n_parts",
        (F.size("messages") - is_continuation.cast("int")).alias("n_messages"),
        F.array_join("pieces.text", "").alias("text"),
        F.array_compact(F.zip_with("pieces", end_offsets, to_loss_span)).alias(
            "loss_spans"
        ),
    )


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and checksum the output of :func:`format_conversations` to verify that nothing was lost or injected.

    Returns one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` over each turn's role and text (both
    newline-terminated), ``loss_chars`` and ``loss_sha256`` of the unescaped text covered by the loss
    mask, and ``formatted_chars``. Single-part conversations need no shuffle. SHA-256 cannot be
    combined across parts, so the parts of longer conversations are concatenated and must fit in one row.
    """
    trained_text = template.trained_text(F.col("text"), F.col("loss_spans"))
    parts = formatted.select(
        "conv_id", "part", "n_parts", "text", trained_text.alias("trained")
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "text", "trained")))
    concat_cols = (
        F.array_join(sorted_parts[name], "").alias(name) for name in ("text", "trained")
    )
    multipart = parts.filter(F.col("n_parts") > 1).groupBy("conv_id").agg(*concat_cols)
    conversations = (
        parts.filter(F.col("n_parts") == 1).select(multipart.columns).union(multipart)
    )

    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return conversations.withColumn("turns", template.turns(F.col("text"))).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )


def _assign_parts(df: DataFrame, part_size: int) -> DataFrame:
    """Add ``part`` and ``n_parts`` to each turn. Only multipart conversations need row numbers.

    Each part after the first gets an extra row with a null turn, whose ``open_role`` is the previous part's last role.
    """
    multipart_keys = materialize(
        df.groupBy("conversation")
        .count()
        .filter(F.col("count") > part_size)
        .drop("count")
    )
    single_part = join_dimension(
        df, multipart_keys, "conversation", "left_anti"
    ).withColumns({"part": F.lit(0), "n_parts": F.lit(1)})
    numbered = add_row_numbers(
        join_dimension(df, multipart_keys, "conversation", "left_semi"),
        "conversation",
        ["turn"],
    )
    position = F.col("position")
    n_turns = F.col("group_size")

    def build_part_columns(turn_index: Column) -> list[Column]:
        exprs = {
            "part": F.floor(turn_index / part_size),
            "n_parts": F.ceil(n_turns / part_size),
        }
        return [
            F.col("conversation"),
            *(expr.cast("int").alias(name) for name, expr in exprs.items()),
        ]

    boundary_turns = numbered.filter((position % part_size == 0) & (position < n_turns))
    open_roles = boundary_turns.select(
        *build_part_columns(position), F.col("turn.role").alias("open_role")
    )
    turns = single_part.unionByName(
        numbered.select(*build_part_columns(position - 1), "turn")
    )
    return turns.unionByName(open_roles, allowMissingColumns=True)


def _literal_segments(text: Column | str, is_trained: Column | bool = False) -> Column:
    return F.array(
        F.struct(F.lit(text).alias("text"), F.lit(is_trained).alias("trained"))
    )


def _message_segments(turns: Column, prefix: Column, template: ChatTemplate) -> Column:
    """Build the segments of one message from consecutive turns with the same role."""

    def build_segments(role: Column) -> Column:
        def append_turn(acc: Column, turn: Column) -> Column:
            segments = F.when(
                F.size(acc) > 1, F.concat(acc, _literal_segments(template.joiner))
            ).otherwise(acc)
            return F.concat(
                segments,
                _literal_segments(
                    template.escape(turn["text"]), role == template.trained_role
                ),
            )

        return F.aggregate(turns, _literal_segments(prefix), append_turn)

    return let(turns[0]["role"], build_segments)
