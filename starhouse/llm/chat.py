"""Format chat turns as training text with a loss mask, using Spark expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    lit,
    min_by,
    raise_error,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from starhouse.operators.joins import broadcast_if_small, null_safe_join
from starhouse.operators.ordering import RunningAggregate, with_running_aggregates

SEGMENT_CHARS = 2**20
# Each turn counts as at least 1 / SEGMENT_TURNS of a segment, which also caps turns per segment.
SEGMENT_TURNS = 1024

_TURN_SORT_FIELDS = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    A conversation renders as ``<s><|role|>user<|text|>Hi<|join|>Anyone?<|end|>...</s>``, where
    ``<|join|>`` separates merged turns. ``reserved`` lists the tokenizer's other special tokens.
    A control string inside a role or text is escaped with a backslash after its first character,
    even if it already has backslashes there. All other text is unchanged.
    """

    begin: str = "<s>"
    end: str = "</s>"
    role: str = "<|role|>"
    text: str = "<|text|>"
    join: str = "<|join|>"
    stop: str = "<|end|>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        controls = self.controls
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "A control string needs two characters and may hold no backslash."
            )
        if any(a[0] in b[1:] for a in controls for b in controls):
            raise ValueError(
                "A character that starts a control string may not occur inside one."
            )
        if sum(a.startswith(b) for a in controls for b in controls) > len(controls):
            raise ValueError("No control string may start with another.")

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.end,
            self.role,
            self.text,
            self.join,
            self.stop,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._lead, r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._lead + r"\\", "$1")

    @property
    def _lead(self) -> str:
        """Regex matching the first character of a control string at any level of escaping."""
        patterns = (
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
        )
        return f"({'|'.join(patterns)})"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows, merging adjacent turns with the same role.

    Returns ``conv_id``, ``segment``, ``is_whole``, the formatted ``text`` and its ``loss_spans``:
    the zero-based ``start`` and the ``length``, in code points, of each ``trained_role`` text.

    Each conversation produces one row unless it exceeds ``segment_chars`` or ``SEGMENT_TURNS``
    turns. Oversized conversations are split at turn boundaries into segments with increasing
    numbers, so no task has to hold one in full. The segments concatenate to the unsplit text, and a
    single long turn is never split. Span offsets are relative to their segment. ``role_before`` is
    the role of the turn preceding the segment, if any.

    A null role or text is treated as empty. Turns sort by number, nulls last, then by role and
    text; duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Extra columns are ignored, and empty input produces empty output.
    """
    normalised_df = turns_df.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    min_weight = max(segment_chars // SEGMENT_TURNS, 1)
    weight = greatest(F.length("role") + F.length("text"), lit(min_weight))
    weights_df = normalised_df.groupBy("conv_id").agg(F.sum(weight).alias("weight"))
    oversized_ids_df = broadcast_if_small(
        weights_df.filter(col("weight") > segment_chars).select("conv_id")
    )

    within_limit_df = null_safe_join(
        normalised_df, oversized_ids_df, ["conv_id"], "left_anti"
    )
    single_segment_cols = {
        "segment": lit(0).cast("long"),
        "role_before": lit(None).cast("string"),
        "is_last": lit(True),
    }
    sorted_turns = sort_array(collect_list(struct(*_TURN_SORT_FIELDS))).alias("turns")
    conversations_df = (
        within_limit_df.groupBy("conv_id")
        .agg(sorted_turns)
        .withColumns(single_segment_cols)
    )
    unsplit_df = _format_segments(conversations_df, True, template, trained_role)
    if oversized_ids_df.isEmpty():
        return unsplit_df
    oversized_df = with_running_aggregates(
        null_safe_join(normalised_df, oversized_ids_df, ["conv_id"], "left_semi"),
        ["conv_id"],
        _TURN_SORT_FIELDS,
        reached=RunningAggregate(F.sum, weight),
        total=RunningAggregate(F.sum, weight, "all"),
        # Turns are sorted, so the max over preceding rows is the previous turn.
        previous=RunningAggregate(
            F.max, struct("unnumbered", "turn", "role"), "before"
        ),
    )
    segment = floor((col("reached") - weight) / segment_chars).alias("segment")
    segments_df = oversized_df.groupBy("conv_id", segment).agg(
        sorted_turns,
        min_by("previous.role", "reached").alias("role_before"),
        bool_or(col("reached") == col("total")).alias("is_last"),
    )
    return unsplit_df.unionByName(
        _format_segments(segments_df, False, template, trained_role)
    )


def parse_turns(
    text: Column,
    template: ChatTemplate = ChatTemplate(),
    role_before: Column | None = None,
) -> Column:
    """Parse formatted text back into ``(role, text)`` turns, separating merged turns.

    A segment can start partway through merged turns, so parsing it alone requires ``role_before``.
    """
    if role_before is None:
        role_before = raise_error(
            "A segment that starts amid merged turns needs role_before."
        )
    header = concat(
        lit(template.role), template.escape(role_before), lit(template.text)
    )
    with_header = concat(header, substr(text, lit(len(template.join) + 1)))
    text = when(text.startswith(template.join), with_header).otherwise(text)

    def parse_block(block: Column) -> Column:
        role = template.unescape(substring_index(block, template.text, 1))
        body = substring_index(
            substring_index(block, template.stop, 1), template.text, -1
        )
        return transform(
            split(body, re.escape(template.join)),
            lambda content: struct(
                role.alias("role"), template.unescape(content).alias("text")
            ),
        )

    blocks = F.filter(split(text, re.escape(template.role)), lambda _, index: index > 0)
    return flatten(transform(blocks, parse_block))


def extract_masked_text(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the unescaped text of all loss mask spans, without a separator."""
    masked = transform(
        spans, lambda span: substr(text, span["start"] + 1, span["length"])
    )
    return array_join(transform(masked, lambda part: template.unescape(part)), "")


def _format_segments(
    segments_df: DataFrame, is_whole: bool, template: ChatTemplate, trained_role: str
) -> DataFrame:
    pieces = col("pieces")
    blocks = _merge_adjacent_turns(col("turns"))
    return segments_df.withColumn(
        "pieces", _render_pieces(blocks, template, trained_role)
    ).select(
        "conv_id",
        "segment",
        lit(is_whole).alias("is_whole"),
        array_join(pieces["text"], "").alias("text"),
        _loss_mask_spans(pieces).alias("loss_spans"),
        "role_before",
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Group sorted turns into blocks of consecutive ``texts`` with the same ``role``."""

    def merge_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        is_same_role = last_block["role"] == turn["role"]
        prior_blocks = when(
            is_same_role, F.slice(blocks, 1, size(blocks) - 1)
        ).otherwise(blocks)
        new_texts = array(turn["text"])
        texts = when(is_same_role, concat(last_block["texts"], new_texts)).otherwise(
            new_texts
        )
        block = struct(turn["role"].alias("role"), texts.alias("texts"))
        return concat(prior_blocks, array(block))

    return aggregate(
        turns,
        array().cast("array<struct<role:string,texts:array<string>>>"),
        merge_turn,
    )


def _render_pieces(blocks: Column, template: ChatTemplate, trained_role: str) -> Column:
    """Render a segment as text pieces, each with a ``trained`` flag for the loss mask.

    A block's stop marker is emitted by whatever follows it, since the next segment may continue it.
    """
    role_before = col("role_before")

    def make_piece(text: Column, is_trained: Column | bool = False) -> Column:
        return array(struct(text.alias("text"), lit(is_trained).alias("trained")))

    def render_block(block: Column, block_idx: Column) -> Column:
        needs_header = (block_idx > 0) | ~block["role"].eqNullSafe(role_before)

        def render_text(text: Column, text_idx: Column) -> Column:
            marker = when(needs_header & (text_idx == 0), template.text).otherwise(
                template.join
            )
            content = make_piece(template.escape(text), block["role"] == trained_role)
            return concat(make_piece(marker), content)

        prefix = when(
            (block_idx == 0) & role_before.isNull(), template.begin
        ).otherwise(template.stop)
        header = concat(prefix, lit(template.role), template.escape(block["role"]))
        texts = flatten(transform(block["texts"], render_text))
        return concat(make_piece(when(needs_header, header).otherwise("")), texts)

    suffix = when(col("is_last"), template.stop + template.end).otherwise("")
    return concat(flatten(transform(blocks, render_block)), make_piece(suffix))


def _loss_mask_spans(pieces: Column) -> Column:
    def add_piece(acc: Column, piece: Column) -> Column:
        length = F.length(piece["text"])
        span = array(struct(acc["at"].alias("start"), length.alias("length")))
        spans = when(piece["trained"], concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct((acc["at"] + length).alias("at"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start:int,length:int>>")
    initial = struct(lit(0).alias("at"), empty_spans.alias("spans"))
    return aggregate(pieces, initial, add_piece, lambda acc: acc["spans"])
