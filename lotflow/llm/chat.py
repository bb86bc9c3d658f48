"""Format conversations for training, with a loss mask, using only native Spark expressions.

Rows (`conv_id`, `turn`, `role`, `text`) are collected and sorted, and consecutive turns with the
same role are merged into one message:

    <|im_start|>user<|im_sep|>first turn<|im_more|>second turn<|im_end|>

Every row is a turn; duplicates are kept. A null role or text is treated as empty. Null turn
numbers sort last, and ties are broken by role, then text. Rows with a null `conv_id` are dropped,
other columns are ignored, and empty input produces empty output.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    flatten,
    floor,
    lag,
    lit,
    monotonically_increasing_id,
    overlay,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from lotflow.functions.arrays import bind_once
from lotflow.operators.heavy_groups import HeavyGroups
from lotflow.operators.ordering import with_row_number
from lotflow.sources.scratch import materialize

_TURN_COLUMNS = ("turn", "role", "text")
_MESSAGES_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_SPANS_SCHEMA = "array<struct<start: long, length: long>>"
_PAGE_CHARS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Message markers, additional reserved strings, and the roles included in the loss.

    In roles and texts, `&` is escaped as `&;` and the n-th control string as `&n;`. Content can
    therefore never be mistaken for a marker, and escaping is fully reversible.
    """

    begin: str = "<|im_start|>"
    after_role: str = "<|im_sep|>"
    between_turns: str = "<|im_more|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(re.search(r"[&;]|\A\d*\Z", control) for control in self.controls):
            raise ValueError(
                "A control string cannot be empty or a number, or hold & or ;"
            )
        for index, marker in enumerate(self.markers):
            others = self.markers[:index] + self.markers[index + 1 :]
            suffixes = tuple(marker[start:] for start in range(1, len(marker)))
            if any(marker in other for other in others) or any(
                other.startswith(suffixes) for other in self.markers
            ):
                raise ValueError(
                    f"{marker} overlaps a marker, so texts could not be read back"
                )

    @property
    def markers(self) -> tuple[str, ...]:
        """The delimiters that structure a formatted conversation."""
        return self.begin, self.after_role, self.between_turns, self.end

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings to escape: the markers and the reserved strings."""
        return *self.markers, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape every control string in `text`."""
        for raw, escaped in self._escapes():
            text = replace(text, lit(raw), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the original text by reversing `escape`."""
        for raw, escaped in reversed(self._escapes()):
            text = replace(text, lit(escaped), lit(raw))
        return text

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            ("&", "&;"),
            *((control, f"&{n};") for n, control in enumerate(self.controls)),
        ]


def format_segments(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_segment: int = 128,
) -> DataFrame:
    """Format each range of `turns_per_segment` turn numbers separately, for unbounded chats.

    Returns `conv_id`, `segment` and `part`, plus `text` and `loss_spans` as in
    `format_conversations`. A segment that is oversized due to duplicate turn numbers is split into
    parts with ascending numbers; all other segments have part 0. No task holds more than
    `turns_per_segment` turns at a time.
    """
    return _format_standalone_segments(
        _assign_segments(_clean_turns(turns), turns_per_segment), template
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_segment: int = 128,
) -> DataFrame:
    """Return one row per conversation with `conv_id`, the formatted `text`, and `loss_spans`.

    Each span (zero-based `start` and `length`, in code points) covers the text of one turn of a
    trained role. Conversations with at most `turns_per_segment` turns are shuffled once. Longer
    ones are formatted in parallel by segment, and the final step only concatenates the rendered
    texts. `turns_per_segment` does not affect the result.
    """
    cleaned_df = _clean_turns(turns)
    return HeavyGroups.find(cleaned_df, ["conv_id"], turns_per_segment).apply(
        cleaned_df,
        light=lambda short_df: _format_standalone_segments(short_df, template),
        heavy=lambda long_df: _format_and_merge_segments(
            _assign_segments(long_df, turns_per_segment), template
        ),
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation back into its original (`role`, `text`) turns."""

    def parse_message(fields: Column) -> Column:
        role = template.unescape(substr(fields[0], lit(len(template.begin) + 1)))
        return transform(
            _split_on_marker(fields[1], template.between_turns),
            lambda content: struct(
                role.alias("role"), template.unescape(content).alias("text")
            ),
        )

    messages = array_remove(_split_on_marker(text, template.end), "")
    message_fields = transform(
        messages, lambda message: _split_on_marker(message, template.after_role)
    )
    return flatten(transform(message_fields, parse_message))


def extract_span_text(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by `spans`, concatenated without a separator and unescaped."""

    def extract_span(pages: Column, span: Column) -> Column:
        page = floor(span["start"] / _PAGE_CHARS)
        offset = span["start"] % _PAGE_CHARS
        n_pages = ceil((offset + span["length"]) / _PAGE_CHARS)
        page_text = array_join(
            F.slice(pages, (page + 1).cast("int"), n_pages.cast("int")), ""
        )
        return substr(page_text, offset + 1, span["length"])

    # Seeking to a code point scans from the start of the string, so split into pages first.
    text_pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    span_texts = bind_once(
        text_pages,
        lambda pages: transform(spans, lambda span: extract_span(pages, span)),
    )
    return template.unescape(array_join(span_texts, ""))


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return counts and SHA-256 digests for auditing."""

    def sha256(text: Column) -> Column:
        return sha2(text.cast("binary"), 256)

    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(col("text"), template).alias("turns"),
        extract_span_text(col("text"), col("loss_spans"), template).alias("learnt"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha256(array_join(lines, "")).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        sha256(col("learnt")).alias("loss_sha256"),
        "formatted_chars",
    )


def _split_on_marker(text: Column, marker: str) -> Column:
    return split(text, re.escape(marker), -1)


def _clean_turns(turns: DataFrame) -> DataFrame:
    """Select the turn columns, fill their nulls, and drop rows with a null `conv_id`."""
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    string_cols = (
        coalesce(col(c).cast("string"), lit("")).alias(c) for c in ("role", "text")
    )
    return turns.select("conv_id", turn_number.alias("turn"), *string_cols).dropna(
        subset="conv_id"
    )


def _assign_segments(df: DataFrame, max_turns: int) -> DataFrame:
    """Add a `segment` based on turn number and a `part`, with at most `max_turns` rows per pair."""

    def split_by_rank(oversized_df: DataFrame) -> DataFrame:
        # A unique id lets the sort distribute even identical turns across tasks.
        with_id_df = materialize(
            oversized_df.withColumn("copy", monotonically_increasing_id())
        )
        ranked_df = with_row_number(
            with_id_df, ["conv_id", *_TURN_COLUMNS, "copy"], "rank"
        )
        return ranked_df.withColumn("part", ceil(col("rank") / max_turns)).drop(
            "copy", "rank"
        )

    segmented_df = df.withColumn("segment", floor(col("turn") / max_turns))
    return HeavyGroups.find(segmented_df, ["conv_id", "segment"], max_turns).apply(
        segmented_df,
        light=lambda small_df: small_df.withColumn("part", lit(0).cast("long")),
        heavy=split_by_rank,
    )


def _format_standalone_segments(df: DataFrame, template: ChatTemplate) -> DataFrame:
    rendered_df = _render_messages(_merge_turns(df, template), template).drop(
        "first_role", "last_role"
    )
    return rendered_df.withColumn("text", concat("text", lit(template.end)))


def _format_and_merge_segments(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render parts separately and concatenate them, omitting the header where a role continues."""
    window = Window.partitionBy("conv_id").orderBy("segment", "part")
    text = col("text")
    is_continuation = lag("last_role").over(window) == col("first_role")
    header_length = F.length("first_role") + len(template.begin + template.after_role)
    adjusted_text = (
        when(
            is_continuation,
            overlay(text, lit(template.between_turns), 1, header_length),
        )
        .when(~is_continuation, concat(lit(template.end), text))
        .otherwise(text)
    )
    shifted_spans = transform(
        "loss_spans", lambda span: span.withField("start", span["start"] + col("shift"))
    )
    part = struct("segment", "part", "seamed", shifted_spans.alias("spans"))
    return (
        _render_messages(_merge_turns(df, template), template)
        .withColumn("seamed", adjusted_text)
        .withColumn("shift", F.sum(F.length("seamed")).over(window) - F.length(text))
        .groupBy("conv_id")
        .agg(sort_array(collect_list(part)).alias("parts"))
        .select(
            "conv_id",
            concat(array_join("parts.seamed", ""), lit(template.end)).alias("text"),
            flatten("parts.spans").alias("loss_spans"),
        )
    )


def _merge_turns(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Group by all non-turn columns and merge consecutive same-role turns into `messages`."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        role = template.escape(turn["role"])
        new_texts = array(template.escape(turn["text"]))
        extended = last.withField("texts", concat(last["texts"], new_texts))
        return when(
            last["role"] == role,
            concat(F.slice(messages, 1, size(messages) - 1), array(extended)),
        ).otherwise(
            concat(
                messages, array(struct(role.alias("role"), new_texts.alias("texts")))
            )
        )

    sorted_turns = sort_array(collect_list(struct(*_TURN_COLUMNS)))
    merged = aggregate(sorted_turns, array().cast(_MESSAGES_SCHEMA), add_turn)
    return df.groupBy(df.drop(*_TURN_COLUMNS).columns).agg(merged.alias("messages"))


def _render_messages(segments_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Replace `messages` with `text` (no final end marker), loss spans, and first and last role."""

    def build_prefix(prev_role: Column, role: Column) -> Column:
        header = concat(lit(template.begin), role, lit(template.after_role))
        return (
            when(prev_role.isNull(), header)
            .when(prev_role == role, lit(template.between_turns))
            .otherwise(concat(lit(template.end), header))
        )

    def build_fragments(message: Column, prev_role: Column) -> Column:
        role = message["role"]
        return transform(
            message["texts"],
            lambda text, i: struct(
                build_prefix(when(i == 0, prev_role).otherwise(role), role).alias(
                    "lead"
                ),
                text.alias("text"),
                role.isin(*template.trained_roles).alias("trained"),
            ),
        )

    def accumulate_spans(acc: Column, fragment: Column) -> Column:
        start = acc["at"] + F.length(fragment["lead"])
        length = F.length(fragment["text"]).cast("long")
        span = array(struct(start.alias("start"), length.alias("length")))
        spans = when(fragment["trained"], concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct((start + length).alias("at"), spans.alias("spans"))

    prev_roles = F.slice(array_prepend("messages.role", None), 1, size("messages"))
    initial = struct(
        lit(0).cast("long").alias("at"), array().cast(_SPANS_SCHEMA).alias("spans")
    )
    texts = transform(
        "pieces", lambda fragment: concat(fragment["lead"], fragment["text"])
    )
    fragments = flatten(zip_with("messages", prev_roles, build_fragments))
    return segments_df.withColumn("pieces", fragments).select(
        *segments_df.drop("messages").columns,
        array_join(texts, "").alias("text"),
        aggregate("pieces", initial, accumulate_spans)["spans"].alias("loss_spans"),
        element_at("messages", 1)["role"].alias("first_role"),
        element_at("messages", -1)["role"].alias("last_role"),
    )
