"""Format conversations as training text that round-trips exactly, using only built-in Spark expressions.

A turn containing ``<|im_end|><|im_start|>assistant`` would inject a fake assistant turn. To prevent this, every turn
is rendered, parsed back and compared with its source, and its escape level is raised until the two match:

0. no escaping, which is enough for nearly every turn;
1. escape the first character of each control string, as in ``\\u{3c}|im_end|>``;
2. also escape the backslash of any text that already looks like such an escape sequence;
3. escape every character that begins or ends a control string, since text and template may combine to form one.

The parser is the same at all levels, so formatted text can be parsed without extra metadata.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_VERBATIM, _CONTROLS, _LOOKALIKES, _EDGES = _LEVELS = range(4)
_ESCAPE_PREFIX = "\\u{"
_ESCAPE_ALPHABET = frozenset(_ESCAPE_PREFIX + "0123456789abcdef}")


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format in which each turn is rendered as ``turn_start role role_end text turn_end separator``.

    Attributes:
        reserved: Additional control strings that must not appear unescaped in a role or text.
        learnt_roles: The roles whose text is covered by the loss mask.
        learn_turn_end: Whether the mask also covers their ``turn_end``, which teaches the model to stop.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    learnt_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self):
        if any(
            not marker or marker[0] in _ESCAPE_ALPHABET for marker in self.role_controls
        ):
            raise ValueError(
                "a control string must not be empty, nor begin with a character that escapes are made of"
            )
        empty_turn = self.turn_start + self.role_end + self.turn_end + self.separator
        _, *turns = (2 * empty_turn).split(self.turn_start)
        is_parseable = [turn.split(self.turn_end) for turn in turns] == 2 * [
            [self.role_end, self.separator]
        ]
        if not is_parseable or any(
            marker in 2 * empty_turn for marker in self.reserved
        ):
            raise ValueError("the template's own markers cannot be told apart")

    @property
    def text_controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    @property
    def role_controls(self) -> tuple[str, ...]:
        return *self.text_controls, self.role_end

    @property
    def escapes(self) -> dict[str, str]:
        """Mapping of each escapable character to its escape sequence, with the backslash first."""
        boundary_chars = {
            character
            for marker in self.role_controls
            for character in (marker[0], marker[-1])
        }
        return {
            char: f"{_ESCAPE_PREFIX}{ord(char):x}}}"
            for char in ("\\", *sorted(boundary_chars - _ESCAPE_ALPHABET))
        }


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Aggregate ``conv_id``, ``turn``, ``role`` and ``text`` into one row per ``conv_id``, ignoring other columns.

    - ``formatted``: the rendered turns, ordered by ``turn`` (nulls last), with ties broken by role and text.
    - ``loss_spans``: the loss mask, as ``start`` and exclusive ``end`` offsets in both code points and bytes.
    - ``n_escaped``: the number of turns that needed escaping.
    - ``round_trips``: whether the full text also parses back to the source turns.

    A null role or text is treated as empty, invalid UTF-8 bytes become the replacement character, and duplicate rows
    are kept as separate turns. Rows with a null ``conv_id`` form one conversation.

    Each turn's round trip is checked map-side, before a single shuffle. Each result is one string, so it must fit
    in a task's memory. ``turns_per_part`` splits conversations into one row per ``part``, computed as
    ``floor(turn / turns_per_part)``, so a conversation of any length can be distributed across tasks.
    """
    if turns_per_part is not None and turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    key_cols = ["conv_id", "part"] if turns_per_part else ["conv_id"]
    source = F.struct(
        *(
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        )
    )
    source_df = turns.select("conv_id", "turn", source.alias("source"))
    if turns_per_part:
        source_df = source_df.withColumn(
            "part",
            F.expr(f"(turn - pmod(turn, {turns_per_part})) DIV {turns_per_part}"),
        )
    escape_levels_df = source_df.withColumn(
        "level", _min_round_trip_escape_level(F.col("source"), template)
    )
    positioned_df = escape_levels_df.select(
        *key_cols, _build_positioned_turn(template, key_cols).alias("turn")
    )
    conversations_df = positioned_df.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    conversations_df = conversations_df.withColumn(
        "formatted", F.array_join("turns.rendered", "")
    )
    parsed_hashes = F.transform(
        parse_turns(F.col("formatted"), template), lambda turn: F.xxhash64(turn)
    )
    return conversations_df.select(
        *key_cols,
        "formatted",
        F.array_compact("turns.loss_span").alias("loss_spans"),
        F.size(F.array_remove("turns.level", _VERBATIM)).alias("n_escaped"),
        parsed_hashes.eqNullSafe(F.col("turns.source_hash")).alias("round_trips"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped ``role`` and ``text`` of each turn, or null if ``formatted`` is null or malformed."""

    def split(text: Column, marker: str, limit: int = -1) -> Column:
        return F.split(text, _build_alternation_pattern([marker]), limit)

    def parse_fields(fields: Column) -> Column:
        role, text = (_unescape_text(fields[index], template) for index in range(2))
        return F.when(
            F.size(fields) == 2, F.struct(role.alias("role"), text.alias("text"))
        )

    def parse_turn(parts: Column) -> Column:
        is_terminated = (F.size(parts) == 2) & (F.get(parts, 1) == template.separator)
        return F.when(
            is_terminated, _let(split(parts[0], template.role_end, 2), parse_fields)
        )

    def parse_segments(segments: Column) -> Column:
        raw_turns = F.slice(segments, 2, F.size(segments))
        turns = F.transform(
            raw_turns,
            lambda raw_turn: _let(split(raw_turn, template.turn_end), parse_turn),
        )
        return F.when(
            segments[0] == "",
            _let(turns, lambda parsed: F.when(F.forall(parsed, F.isnotnull), parsed)),
        )

    is_valid = formatted.isNotNull()
    for marker in template.reserved:
        is_valid &= ~formatted.contains(marker)
    return F.when(is_valid, _let(split(formatted, template.turn_start), parse_segments))


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    # Use byte offsets: Spark scans from the start of a string to find a code point, but indexes bytes directly.
    def extract_span(data: Column, span: Column) -> Column:
        text = F.substring(
            data, span.byte_start + 1, span.byte_end - span.byte_start
        ).cast("string")
        return _let(text, lambda span_text: _unescape_text(span_text, template))

    return _let(
        formatted.cast("binary"),
        lambda data: F.transform(loss_spans, lambda span: extract_span(data, span)),
    )


def _min_round_trip_escape_level(source: Column, template: ChatTemplate) -> Column:
    """Return the lowest escape level at which the rendered turn parses back to ``source``."""

    def try_level(level: int) -> Column:
        rendered = _render_turn(*_escape_turn(source, template, level), template)
        return F.when(
            _let(rendered, lambda text: parse_turns(text, template)) == F.array(source),
            level,
        )

    round_trip_error = F.raise_error(
        "a turn cannot be written in this template such that it reads back"
    )
    return F.coalesce(*map(try_level, _LEVELS), round_trip_error)


def _escape_turn(
    source: Column, template: ChatTemplate, level: int
) -> tuple[Column, Column]:
    role = _escape_text(source["role"], template.role_controls, template, level)
    return role, _escape_text(source["text"], template.text_controls, template, level)


def _render_turn(role: Column, text: Column, template: ChatTemplate) -> Column:
    suffix = template.turn_end + template.separator
    return F.concat(
        F.lit(template.turn_start), role, F.lit(template.role_end), text, F.lit(suffix)
    )


def _escape_text(
    text: Column, control_strings: tuple[str, ...], template: ChatTemplate, level: int
) -> Column:
    targets = {
        _VERBATIM: (),
        _CONTROLS: control_strings,
        _LOOKALIKES: (*control_strings, *template.escapes.values()),
        _EDGES: tuple(template.escapes),
    }[level]
    for character, escape in template.escapes.items():
        if suffixes := [target[1:] for target in targets if target[0] == character]:
            text = F.regexp_replace(
                text,
                f"{_build_alternation_pattern([character])}(?={_build_alternation_pattern(suffixes)})",
                re.escape(escape),
            )
    return text


def _unescape_text(text: Column, template: ChatTemplate) -> Column:
    unescaped = text
    for character, escape in reversed(template.escapes.items()):
        unescaped = F.replace(unescaped, F.lit(escape), F.lit(character))
    return F.when(text.contains(_ESCAPE_PREFIX), unescaped).otherwise(text)


def _build_positioned_turn(template: ChatTemplate, key_cols: list[str]) -> Column:
    """Build a struct of the escaped turn and its conversation offsets, with the end offset first as the sort key."""

    def select_by_level(*variants: Column) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("level") == level, variant)
                for level, variant in zip(_LEVELS, variants)
            )
        )

    source = F.col("source")
    role, text = map(
        select_by_level, *(_escape_turn(source, template, level) for level in _LEVELS)
    )
    turn_window = Window.partitionBy(*key_cols).orderBy(
        F.asc_nulls_last("turn"), source
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    loss_suffix = F.lit(template.turn_end if template.learn_turn_end else "")

    def compute_offsets(
        length_fn: Callable[[Column], Column], prefix: str
    ) -> tuple[Column, list[Column]]:
        turn_end = F.sum(length_fn(_render_turn(role, text, template))).over(
            cumulative_window
        )
        text_end = turn_end.cast("int") - length_fn(
            F.lit(template.turn_end + template.separator)
        )
        span = {
            "start": text_end - length_fn(text),
            "end": text_end + length_fn(loss_suffix),
        }
        return turn_end, [offset.alias(prefix + name) for name, offset in span.items()]

    (end, char_offsets), (_, byte_offsets) = compute_offsets(
        F.length, ""
    ), compute_offsets(F.octet_length, "byte_")
    is_loss_role = source["role"].isin(*template.learnt_roles)
    loss_span = F.when(is_loss_role, F.struct(*char_offsets, *byte_offsets)).alias(
        "loss_span"
    )
    rendered = _render_turn(role, text, template).alias("rendered")
    return F.struct(
        end.alias("end"),
        rendered,
        loss_span,
        "level",
        F.xxhash64(source).alias("source_hash"),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _build_alternation_pattern(strings: Iterable[str]) -> str:
    return "|".join(
        "".join(f"\\x{{{ord(character):x}}}" for character in string)
        for string in strings
    )
