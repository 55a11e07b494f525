"""Credential detection and redaction in a single pass over the bytes, regardless of the number of rules.

All rules are compiled into one deterministic finite automaton (DFA). It scans each batch backwards to determine
which rules have a match starting at each byte. Only the bytes of those matches are rescanned, to find their
end offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import concat_texts
from tallyhouse.llm.automata import SEPARATOR, Automaton
from tallyhouse.llm.batches import to_string_array, to_utf8_bytes, with_arrow_columns


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one ``kind`` of secret.

    Finds the leftmost-longest, non-overlapping matches of ``pattern`` in a text's UTF-8 bytes. If ``confirm`` is
    set, a match that does not fully match it is discarded, and its bytes are not searched again. ``opening`` is a
    simpler pattern that matches at exactly the same start offsets. It keeps the combined automaton small.
    """

    kind: str
    pattern: str
    confirm: str | None = None
    opening: str | None = None


_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]"""
)

# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule("assign", _ASSIGNMENT + "+", confirm=_ASSIGNMENT + "{8,}"),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

_KEY_BEGIN, _KEY_END = (
    f"-----{marker} [A-Z0-9 ]*PRIVATE KEY( BLOCK)?-----" for marker in ("BEGIN", "END")
)
# Allow backslashes so that a base64 match continues across escaped newlines in a JSON string.
_KEY_LINE = r"[A-Za-z0-9+/=\\]+"
_KEY_HEADER = r"(Proc-Type|DEK-Info|Version|Comment): [^\r\n\\\"]*"
# In source code and email, line breaks may be surrounded by quotes, commas, indentation and line prefixes.
_KEY_BREAK = r"""[ \t"',+]*[\r\n][\s"'+>#*]*"""
# Match everything between the BEGIN and END markers or, if one is missing, the base64 lines next to the other.
_COMPLETE_KEY = f"{_KEY_BEGIN}(-{{0,4}}[^-])*{_KEY_END}"
_KEY_WITHOUT_END = (
    f"{_KEY_BEGIN}(({_KEY_BREAK})?({_KEY_LINE}|{_KEY_HEADER})| [A-Za-z0-9+/=]{{16}})*"
)
_KEY_WITHOUT_BEGIN = f"({_KEY_LINE}({_KEY_BREAK})?)+{_KEY_END}"

# The published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "pem",
        f"{_COMPLETE_KEY}|{_KEY_WITHOUT_END}|{_KEY_WITHOUT_BEGIN}",
        opening=f"{_KEY_BEGIN}|{_KEY_WITHOUT_BEGIN}",
    ),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    SecretRule("bearer", r"Bearer [\w.~+/-]+=*", confirm=".{27,}"),
    SecretRule("login", r"://[\w.%-]+:[^\s/@]+@"),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]+", confirm=".{40,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]+", confirm=".{20,}"),
    SecretRule("stripe", "[rs]k_live_[A-Za-z0-9]+", confirm=".{24,}"),
    SecretRule("google", r"AIza[\w-]+", confirm=".{39}"),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of every match, as code point offsets (end exclusive).

    Matches are sorted by start offset, then by rule order. Matches of different rules may overlap. A null or
    empty text yields an empty array.
    """
    scanner = Scanner(rules)
    kinds = [rule.kind for rule in rules]

    def to_code_point_spans(
        text: bytes, matches: list[tuple[int, int, int]]
    ) -> list[tuple[str, int, int]]:
        if not matches:
            return []
        starts, rule_indices, ends = np.array(matches).T
        continuation_offsets = np.flatnonzero(
            np.frombuffer(text, np.uint8) & 0xC0 == 0x80
        )
        starts, ends = (
            (offsets - np.searchsorted(continuation_offsets, offsets)).tolist()
            for offsets in (starts, ends)
        )
        return [
            (kinds[rule_index], start, end)
            for rule_index, start, end in zip(rule_indices, starts, ends)
        ]

    def scan_batch(column: pa.Array) -> tuple:
        texts = to_utf8_bytes(column)
        return (list(map(to_code_point_spans, texts, scanner.scan(texts))),)

    return with_arrow_columns(
        docs,
        scan_batch,
        ["text"],
        "secrets array<struct<kind: string, start: int, end: int>>",
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace every :func:`find_secrets` match in ``text`` with ``placeholder``, merging overlapping matches.

    All rows and columns are preserved; a null text stays null.
    """
    scanner = Scanner(rules)
    replacement = placeholder.encode()

    def split_on_matches(
        text: bytes, matches: list[tuple[int, int, int]]
    ) -> Iterator[bytes]:
        cursor = 0
        for start, _, end in matches:
            if start >= cursor:
                yield text[cursor:start]
            cursor = max(cursor, end)
        yield text[cursor:]

    def redact_batch(column: pa.Array) -> tuple:
        texts = to_utf8_bytes(column)
        redacted = [
            replacement.join(segments)
            for segments in map(split_on_matches, texts, scanner.scan(texts))
        ]
        return (
            to_string_array(
                redacted, nulls=column.is_null().to_numpy(zero_copy_only=False)
            ),
        )

    return with_arrow_columns(docs, redact_batch, ["text"], "text string")


class Scanner:
    """Secret scanner that compiles a set of rules into automata."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.combined = Automaton(
            [rule.opening or rule.pattern for rule in rules], backward_search=True
        )
        self.matchers = [Automaton([rule.pattern]) for rule in rules]
        self.confirmers = [rule.confirm and Automaton([rule.confirm]) for rule in rules]

    def scan(self, texts: Sequence[bytes]) -> list[list[tuple[int, int, int]]]:
        """Return each text's matches as sorted ``(start, rule_index, end)`` tuples, using byte offsets."""
        buffer, text_starts = concat_texts(texts, SEPARATOR)
        data = buffer.tobytes()
        states = self.combined.states(data[::-1])[::-1]
        starts = np.flatnonzero(self.combined.accepts.any(axis=1)[states])
        matches = [[] for _ in texts]
        for rule_index, is_accepted in enumerate(
            self.combined.accepts[states[starts]].T
        ):
            for start, end in self._matches(rule_index, data, starts[is_accepted]):
                text_index = np.searchsorted(text_starts, start, side="right") - 1
                text_start = int(text_starts[text_index])
                matches[text_index].append(
                    (start - text_start, rule_index, end - text_start)
                )
        return list(map(sorted, matches))

    def _matches(
        self, rule_index: int, data: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        matcher = self.matchers[rule_index]
        validator = self.confirmers[rule_index]
        end = 0
        while (next_index := np.searchsorted(starts, end)) < len(starts):
            start = int(starts[next_index])
            end = matcher.longest_match(data, start)
            if not validator or validator.longest_match(data[start:end]) == end - start:
                yield start, end
