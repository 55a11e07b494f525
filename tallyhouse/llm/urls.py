"""Allow or block URLs using glob rules, all evaluated in a single pass by a bit-parallel automaton."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import quote_from_bytes, unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import concat_texts, get_lengths
from tallyhouse.llm.batches import to_utf8_bytes, with_arrow_columns

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_PORT_PATTERN = re.compile(rb":\d*\Z")
_PERCENT_ESCAPE_PATTERN = re.compile(rb"%[0-9A-Fa-f]{2}")
# Separator between host and path. This byte never occurs in valid UTF-8, and no wildcard matches it.
_HOST_END = b"\xff"
# Approximate size of the automaton state for one batch of URLs, in 64-bit words.
_STATE_WORDS = 1 << 16


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs matching ``pattern``, which is split into host and path at its first slash.

    The host is case-insensitive and also matches all subdomains. The path is a prefix match, or an exact match
    if it ends in ``$``. Within either part, ``*`` matches any sequence of characters and ``?`` matches one.
    """

    verdict: str
    pattern: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.pattern.partition("/")[0]:
            raise ValueError(
                f"a rule needs a host and the verdict {ALLOW} or {BLOCK}: {self}"
            )

    def glob(self) -> bytes:
        """Return the rule as a glob that matches a full canonical URL."""
        host, slash, path = self.pattern.encode().partition(b"/")
        return b"*" + _canonicalise_url(
            host.lower(), slash + (path[:-1] if path.endswith(b"$") else path + b"*")
        )


def judge_urls(
    df: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    url: str = "url",
    resolve: bool = False,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the pattern of the applied rule, if any) and ``verdict`` columns.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased, and
    includes any port or user info. The path extends to ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. The longest matching pattern takes precedence; ties go to block rules, then to the first rule listed.

    With ``resolve``, URLs are normalised before matching: user info, port and trailing dots are stripped from the
    host, unnecessary percent-escapes are decoded, dot segments are resolved and an empty path becomes ``/``. Use it
    for links that may be obfuscated to evade a block rule. The ``host`` and ``path`` columns are unaffected.

    The cost per URL byte is proportional to the total length of the rules divided by 64.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict is {ALLOW} or {BLOCK}")
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.pattern), rule.verdict != BLOCK)
    )
    automaton = GlobAutomaton([rule.glob() for rule in ranked_rules])
    patterns = pa.array([*(rule.pattern for rule in ranked_rules), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in ranked_rules), default])

    def match_rules(hosts: pa.Array, paths: pa.Array) -> tuple:
        rule_indices = automaton.first_matches(
            list(
                map(
                    _resolve_url if resolve else _canonicalise_url,
                    to_utf8_bytes(hosts),
                    to_utf8_bytes(paths),
                )
            )
        )
        return patterns.take(rule_indices), verdicts.take(rule_indices)

    host, path = (
        F.regexp_extract(F.coalesce(df[url], F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = df.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    return with_arrow_columns(
        parsed_df, match_rules, ["host", "path"], "rule string, verdict string"
    )


def _canonicalise_url(host: bytes, path: bytes) -> bytes:
    """Join host and path for matching. The leading dot lets one suffix match both a host and its subdomains."""
    return b"." + host + _HOST_END + path


def _resolve_url(host: bytes, path: bytes) -> bytes:
    """Normalise a URL and return its canonical form. Percent-encoding and dot segments follow RFC 3986."""
    host = (
        _normalise_percent_encoding(_PORT_PATTERN.sub(b"", host.rpartition(b"@")[2]))
        .lower()
        .rstrip(b".")
    )
    raw_segments = _normalise_percent_encoding(path or b"/").split(b"/")[1:]
    segments = []
    for segment in raw_segments:
        if segment == b"..":
            del segments[-1:]
        elif segment != b".":
            segments.append(segment)
    if raw_segments[-1] in (b".", b".."):
        segments.append(b"")
    return _canonicalise_url(host, b"/" + b"/".join(segments))


def _normalise_percent_encoding(component: bytes) -> bytes:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""
    return _PERCENT_ESCAPE_PATTERN.sub(
        lambda match: quote_from_bytes(unquote_to_bytes(match[0]), safe="").encode(),
        component,
    )


class GlobAutomaton:
    """A multi-pattern Shift-And matcher, with all globs packed into one bit vector of 64-bit words.

    Each glob has a start bit plus one bit per literal byte or ``?``. A bit is set while the glob matches up to that
    position. Each input byte shifts the state by one bit, masked by ``enters``. A ``*`` is a self-loop on the
    preceding bit, encoded in ``holds``. No transition enters a start bit, so state never leaks between globs.
    """

    def __init__(self, globs: Sequence[bytes]):
        self.last_bits = (
            np.cumsum(
                [1 + len(glob) - glob.count(b"*") for glob in globs], dtype=np.int64
            )
            - 1
        )
        self.n_words = int(self.last_bits.max(initial=0)) // 64 + 1
        self.enters, self.holds = np.zeros((2, 256, self.n_words), "<u8")
        self.start, self.accept = np.zeros((2, self.n_words), "<u8")
        matches_wildcard = np.arange(256) != _HOST_END[0]
        is_continuation = np.arange(256) & 0xC0 == 0x80

        bit = -1
        for glob in globs:
            bit += 1
            _set_bit(self.start, ..., bit)
            for byte in glob:
                if byte == ord("*"):
                    _set_bit(self.holds, matches_wildcard, bit)
                    continue
                bit += 1
                if byte == ord("?"):
                    _set_bit(self.enters, matches_wildcard & ~is_continuation, bit)
                    _set_bit(self.holds, is_continuation, bit)
                else:
                    _set_bit(self.enters, byte, bit)
            _set_bit(self.accept, ..., bit)

    def first_matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or the number of globs if none does."""
        buffer, starts = concat_texts(texts, b"")
        lengths = get_lengths(texts)
        longest_first = np.argsort(-lengths)
        glob_indices = np.empty(len(texts), np.int64)
        batch_size = _STATE_WORDS // self.n_words + 1
        for batch_start in range(0, len(texts), batch_size):
            batch_indices = longest_first[batch_start : batch_start + batch_size]
            accepted = (
                self._run(buffer, starts[batch_indices], lengths[batch_indices])
                & self.accept
            )
            bits = np.unpackbits(accepted.view(np.uint8), axis=1, bitorder="little")[
                :, self.last_bits
            ]
            glob_indices[batch_indices] = np.pad(
                bits, [(0, 0), (0, 1)], constant_values=1
            ).argmax(axis=1)
        return glob_indices

    def _run(
        self, buffer: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the final state for each text. Texts must be sorted by descending length."""
        states = np.tile(self.start, (len(starts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:n_active]
            byte = buffer[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self.holds[byte]
            state |= shifted & self.enters[byte]
        return states


def _set_bit(masks: np.ndarray, rows: object, bit: int) -> None:
    masks[rows, bit // 64] |= np.uint64(1 << bit % 64)
