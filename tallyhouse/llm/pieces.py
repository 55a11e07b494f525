"""Pre-tokenize text into the pieces within which BPE merges apply, as specified by a tokenizer's JSON config."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import partial

import regex

# The split pattern of the ByteLevel pre-tokenizer when use_regex is enabled.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NON_LATIN_1_PATTERN = re.compile(r"[^\x00-\xff]")
# Like unassigned code points, these categories are not letters, digits or marks, so the Unicode version is irrelevant.
_SYMBOLS_AND_PUNCTUATION = ("So", "Sk", "Sc", "Sm", "Po")


def bytes_to_unicode() -> list[str]:
    """Return each byte's vocabulary character: Latin-1 for visible bytes, code points from U+0100 for the rest."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    placeholders = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(placeholders)) for byte in range(256)]


class PreTokenizer:
    """Apply a tokenizer's normaliser and its single split pattern.

    Both steps run in Python. However, Python and the ``tokenizers`` library use different Unicode versions, so they
    may disagree on letters and marks added since Unicode 3.2. Text containing any of those falls back to the
    library, which is slower.
    """

    def __init__(self, description: dict):
        self.normalisers = [
            _build_normaliser(step)
            for step in _steps(description["normalizer"], "normalizers")
        ]
        self.pattern = regex.compile(
            _get_split_pattern(_steps(description["pre_tokenizer"], "pretokenizers"))
        )
        if self.pattern.groups:
            raise ValueError("a splitting pattern must not capture groups")
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self.description = json.dumps(
            description
            | {"model": empty_model, "added_tokens": [], "post_processor": None}
        )
        self.to_bytes = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        self._library = None

    def pieces(self, text: str) -> list[str]:
        if not text.isascii() and any(
            map(_is_recent_unicode_character, set(_NON_LATIN_1_PATTERN.findall(text)))
        ):
            return self._library_pieces(text)
        for normalise in self.normalisers:
            text = normalise(text)
        return self.pattern.findall(text, concurrent=False)

    def _library_pieces(self, text: str) -> list[str]:
        if self._library is None:
            import tokenizers

            self._library = tokenizers.Tokenizer.from_str(self.description)
        if self.normalisers:
            text = self._library.normalizer.normalize_str(text)
        encoded_pieces = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [
            piece.translate(self.to_bytes).encode("latin-1").decode()
            for piece, _ in encoded_pieces
        ]


def _is_recent_unicode_character(character: str) -> bool:
    is_new = unicodedata.ucd_3_2_0.category(character) == "Cn"
    return is_new and unicodedata.category(character) not in _SYMBOLS_AND_PUNCTUATION


def _steps(step: dict | None, sequence_key: str) -> list[dict]:
    if step and step["type"] == "Sequence":
        return [
            leaf for child in step[sequence_key] for leaf in _steps(child, sequence_key)
        ]
    return [step] if step else []


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Tokenizers lowercase one character at a time, so a sigma never takes its word-final form.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # Equivalent pattern that skips no-op replacements of single spaces.
            return _build_replacer(r"\s(?:\s+|(?<! ))", " ")
        case {"type": "Replace", "pattern": pattern, "content": replacement}:
            return _build_replacer(
                pattern.get("Regex") or regex.escape(pattern["String"]), replacement
            )
    raise ValueError(f"unsupported normaliser: {step}")


def _build_replacer(pattern: str, replacement: str) -> Callable[[str], str]:
    compiled = regex.compile(pattern)
    literal = replacement.replace("\\", r"\\")
    return lambda text: compiled.sub(literal, text, concurrent=False)


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
