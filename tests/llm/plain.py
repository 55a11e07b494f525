"""Synthetic texts and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

# Null, empty, blank, very short and multi-byte texts, whitespace that is not a word delimiter, and long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "É 😀 ß",
    "a\u00a0b\u2003c\x1fd\x85e\x00f",
    "w" * 70 + " " + "w" * 71,
]


def generate_words(n_words, seed):
    """Generate synthetic words with a skewed vocabulary that compress about as well as real prose."""
    rng = random.Random(seed)
    syllables = [
        "th",
        "er",
        "on",
        "an",
        "re",
        "he",
        "in",
        "ed",
        "nd",
        "ha",
        "at",
        "en",
        "es",
        "of",
        "or",
        "ly",
        "é",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def shingle_set(text, length):
    words = words_of(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )
    return set(sliding_windows(words, min(length, len(words)))) if words else set()


def brute_force_jaccard(texts, length=5, min_similarity="0.75"):
    """Compare all pairs and return each document's ID, shingle count, connected component and degree."""
    shingle_sets = [shingle_set(text, length) for text in texts]
    threshold = Fraction(min_similarity)
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if j != i and left and len(left & right) >= threshold * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += adjacency[doc_id]
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            len(adjacency[doc_id]),
        )
        for doc_id in range(len(texts))
    ]


def remove_duplicate_windows(texts, window_size):
    """Return each text's words, dropping those covered by a window that occurs in an earlier text."""
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        windows = sliding_windows(words, window_size)
        covered = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        deduplicated.append(
            [word for position, word in enumerate(words) if position not in covered]
        )
        seen.update(windows)
    return deduplicated


def base_measures(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    counts = Counter(trigrams := sliding_windows(words, 3))
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def generic_secrets(text):
    """Return the (kind, start, end) span of each generic secret, using Python's ``re`` module."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text or "")
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text or "")
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def water_filling_targets(sizes, weights, max_epochs):
    """Return each source's exact target size, allocated by weight and capped at ``max_epochs`` times its size."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = Fraction(sum(sizes.values()) - sum(capped.values()))
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped
