"""Test secret scanning and its automata against Python's regular expressions.

Every credential in this file is fake test data.
"""

import base64
import json
import random
import re
from itertools import product

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

import corpus_pipeline
from tallyhouse.llm.automata import Automaton
from tallyhouse.llm.secret_scan import (
    GENERIC_RULES,
    Scanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.plain import EDGE_CASE_TEXTS, generic_secrets
from tests.support import rows

HEX = "0123456789abcdef" * 2
GENERIC_SCANNER = Scanner(GENERIC_RULES)
PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", r"\d", "(?i:A)"]),
    lambda parts: (
        st.builds("{}{}".format, parts, parts)
        | st.builds("({}|{})".format, parts, parts)
        | st.builds(
            "({}){}".format,
            parts,
            st.sampled_from(["*", "+", "?", "{2}", "{1,3}", "{2,}"]),
        )
    ),
    max_leaves=5,
)


@settings(deadline=None)
@given(PATTERNS, st.text("abA1\n", max_size=9))
def test_automata_match_python_regex(pattern, text):
    assume(not re.fullmatch(pattern, ""))
    data = text.encode()
    forward = Automaton([pattern])
    backward = Automaton([pattern], backward_search=True)
    starts = backward.accepts[backward.states(data[::-1])[::-1], 0]
    for start in range(len(text)):
        ends = [
            end
            for end in range(start, len(text) + 1)
            if re.fullmatch(pattern, text[start:end])
        ]
        assert forward.longest_match(data, start) == max(ends, default=None) and starts[
            start
        ] == bool(ends)


@pytest.mark.parametrize(
    "pattern",
    [
        "(?i)a(?-i:a)|b",
        "(?s:.)a{,2}",
        r"[]a]\]",
        r"[^]\]a]+",
        "a{b|{}",
        r"(?P<x>\x61\n)+",
        r"\(a[(|]",
        "ab{0}",
    ],
)
def test_syntax_edge_cases_match_python_regex(pattern):
    automaton = Automaton([pattern])
    for text in (
        "".join(chars) for n in (1, 2, 3) for chars in product("aAbB]{}(|\n", repeat=n)
    ):
        assert (automaton.longest_match(text.encode()) == len(text)) == bool(
            re.fullmatch(pattern, text)
        )


def test_automata_are_minimal():
    assert (
        len(Automaton(["(a|b)*abb"]).moves)
        == len(Automaton(["[ab]*abb|a*abb"]).moves)
        == 5
    )


@pytest.mark.parametrize(
    "pattern",
    ["^a", r"a\b", r"(a)\1", "a(?=b)", "a+?", "a*", "a$", "a{2}?", "a++", "(?x)a"],
)
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Automaton([pattern])


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [
                    "token",
                    "API_key",
                    "PassWd",
                    "=",
                    ":",
                    " ",
                    " " * 300,
                    "'",
                    "AKIA",
                    "Z9" * 3,
                    HEX[:16],
                ]
            )
        ).map("".join)
    )
)
def test_generic_rules_match_regex_reference(texts):
    for text, matches in zip(
        texts, GENERIC_SCANNER.scan([text.encode() for text in texts]), strict=True
    ):
        assert [
            (GENERIC_RULES[rule].kind, start, end) for start, rule, end in matches
        ] == generic_secrets(text)


def test_scan_handles_length_limits_overlaps_unicode_and_long_texts(corpus):
    texts = [
        f'é😀 "Token" :  "{HEX}" AKIA{"X" * 12} AKIA{"X" * 11} {HEX[1:]}',
        "secret=1234567 secret=12345678 ſecret=12345678 toKen=12345678".replace(
            "K", "\u212a"
        ),
        "token=token: swallowed_by_a_short_match",
        "password"
        + " " * 200_000
        + "="
        + "é" * 10
        + "passwd"
        + " " * 200_000
        + "="
        + HEX * 10_000,
        *("token=abcd", "efghijkl", *EDGE_CASE_TEXTS),
    ]
    matches = rows(find_secrets(corpus(texts)), "doc_id", "secrets")
    assert [list(map(tuple, spans)) for _, spans in matches] == list(
        map(generic_secrets, texts)
    )
    assert [len(spans) for _, spans in matches[:5]] == [3, 1, 0, 2, 0]


def test_detects_token_formats_and_ignores_short_lookalikes(corpus):
    samples = {
        "pem": "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
        "jwt": "eyJtYWRl.eyJ1cA.c2ln",
        "bearer": "Bearer " + "x" * 20,
        "login": "://someone:made-up@",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "0" * 15,
        "stripe": "sk_live_" + "x" * 16,
        "google": "AIza" + "x" * 35,
    }
    texts = [
        *(f"({sample})" for sample in samples.values()),
        "Bearer of ghp_x xoxb-1 AIzaX http://a.test:80/x@y",
    ]
    matches = [
        list(map(tuple, spans))
        for _, spans in rows(find_secrets(corpus(texts)), "doc_id", "secrets")
    ]
    assert matches == [
        *([(kind, 1, 1 + len(sample))] for kind, sample in samples.items()),
        [],
    ]


def test_redaction_replaces_overlapping_matches_once(corpus):
    texts = [f"é token={HEX}, then {HEX}", HEX, *EDGE_CASE_TEXTS]
    redacted = rows(redact_secrets(corpus(texts), placeholder="█"), "doc_id", "text")
    assert redacted == list(enumerate(["é █, then █", "█", *EDGE_CASE_TEXTS]))


def test_private_keys_are_fully_redacted_in_all_formats(spark, corpus):
    lines = base64.encodebytes(random.Random(0).randbytes(57 * 3 + 5)).decode().split()
    begin, end = (f"-----{word} RSA PRIVATE KEY-----" for word in ("BEGIN", "END"))
    encrypted = [
        begin,
        "Proc-Type: 4,ENCRYPTED",
        "DEK-Info: AES-128-CBC,0A1B2C3D",
        "",
        *lines,
    ]
    armoured = [
        "-----BEGIN PGP PRIVATE KEY BLOCK-----",
        "Version: made up 1.0",
        "",
        *lines,
        "=abcd",
    ]
    keys = [
        [begin, *lines, end],
        [begin, *lines],
        [*lines, end],
        [*encrypted, end],
        encrypted,
        armoured,
    ]
    formatters = [
        "\n".join,
        "\r\n    ".join,
        "\n> ".join,
        '\\n" +\n  "'.join,
        lambda key: json.dumps("\n".join(key))[1:-1].replace("/", "\\/"),
    ]
    formatted_keys = [formatter(key) for key in keys for formatter in formatters] + [
        " ".join(keys[0]),
        " ".join(keys[1][:-1]),
    ]
    docs = corpus([f"The key is: ({key}). Keep it safe." for key in formatted_keys])
    for redacted in (redact_secrets(docs), corpus_pipeline.redact(spark, docs, "")):
        assert rows(redacted, "text") == len(formatted_keys) * [
            ("The key is: ([REDACTED]). Keep it safe.",)
        ]
