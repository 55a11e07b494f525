"""Compile regular expressions to minimal deterministic finite automata (DFAs) over bytes.

Patterns are converted to a Glushkov NFA, determinised by subset construction and minimised by partition
refinement. They use Python's syntax and may contain literals, character classes, groups, alternation, greedy
quantifiers and the flags ``i`` and ``s``. Anchors, lookarounds and backreferences are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

# This byte never occurs in valid UTF-8 and no pattern matches it, so it can safely separate texts.
SEPARATOR = b"\xff"
MAX_STATES = 100_000

_LANE_BYTES = 256
_TOKEN_PATTERN = re.compile(
    rb"""
      (?P<flags>  \(\?[is]+\) )
    | (?P<open>   \( (?: \?[is]*(?:-[is]+)?: | \?P<\w+> | (?!\?) ) )
    | (?P<close>  \) )
    | (?P<bar>    \| )
    | (?P<repeat> (?: [*+?] | \{\d+\} | \{\d*,\d*\} ) (?![?+]) )
    | (?P<byte>   \[ \^?+ \]?+ (?:\\.|[^\]\\])* \] | \\x.. | \\[dDsSwWafnrtv\W_] | (?!\{[\d,]+\})[^\\^$(*+?] )
    | (?P<other>  .{1,3} )
    """,
    re.VERBOSE | re.DOTALL,
)
_QUANTIFIER_RANGES = {b"*": b"{0,}", b"+": b"{1,}", b"?": b"{0,1}"}


class Automaton:
    """A DFA in which state ``s`` transitions to ``moves[s, classes[b]]`` on byte ``b``. The start state is 0.

    ``accepts[s, p]`` is true if the consumed bytes match pattern ``p``. With ``backward_search``, the input must be
    fed in reverse, and it is true if a match of ``p`` starts at the byte just consumed.
    """

    def __init__(self, patterns: Sequence[str], backward_search: bool = False):
        nfa = _PositionAutomaton(patterns, backward_search)
        signatures, classes = np.unique(
            np.array(nfa.byte_sets), axis=1, return_inverse=True
        )
        class_masks = [
            sum(1 << int(position) for position in np.flatnonzero(column))
            for column in signatures.T
        ]
        self.classes = classes.astype(np.uint8).tobytes()
        self.moves, self.accepts = _minimise_dfa(*_determinise(nfa, class_masks))
        is_sink = (self.moves == np.arange(len(self.moves))[:, None]).all(axis=1)
        self.is_dead = is_sink & ~self.accepts.any(axis=1)

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run speculatively in lockstep, each from the start state. If the previous
        lane ended in a different state, that state is propagated until the two runs converge, usually in a few bytes.
        """
        transitions = self.moves.ravel()
        n_classes = self.moves.shape[1]
        padded = data + SEPARATOR * (_LANE_BYTES - len(data) % _LANE_BYTES)
        classes = np.frombuffer(padded.translate(self.classes), np.uint8)
        classes_by_step = np.ascontiguousarray(classes.reshape(-1, _LANE_BYTES).T)
        states = np.empty(classes_by_step.shape, np.int32)
        state = np.zeros(classes_by_step.shape[1], np.int32)
        for step, byte_classes in enumerate(classes_by_step):
            states[step] = state = transitions.take(state * n_classes + byte_classes)
        states = states.T.ravel()

        pending = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        for _ in range(_LANE_BYTES):
            corrected = transitions.take(
                states[pending - 1] * n_classes + classes[pending]
            )
            changed = corrected != states[pending]
            states[pending] = corrected
            pending = pending[changed & (pending + 1 < len(data))] + 1
        # Fall back to a sequential scan for runs that did not converge within one lane.
        for offset in pending.tolist():
            state = states.item(offset - 1)
            while offset < len(data) and (
                state := self.moves.item(state, classes.item(offset))
            ) != states.item(offset):
                states[offset] = state
                offset += 1
        return states[: len(data)]

    def longest_match(self, data: bytes, start: int = 0) -> int | None:
        """Return the end offset of the first pattern's longest match at ``start``, or None if there is no match."""
        state, end, transition = 0, None, self.moves.item
        for offset in range(start, len(data)):
            state = transition(state, self.classes[data[offset]])
            if self.accepts.item(state, 0):
                end = offset + 1
            elif self.is_dead.item(state):
                break
        return end


class _Term(NamedTuple):
    """A mask over the 256 byte values or a group's alternatives, with repetition bounds (None means unbounded)."""

    body: np.ndarray | list[list[_Term]]
    least: int = 1
    most: int | None = 1


def _parse_alternatives(
    tokens: Iterator[re.Match], open_groups: tuple[bytes, ...] = ()
) -> list[list[_Term]]:
    """Parse alternatives up to the end of the innermost group in ``open_groups``."""
    alternatives = [[]]
    for token in tokens:
        match token.lastgroup:
            case "byte":
                # Compile with ``re`` inside the same groups so classes, escapes and flags keep their usual semantics.
                atom = re.compile(
                    b"".join(open_groups) + token[0] + b")" * len(open_groups)
                )
                alternatives[-1].append(
                    _Term(
                        np.array(
                            [bool(atom.match(bytes([byte]))) for byte in range(256)]
                        )
                    )
                )
            case "repeat":
                bounds = _QUANTIFIER_RANGES.get(token[0], token[0])[1:-1].split(b",")
                min_repeats = int(bounds[0] or 0)
                max_repeats = int(bounds[-1]) if bounds[-1] else None
                alternatives[-1][-1] = _Term(
                    alternatives[-1][-1].body, min_repeats, max_repeats
                )
            case "flags":
                open_groups += (token[0].replace(b")", b":"),)
            case "open":
                alternatives[-1].append(
                    _Term(_parse_alternatives(tokens, (*open_groups, token[0])))
                )
            case "bar":
                alternatives.append([])
            case "close":
                break
            case _:
                raise ValueError(
                    f"a pattern cannot use {token[0]!r}, at byte {token.start()} of {token.string!r}"
                )
    return alternatives


class _Fragment(NamedTuple):
    """A subexpression: whether it matches the empty string, and its first and last position sets as bitmasks."""

    nullable: bool = True
    first: int = 0
    last: int = 0


class _PositionAutomaton:
    """A Glushkov NFA that stores the byte set and follow set of each position in the patterns.

    Position 0 is the start state for all patterns. In search mode it has a self-loop on every byte.
    """

    def __init__(self, patterns: Sequence[str], backward_search: bool):
        self.backward = backward_search
        self.byte_sets = [np.full(256, backward_search)]
        self.follow = [int(backward_search)]
        self.finals = []
        for pattern in patterns:
            validated_pattern = re.compile(pattern.encode()).pattern
            root = self._once(
                _parse_alternatives(_TOKEN_PATTERN.finditer(validated_pattern))
            )
            if root.nullable:
                raise ValueError(f"{pattern} matches the empty text")
            self.follow[0] |= root.first
            self.finals.append(root.last)

    def _sequence(self, terms: Iterable[_Term]) -> _Fragment:
        fragments = list(map(self._repeated, terms))
        return reduce(
            self._then, reversed(fragments) if self.backward else fragments, _Fragment()
        )

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _iter_set_bits(left.last):
            self.follow[position] |= right.first
        first = left.first | (right.first if left.nullable else 0)
        last = right.last | (left.last if right.nullable else 0)
        return _Fragment(left.nullable and right.nullable, first, last)

    def _repeated(self, term: _Term) -> _Fragment:
        is_unbounded = term.most is None
        copies = [
            self._once(term.body)
            for _ in range(max(term.least, 1) if is_unbounded else term.most)
        ]
        if is_unbounded:
            self._then(copies[-1], copies[-1])
        optional = _Fragment()
        for copy in copies[term.least :]:
            optional = self._then(copy, optional)._replace(nullable=True)
        return reduce(self._then, [*copies[: term.least], optional])

    def _once(self, body: np.ndarray | list[list[_Term]]) -> _Fragment:
        if isinstance(body, list):
            nullable, first, last = zip(*map(self._sequence, body))
            return _Fragment(any(nullable), sum(first), sum(last))
        position_bit = 1 << len(self.follow)
        self.byte_sets.append(body & (np.arange(256) != SEPARATOR[0]))
        self.follow.append(0)
        return _Fragment(False, position_bit, position_bit)


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


def _determinise(
    nfa: _PositionAutomaton, class_masks: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Build a DFA by subset construction, with one state per reachable set of NFA positions."""
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(
            int.__or__, (nfa.follow[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [reachable & mask for mask in class_masks]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; long counted repeats are the usual cause"
            )
        transitions.append([state_ids[target] for target in targets])
    accepts = [[bool(subset & final) for final in nfa.finals] for subset in subsets]
    return np.array(transitions, np.int32), np.array(accepts, bool)


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states by partition refinement, splitting blocks until the partition is stable."""

    def label_rows(rows: np.ndarray) -> np.ndarray:
        labels = {}
        return np.array(
            [labels.setdefault(row.tobytes(), len(labels)) for row in rows], np.int32
        )

    blocks = label_rows(accepts)
    while (
        refined := label_rows(np.column_stack([blocks, blocks[transitions]]))
    ).max() > blocks.max():
        blocks = refined
    representatives = np.unique(blocks, return_index=True)[1]
    return blocks[transitions[representatives]], accepts[representatives]
