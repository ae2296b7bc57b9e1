"""Compile multiple regular expressions into a single minimal DFA over bytes.

Patterns may use ASCII literals, classes, groups, alternation, greedy repetition and ``(?i)``, all
with ASCII semantics. A dot or a negated class matches any single byte of a multibyte character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can safely delimit texts.
SEPARATOR = 0xFF
MAX_PATTERNS = 64
_LANE_BYTES = 256
_MIN_LANES = 8


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0, where ``transitions[state, byte]`` is the next state.

    Bit ``i`` of ``accepts[state]`` is set if the state is accepting for pattern ``i``.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def matching(cls, patterns: Sequence[str]) -> Automaton:
        """Build a DFA that accepts at the end of each match anchored at the first byte."""
        return _minimise(
            *_determinise(_GlushkovNFA(patterns, backwards=False), anywhere=False)
        )

    @classmethod
    def finding_starts(cls, patterns: Sequence[str]) -> Automaton:
        """Build an unanchored DFA that, run over reversed text, accepts at every match start."""
        return _minimise(
            *_determinise(_GlushkovNFA(patterns, backwards=True), anywhere=True)
        )

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte of ``data``.

        The input is split into vectorized lanes, each run speculatively from the start state. Each
        lane is then recomputed from the previous lane's final state until the states converge.
        """
        table = self.transitions.ravel().astype(np.int32) << 8
        lanes = np.resize(data, (len(data) // _LANE_BYTES + 1, _LANE_BYTES))
        steps = np.empty(lanes.T.shape, np.int32)
        state = np.int32(0)
        for step, values in zip(steps, lanes.T.copy(), strict=True):
            state = table.take(state + values, out=step, mode="wrap")
        states = steps.T.ravel()[: len(data)]

        unverified = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        for _ in range(_LANE_BYTES):
            if len(unverified) <= _MIN_LANES:
                break
            corrected = table[states[unverified - 1] + data[unverified]]
            should_propagate = (corrected != states[unverified]) & (
                unverified + 1 < len(data)
            )
            states[unverified] = corrected
            unverified = unverified[should_propagate] + 1
        for pos in unverified.tolist():
            while (
                pos < len(data)
                and (corrected := table[states[pos - 1] + data[pos]]) != states[pos]
            ):
                states[pos] = corrected
                pos += 1
        return states >> 8


class _GlushkovNFA:
    """A Glushkov NFA with one state per character position. Position sets are bit masks."""

    def __init__(self, patterns: Sequence[str], backwards: bool) -> None:
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"one automaton holds at most {MAX_PATTERNS} patterns")
        self.first = 0
        self.last: list[int] = []
        self.follow: list[int] = []
        self.of_byte = [0] * 256
        self._backwards = backwards
        for pattern in patterns:
            tree = _parser.parse(pattern.encode("ascii"))
            # Optional suffixes do not affect match starts but would multiply the DFA states.
            while backwards and tree.data and _is_optional(*tree.data[-1]):
                tree.data.pop()
            first, last, nullable = self._add(tree, tree.state.flags)
            if nullable:
                raise ValueError(f"the pattern {pattern!r} matches the empty text")
            self.first |= first
            self.last.append(last)

    def _add(self, tree: _parser.SubPattern, flags: int) -> tuple[int, int, bool]:
        """Add ``tree``; return its first and last sets and whether it matches the empty string."""
        nodes = reversed(tree.data) if self._backwards else tree.data
        return self._chain([self._add_node(*node, flags) for node in nodes])

    def _add_node(
        self, opcode: int, value: object, flags: int
    ) -> tuple[int, int, bool]:
        match opcode:
            case _parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY:
                char_pattern = _parser.SubPattern(_parser.State(), [(opcode, value)])
                position = 1 << len(self.follow)
                self.follow.append(0)
                for (byte,) in _compiler.compile(char_pattern, flags).findall(
                    bytes(range(SEPARATOR))
                ):
                    self.of_byte[byte] |= position
                return position, position, False
            case _parser.SUBPATTERN:
                _, set_flags, cleared_flags, inner = value
                return self._add(inner, (flags | set_flags) & ~cleared_flags)
            case _parser.BRANCH:
                firsts, lasts, nullables = zip(
                    *(self._add(branch, flags) for branch in value[1])
                )
                return sum(firsts), sum(lasts), any(nullables)
            case _parser.MAX_REPEAT:
                min_count, max_count, inner = value
                is_unbounded = max_count == _parser.MAXREPEAT
                copies = [
                    self._add(inner, flags)
                    for _ in range(min_count + 1 if is_unbounded else max_count)
                ]
                if is_unbounded:
                    self._link(copies[-1][1], copies[-1][0])
                optional = [
                    (first, last, True) for first, last, _ in copies[min_count:]
                ]
                return self._chain(copies[:min_count] + optional)
        raise re.error(f"an automaton cannot express {opcode}")

    def _chain(self, parts: Sequence[tuple[int, int, bool]]) -> tuple[int, int, bool]:
        first, last, nullable = 0, 0, True
        for part_first, part_last, part_nullable in parts:
            self._link(last, part_first)
            first |= part_first if nullable else 0
            last = part_last | (last if part_nullable else 0)
            nullable &= part_nullable
        return first, last, nullable

    def _link(self, sources: int, targets: int) -> None:
        for position in _members(sources):
            self.follow[position] |= targets


def _is_optional(opcode: int, value: tuple) -> bool:
    return opcode == _parser.MAX_REPEAT and value[0] == 0


def _members(positions: int) -> Iterator[int]:
    while positions:
        yield (positions & -positions).bit_length() - 1
        positions &= positions - 1


def _determinise(
    nfa: _GlushkovNFA, anywhere: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run subset construction; return transitions by byte class, accept masks and each byte's class.

    A DFA state pairs the set of possible next positions with the mask of accepted patterns.
    """
    byte_classes = list(dict.fromkeys(nfa.of_byte))
    subsets = [(nfa.first, 0)]
    state_ids = {(nfa.first, 0): 0}
    state_cache = {}

    def get_next_state(matched: int) -> int:
        if matched not in state_cache:
            next_positions = nfa.first if anywhere else 0
            for position in _members(matched):
                next_positions |= nfa.follow[position]
            subset = next_positions, sum(
                1 << i for i, last in enumerate(nfa.last) if matched & last
            )
            if subset not in state_ids:
                state_ids[subset] = len(subsets)
                subsets.append(subset)
            state_cache[matched] = state_ids[subset]
        return state_cache[matched]

    rows = []
    while len(rows) < len(subsets):
        rows.append(
            [
                get_next_state(subsets[len(rows)][0] & positions)
                for positions in byte_classes
            ]
        )
    accepts = np.array([accept_mask for _, accept_mask in subsets], np.uint64)
    return (
        np.array(rows),
        accepts,
        np.array([byte_classes.index(mask) for mask in nfa.of_byte]),
    )


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray, byte_class: np.ndarray
) -> Automaton:
    """Minimize a DFA with Moore's algorithm, refining groups until their states are equivalent."""
    n_groups, signatures = 0, accepts[:, None]
    while True:
        signature_ids: dict[bytes, int] = {}
        group_ids = np.array(
            [
                signature_ids.setdefault(row.tobytes(), len(signature_ids))
                for row in signatures
            ]
        )
        if len(signature_ids) == n_groups:
            break
        n_groups, signatures = len(signature_ids), np.column_stack(
            [group_ids, group_ids[transitions]]
        )
    _, representatives = np.unique(group_ids, return_index=True)
    table = group_ids[transitions[representatives]][:, byte_class]
    return Automaton(
        np.ascontiguousarray(table, np.min_scalar_type(n_groups)),
        accepts[representatives],
    )
