"""Compile multiple regular expressions into one minimal DFA over bytes.

Patterns are parsed with Python's regex parser and converted to a Glushkov NFA, which is then
determinized by subset construction and minimized with Moore's algorithm. Bytes that no pattern
distinguishes form an equivalence class and share a column of the transition table.

Supported syntax: literals, ASCII character classes and ranges, groups, alternation, greedy
quantifiers and `(?i:...)`. A negated class matches single bytes.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit texts.
SEPARATOR = 0xFF

MAX_STATES = 50_000

# A scan splits the input into lanes of this length and advances them in lockstep.
_LANE_BYTES = 256


class Automaton(NamedTuple):
    """A DFA with start state 0, where `transitions[state, columns[byte]]` is the next state.

    Bit n of `accepts[state]` is set if the state accepts pattern n. `dead` is the state from which
    no pattern can match, or None if there is no such state.
    """

    columns: bytes
    transitions: np.ndarray
    accepts: np.ndarray
    dead: int | None

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each input byte.

        Every lane first runs speculatively from state 0. Lanes whose start state was wrong are
        rerun until they converge with their previous run, which takes a few bytes in a search.
        """
        num_columns = self.transitions.shape[1]
        num_lanes = len(data) // _LANE_BYTES + 1
        table = (self.transitions * num_columns).astype(np.int32).ravel()
        padded = data.translate(self.columns).ljust(num_lanes * _LANE_BYTES, b"\0")
        inputs = (
            np.frombuffer(padded, np.uint8).reshape(num_lanes, _LANE_BYTES).T.copy()
        )
        trace = np.empty(inputs.shape, np.int32)
        start_states = np.zeros(num_lanes, np.int32)
        state = start_states
        for symbols, row in zip(inputs, trace):
            state = table.take(state + symbols, out=row, mode="clip")

        while len(
            stale_lanes := np.flatnonzero(start_states[1:] != trace[-1, :-1]) + 1
        ):
            state = start_states[stale_lanes] = trace[-1, stale_lanes - 1]
            for symbols, row in zip(inputs, trace):
                state = table[state + symbols[stale_lanes]]
                differs = state != row[stale_lanes]
                stale_lanes = stale_lanes[differs]
                state = state[differs]
                if not len(stale_lanes):
                    break
                row[stale_lanes] = state
        return (trace // num_columns).astype(np.uint16).T.ravel()[: len(data)]


def compile_patterns(
    patterns: Sequence[str], search_backwards: bool = False
) -> Automaton:
    """Compile the patterns into a DFA anchored at the first input byte.

    With `search_backwards`, the DFA instead reads the text in reverse and accepts at every position
    where a match starts.
    """
    if len(patterns) > 63:
        raise ValueError("an automaton takes at most 63 patterns")
    nfa = _PositionAutomaton(search_backwards)
    fragments = [nfa.pattern(pattern) for pattern in patterns]
    initial = reduce(or_, (fragment.first for fragment in fragments), 0)

    # A DFA state is a pair of bitsets: the possible next positions and the patterns just matched.
    class_masks = list(dict.fromkeys(nfa.readers))
    state_ids = {(initial, 0): 0}
    worklist = [(initial, 0)]
    transitions = []
    next_state_cache = {}
    for candidates, _ in worklist:
        row = []
        for matched in (candidates & mask for mask in class_masks):
            if matched not in next_state_cache:
                follow = reduce(
                    or_, (nfa.follow[pos] for pos in _iter_set_bits(matched)), 0
                )
                accepted = sum(
                    1 << n
                    for n, fragment in enumerate(fragments)
                    if matched & fragment.last
                )
                state = follow | initial if search_backwards else follow, accepted
                if state not in state_ids:
                    state_ids[state] = len(worklist)
                    worklist.append(state)
                next_state_cache[matched] = state_ids[state]
            row.append(next_state_cache[matched])
        transitions.append(row)
        if len(worklist) > MAX_STATES:
            raise ValueError(
                "the patterns need too many states; avoid long counted repeats"
            )
    columns = bytes(map(class_masks.index, nfa.readers))
    return _minimize_automaton(
        columns, np.array(transitions), np.array([accepted for _, accepted in worklist])
    )


def _minimize_automaton(
    columns: bytes, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Partition states by accepted patterns, then refine by transitions until stable (Moore)."""
    groups, num_groups = accepts, 0
    while True:
        group_ids = {}
        signatures = map(bytes, np.column_stack([groups, groups[transitions]]))
        groups = np.array(
            [group_ids.setdefault(sig, len(group_ids)) for sig in signatures]
        )
        if len(group_ids) == num_groups:
            break
        num_groups = len(group_ids)
    _, representatives = np.unique(groups, return_index=True)
    transitions = groups[transitions[representatives]]
    accepts = accepts[representatives]
    is_dead = (transitions == np.arange(num_groups)[:, None]).all(axis=1) & (
        accepts == 0
    )
    return Automaton(
        columns, transitions, accepts, int(is_dead.argmax()) if is_dead.any() else None
    )


class _Fragment(NamedTuple):
    """A subexpression's nullability (`optional`) and its first and last position sets."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _PositionAutomaton:
    """Glushkov NFA builder. Each position consumes one byte; position sets are integer bitsets."""

    def __init__(self, backwards: bool) -> None:
        self.backwards = backwards
        self.follow: list[int] = []
        self.readers = [0] * 256

    def pattern(self, regex: str) -> _Fragment:
        parsed = syntax.parse(regex.encode())
        fragment = self._sequence(parsed, bool(parsed.state.flags & re.IGNORECASE))
        if fragment.optional:
            raise ValueError(f"{regex!r} matches the empty text")
        return fragment

    def _sequence(self, items: Sequence, ignore_case: bool) -> _Fragment:
        return self._chain([self._item(*item, ignore_case) for item in items])

    def _chain(self, fragments: list[_Fragment]) -> _Fragment:
        combined = _Fragment()
        for fragment in reversed(fragments) if self.backwards else fragments:
            self._link(combined.last, fragment.first)
            first = (
                combined.first | fragment.first if combined.optional else combined.first
            )
            last = combined.last | fragment.last if fragment.optional else fragment.last
            combined = _Fragment(combined.optional and fragment.optional, first, last)
        return combined

    def _item(self, opcode, operand, ignore_case: bool) -> _Fragment:
        if opcode == syntax.SUBPATTERN:
            _, add_flags, del_flags, items = operand
            ignore_case = (
                ignore_case or add_flags & re.IGNORECASE
            ) and not del_flags & re.IGNORECASE
            return self._sequence(items, bool(ignore_case))
        if opcode == syntax.BRANCH:
            branches = [self._sequence(items, ignore_case) for items in operand[1]]
            return _Fragment(*(reduce(or_, field) for field in zip(*branches)))
        if opcode == syntax.MAX_REPEAT:
            min_repeats, max_repeats, items = operand
            is_unbounded = max_repeats == syntax.MAXREPEAT
            num_copies = max(min_repeats, 1) if is_unbounded else max_repeats
            copies = [self._sequence(items, ignore_case) for _ in range(num_copies)]
            if is_unbounded:
                self._link(copies[-1].last, copies[-1].first)
            optional_copies = [
                copy._replace(optional=True) for copy in copies[min_repeats:]
            ]
            return self._chain(copies[:min_repeats] + optional_copies)

        position_bit = 1 << len(self.follow)
        self.follow.append(0)
        for byte in _resolve_byte_class(
            operand if opcode == syntax.IN else [(opcode, operand)], ignore_case
        ):
            self.readers[byte] |= position_bit
        return _Fragment(False, position_bit, position_bit)

    def _link(self, positions: int, successors: int) -> None:
        for position in _iter_set_bits(positions):
            self.follow[position] |= successors


def _resolve_byte_class(items: Sequence, ignore_case: bool) -> set[int]:
    class_bytes, negated = bytearray(), False
    for opcode, operand in items:
        negated |= opcode in (syntax.NEGATE, syntax.NOT_LITERAL)
        if opcode in (syntax.LITERAL, syntax.NOT_LITERAL):
            class_bytes.append(operand)
        elif opcode == syntax.RANGE:
            class_bytes.extend(range(operand[0], operand[1] + 1))
        elif opcode != syntax.NEGATE:
            raise ValueError(f"patterns cannot use {opcode}")
    members = set(class_bytes + class_bytes.swapcase() if ignore_case else class_bytes)
    return (set(range(256)) - members if negated else members) - {SEPARATOR}


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield (highest_bit := bitset.bit_length() - 1)
        bitset ^= 1 << highest_bit
