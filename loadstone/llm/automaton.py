"""A minimal deterministic finite automaton (DFA) that matches multiple regular expressions over bytes.

The DFA scans its input in reverse, so a single pass finds every position at which a match of any
pattern starts. Anchors and lookarounds are treated as always true, which can only add false positives.
"""

import re
from collections.abc import Sequence
from itertools import accumulate
from re import _compiler, _parser

import numpy as np

MAX_STATES = 50_000
_LANE_BYTES = 256
# With fewer lanes than this, a vectorized step costs more than one scalar step per lane.
_MIN_VECTORIZED_LANES = 64

# Opcodes produced by the standard library's regex parser.
_SINGLE_BYTE_OPS = ("LITERAL", "NOT_LITERAL", "IN", "ANY")
_REPEAT_OPS = ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT")
_ASSERTION_OPS = ("AT", "ASSERT", "ASSERT_NOT")


class _PositionAutomaton:
    """A position (Glushkov) NFA for the reversed patterns. Each state consumes one byte; state sets are bitmasks.

    State 0 is the start state. It has a self-loop on every byte, so that a match may end anywhere.
    """

    def __init__(self, patterns: Sequence[re.Pattern[bytes]]):
        self.reads, self.follow = [[True] * 256], [1]
        parsed = [_parser.parse(pattern.pattern, pattern.flags) for pattern in patterns]
        self.accepting = [self._append(items, items.state.flags, 1) for items in parsed]
        if any(states & 1 for states in self.accepting):
            raise ValueError("a pattern must not match the empty text")

    def successors(self, states: int) -> int:
        reachable = 0
        for state in _iter_set_bits(states):
            reachable |= self.follow[state]
        return reachable

    def _link(self, sources: int, targets: int) -> None:
        for state in _iter_set_bits(sources):
            self.follow[state] |= targets

    def _new_state(self, byte_mask: list[bool]) -> int:
        self.reads.append(byte_mask)
        self.follow.append(0)
        return 1 << (len(self.follow) - 1)

    def _append(self, items: _parser.SubPattern, flags: int, end_states: int) -> int:
        """Append ``items`` in reverse order after ``end_states`` and return the new end states."""
        for op, value in reversed(items):
            if op.name in _SINGLE_BYTE_OPS:
                matcher = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [(op, value)]), flags
                )
                state = self._new_state(
                    [bool(matcher.match(bytes([byte]))) for byte in range(256)]
                )
                self._link(end_states, state)
                end_states = state
            elif op.name == "SUBPATTERN":
                _, add_flags, del_flags, body = value
                end_states = self._append(
                    body, (flags | add_flags) & ~del_flags, end_states
                )
            elif op.name == "BRANCH":
                entry_states, end_states = end_states, 0
                for branch in value[1]:
                    end_states |= self._append(branch, flags, entry_states)
            elif op.name in _REPEAT_OPS:
                end_states = self._append_repeat(*value, flags, end_states)
            elif op.name not in _ASSERTION_OPS:
                raise ValueError(f"an automaton can't express {op}")
        return end_states

    def _append_repeat(
        self,
        least: int,
        most: int,
        body: _parser.SubPattern,
        flags: int,
        end_states: int,
    ) -> int:
        for _ in range(least):
            end_states = self._append(body, flags, end_states)
        if most == _parser.MAXREPEAT:
            # An unreachable sentinel state collects the body's initial states in its follow set.
            sentinel = self._new_state([False] * 256)
            end_states |= self._append(body, flags, sentinel) & ~sentinel
            self._link(end_states, self.successors(sentinel))
            return end_states
        frontier = end_states
        for _ in range(most - least):
            frontier = self._append(body, flags, frontier)
            end_states |= frontier
        return end_states


def _iter_set_bits(mask: int):
    while mask:
        lowest_bit = mask & -mask
        yield lowest_bit.bit_length() - 1
        mask ^= lowest_bit


def _subset_construction(
    nfa: _PositionAutomaton, states_by_class: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the DFA transition table, indexed by state and byte class, and which patterns each state accepts."""
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = nfa.successors(subset)
        for target in (reachable & states for states in states_by_class):
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            transitions.append(state_ids[target])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need more than {MAX_STATES} states; use fewer counted repeats"
            )
    accepts = [
        [bool(subset & end_states) for end_states in nfa.accepting]
        for subset in subsets
    ]
    return np.array(transitions).reshape(len(subsets), -1), np.array(accepts)


def _minimize(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge equivalent states by Moore's partition refinement; return the new tables and start state.

    Blocks are numbered in sorted order, which keeps non-accepting states first.
    """
    _, representatives, blocks = np.unique(
        accepts, axis=0, return_index=True, return_inverse=True
    )
    num_blocks = 0
    while len(representatives) > num_blocks:
        num_blocks = len(representatives)
        signatures = np.column_stack([blocks, blocks[transitions]])
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    return (
        blocks[transitions[representatives]],
        accepts[representatives],
        int(blocks[0]),
    )


class Automaton:
    """A table-driven DFA for the patterns. Bytes that no pattern distinguishes share an equivalence class.

    An extra class marks the boundary between two texts and resets the DFA to its start state.
    """

    def __init__(self, patterns: Sequence[re.Pattern[bytes]]):
        nfa = _PositionAutomaton(patterns)
        classes, byte_to_class = np.unique(
            np.array(nfa.reads).T, axis=0, return_inverse=True
        )
        states_by_class = [
            sum(1 << state for state in np.flatnonzero(mask).tolist())
            for mask in classes
        ]
        transitions, self._accepts, start = _minimize(
            *_subset_construction(nfa, states_by_class)
        )
        transitions = np.column_stack([transitions, np.full(len(transitions), start)])
        self.states, self._classes = transitions.shape
        self._border = len(classes)
        self._class_of = byte_to_class.astype(np.uint8).tobytes()
        # States are stored as row offsets into the flat table, so a transition is one addition and one lookup.
        self._next = (transitions * self._classes).astype(np.int32).ravel()
        self._start = start * self._classes
        self._first_accepting = int((~self._accepts.any(axis=1)).sum()) * self._classes

    def match_starts(
        self, data: bytes, boundaries: Sequence[int] = (0,)
    ) -> list[np.ndarray]:
        """Return, for each pattern, the sorted start positions of matches that don't cross any of ``boundaries``."""
        classes = np.frombuffer(data.translate(self._class_of), np.uint8)
        classes = np.insert(
            classes.astype(np.min_scalar_type(self._border), copy=False),
            boundaries,
            self._border,
        )
        states = self._run(classes[::-1])
        steps, lanes = np.nonzero(states >= self._first_accepting)
        padded_positions = len(classes) - 1 - (lanes * _LANE_BYTES + steps)
        positions = padded_positions - np.searchsorted(
            boundaries + np.arange(len(boundaries)), padded_positions
        )
        accepted = self._accepts[states[steps, lanes] // self._classes]
        return [np.sort(positions[matches]) for matches in accepted.T]

    def _run(self, classes: np.ndarray) -> np.ndarray:
        """Return the state after each element of ``classes``, laid out as one column per lane.

        All lanes first run speculatively, in lockstep, from the start state. Each is then rerun from the previous
        lane's actual final state until the two runs converge, which usually takes a few bytes.
        """
        classes = np.pad(
            classes, (0, -len(classes) % _LANE_BYTES), constant_values=self._border
        )
        classes = classes.reshape(-1, _LANE_BYTES).T.copy()
        states = np.empty(classes.shape, np.int32)
        state = np.int32(self._start)
        for step in range(_LANE_BYTES):
            states[step] = state = self._next.take(state + classes[step])

        lanes = np.arange(1, classes.shape[1])
        while len(lanes) >= _MIN_VECTORIZED_LANES:
            state = states[-1, lanes - 1]
            for step in range(_LANE_BYTES):
                state = self._next[state + classes[step, lanes]]
                differs = state != states[step, lanes]
                lanes, state = lanes[differs], state[differs]
                if not len(lanes):
                    break
                states[step, lanes] = state
            lanes = lanes[lanes + 1 < classes.shape[1]] + 1
        for lane in lanes.tolist():
            self._continue_alone(classes, states, lane)
        return states

    def _continue_alone(
        self, classes: np.ndarray, states: np.ndarray, first: int
    ) -> None:
        """Correct ``states`` sequentially from lane ``first`` onwards, for a partial match that spans many lanes."""
        lookup = self._next.item
        for lane in range(first, classes.shape[1]):
            entry_state, speculative_end_state = states[
                -1, lane - 1 : lane + 1
            ].tolist()
            path = accumulate(
                classes[:, lane].tolist(),
                lambda state, cls: lookup(state + cls),
                initial=entry_state,
            )
            states[:, lane] = list(path)[1:]
            if states[-1, lane] == speculative_end_state:
                return
