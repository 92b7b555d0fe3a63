"""Discrete hidden Markov model (HMM) with a scaled forward-backward algorithm, vectorized across sequences."""

from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loadstone.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    ranges,
)

# Pseudocount weight that shrinks each symbol's state distribution towards the overall state distribution.
_SHRINKAGE = 1.0
_SELF_TRANSITION_PROB = 0.98
# Chunking multiplies a sequence's compute cost by the number of states, so it only pays off for very long sequences.
_LONG_SEQUENCE = 2**14
_STRETCH = 128


class _PackedSequences:
    """Non-empty sequences packed into lanes, longest first, in time-major order so each step reads one slice.

    To avoid one step per symbol of a very long sequence, it is split into chunks that each get their own lane.
    """

    def __init__(self, sequences: pa.ListArray):
        symbols, offsets = flatten_lists(sequences)
        seq_lengths = np.diff(offsets)
        chunk_counts = np.where(
            seq_lengths > _LONG_SEQUENCE, -(-seq_lengths // _STRETCH), 1
        )
        chunk_starts = ranges(offsets[:-1], chunk_counts, _STRETCH)
        chunk_offsets = lengths_to_offsets(chunk_counts)
        chunk_lengths = np.diff(chunk_starts, append=len(symbols))
        order = np.argsort(-chunk_lengths, kind="stable")
        lane_ids = np.argsort(order)
        step_offsets = lengths_to_offsets(
            np.bincount(chunk_lengths)[:0:-1].cumsum()[::-1]
        )
        positions = parent_indices(step_offsets)
        chunk_ids = order[np.arange(len(symbols)) - step_offsets[positions]]

        self.steps = step_offsets.tolist()
        self.symbols = symbols[chunk_starts[chunk_ids] + positions].astype(np.intp)
        self.sequence = parent_indices(chunk_offsets)[chunk_ids]
        self.opening = lane_ids[chunk_offsets[:-1]]
        self.long = [
            (
                symbols[offsets[i] : offsets[i + 1]],
                lane_ids[chunk_offsets[i] : chunk_offsets[i + 1]],
            )
            for i in np.flatnonzero(chunk_counts > 1)
        ]


class HiddenMarkovModel(NamedTuple):
    """HMM parameters: initial state probabilities (``first``), ``transitions``, and ``emissions`` indexed by symbol.

    Expected counts are stored in a single matrix with one column per state. The first row holds initial state
    counts, the next rows hold transition counts by source state, and the remaining rows hold emission counts by symbol.
    """

    first: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @staticmethod
    def initial(
        frequencies: np.ndarray, n_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize a model with high self-transition probabilities and randomly perturbed emissions."""
        emissions = frequencies[:, None] * np.random.default_rng(seed).lognormal(
            size=(len(frequencies), n_states)
        )
        transitions = (
            _SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _SELF_TRANSITION_PROB) / n_states
        )
        return HiddenMarkovModel(
            np.full(n_states, 1 / n_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @staticmethod
    def estimate(counts: np.ndarray, frequencies: np.ndarray) -> "HiddenMarkovModel":
        """Estimate a model from expected counts, smoothed to preserve the marginal symbol ``frequencies``."""
        initial, transitions, emissions = np.split(counts, [1, 1 + counts.shape[1]])
        initial = initial[0] + 1
        transitions = transitions + 1
        occupancy = emissions.sum(axis=0) + 1
        smoothed = emissions + _SHRINKAGE * occupancy / occupancy.sum()
        joint = frequencies[:, None] * smoothed / smoothed.sum(axis=1, keepdims=True)
        return HiddenMarkovModel(
            initial / initial.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            joint / joint.sum(axis=0),
        )

    @property
    def counts_shape(self) -> tuple[int, int]:
        """The shape of the expected counts matrix."""
        return 1 + len(self.first) + len(self.emissions), len(self.first)

    def _borders(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted state distribution (alpha) and backward likelihood (beta) at the start of each chunk.

        All chunks are reduced to transfer matrices in one vectorized pass; only these are chained sequentially.
        """
        transfers = np.tile(np.eye(len(self.first)), (len(symbols[::_STRETCH]), 1, 1))
        for position in range(_STRETCH):
            emission_probs = self.emissions[symbols[position::_STRETCH], None]
            updated = (
                transfers[: len(emission_probs)] * emission_probs
            ) @ self.transitions
            transfers[: len(emission_probs)] = updated / updated.sum(
                axis=(1, 2), keepdims=True
            )

        def propagate(vector: np.ndarray, matrix: np.ndarray) -> np.ndarray:
            product = vector @ matrix
            return product / product.sum()

        alpha = accumulate(transfers[:-1], propagate, initial=self.first)
        beta = accumulate(
            transfers.mT[::-1], propagate, initial=np.ones(len(self.first))
        )
        return np.array(list(alpha)), np.array(list(beta))[:0:-1]

    def _forward(
        self, packed: _PackedSequences, boundaries: list, emissions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's filtered state distribution and scale factor (its symbol's predictive probability)."""
        transitions = self.transitions.astype(emissions.dtype)
        ones = np.ones((len(self.first), 1), emissions.dtype)
        filtered = np.empty_like(emissions)
        scales = np.empty((len(emissions), 1), emissions.dtype)
        predicted = np.tile(self.first.astype(emissions.dtype), (packed.steps[1], 1))
        for (_, lane_ids), (alpha, _) in zip(packed.long, boundaries):
            predicted[lane_ids] = alpha
        for start, end in pairwise(packed.steps):
            joint = predicted[: end - start] * emissions[start:end]
            scale = np.dot(joint, ones, out=scales[start:end])
            predicted = np.divide(joint, scale, out=filtered[start:end]).dot(
                transitions
            )
        return filtered, scales

    def log10_likelihoods(self, sequences: pa.ListArray) -> np.ndarray:
        """Return the exact log10 probability of each sequence, marginalized over all state paths."""
        packed = _PackedSequences(sequences)
        boundaries = [self._borders(symbols) for symbols, _ in packed.long]
        _, scales = self._forward(
            packed, boundaries, self.emissions.take(packed.symbols, axis=0)
        )
        return np.bincount(packed.sequence, np.log10(scales[:, 0]))

    def add_expected_counts(self, sequences: pa.ListArray, counts: np.ndarray) -> None:
        """Add the sequences' expected initial state, transition and emission counts to ``counts`` in place."""
        packed = _PackedSequences(sequences)
        n_states = len(self.first)
        boundaries = [self._borders(symbols) for symbols, _ in packed.long]
        weights = self.emissions.astype(np.float32).take(packed.symbols, axis=0)
        posterior, scales = self._forward(packed, boundaries, weights)
        weights /= scales
        transitions_t = self.transitions.T.astype(np.float32)
        transition_weights = np.zeros((n_states, n_states))

        def backward_step(
            positions: slice | np.ndarray, next_weights: np.ndarray
        ) -> None:
            """Propagate the scaled backward likelihoods to ``positions`` and accumulate the transition weights."""
            np.add(
                transition_weights,
                posterior[positions].T.dot(next_weights),
                out=transition_weights,
            )
            beta = next_weights.dot(transitions_t)
            posterior[positions] *= beta
            weights[positions] *= beta

        step_offsets = packed.steps
        for (_, lane_ids), (alpha, beta) in zip(packed.long, boundaries):
            backward_step(
                step_offsets[_STRETCH - 1] + lane_ids[:-1],
                (beta / (alpha * beta).sum(axis=1, keepdims=True))[1:],
            )
        for prev_start, start, end in zip(
            step_offsets[-3::-1], step_offsets[-2::-1], step_offsets[::-1]
        ):
            backward_step(
                slice(prev_start, prev_start + end - start), weights[start:end]
            )
        counts[0] += posterior[packed.opening].sum(axis=0)
        counts[1 : 1 + n_states] += transition_weights * self.transitions
        for state, state_probs in enumerate(posterior.T):
            counts[1 + n_states :, state] += np.bincount(
                packed.symbols, state_probs, len(self.emissions)
            )
