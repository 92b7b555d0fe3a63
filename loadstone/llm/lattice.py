"""Subword segmentation lattices, with forward-backward sums over all segmentations of each word.

The computation is vectorized across words, one byte position per step. To avoid one step per byte of a very long word,
it is split into chunks that are processed in parallel. Every segmentation exits a chunk through exactly one piece,
which reaches or crosses the chunk boundary. A *lane* runs from the end of such a piece to the end of the chunk it
lands in, and a second, short recursion over the lanes combines their partial sums exactly.
"""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loadstone.llm.arrays import (
    strings_to_buffers,
    lengths_to_offsets,
    ranges,
    run_offsets,
    strings_from_buffers,
)
from loadstone.llm.trie import Trie

_STRETCH = 1024


class _LatticeStep(NamedTuple):
    """Edges that end at one byte position, each with its ``string`` index, ``source`` node and ``piece`` id."""

    string: np.ndarray
    source: np.ndarray
    piece: np.ndarray


class _CrossLaneEdges(NamedTuple):
    """Edges that exit a chunk, each with its source ``lane``, ``source`` node, ``piece`` id and ``target`` lane."""

    lane: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    target: np.ndarray


class _Segmentations:
    """Segmentation lattice for a batch of short strings.

    A node is a byte position in a string. Strings are sorted longest first and nodes by position, so the strings
    that reach a given position always come first and their nodes at that position are contiguous.
    """

    def __init__(self, strings: pa.Array, vocabulary: Trie):
        data, offsets = strings_to_buffers(strings)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        active_counts = np.bincount(lengths, minlength=1)[::-1].cumsum()[::-1]
        self._first_node = lengths_to_offsets(active_counts)
        self._ranks = np.argsort(order)

        self._steps, starts = [], offsets[order]
        string_ids = sources = trie_nodes = np.zeros(0, np.int64)
        for position, n_active in enumerate(active_counts[1:]):
            ongoing = np.flatnonzero((string_ids < n_active) & (trie_nodes >= 0))
            active_ids = np.arange(n_active)
            string_ids = np.concatenate([string_ids[ongoing], active_ids])
            sources = np.concatenate(
                [sources[ongoing], self._first_node[position] + active_ids]
            )
            trie_nodes = np.concatenate(
                [trie_nodes[ongoing], np.zeros(n_active, np.int32)]
            )
            trie_nodes = vocabulary.step(
                trie_nodes, data[starts[:n_active] + position][string_ids]
            )
            piece_ids = vocabulary.piece[trie_nodes]
            matches = np.flatnonzero((trie_nodes >= 0) & (piece_ids >= 0))
            self._steps.append(
                _LatticeStep(
                    string_ids[matches],
                    sources[matches],
                    piece_ids[matches].astype(np.int64),
                )
            )

    def nodes(self, string_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the node index for each pair of string index and byte offset."""
        return self._first_node[positions] + self._ranks[string_ids]

    def forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each node's forward log probability, summed over all segmentations that end at it."""
        log_alpha = np.zeros(self._first_node[-1])
        for position, (string_ids, sources, piece_ids) in enumerate(self._steps):
            prev_start, start, end = self._first_node[position : position + 3]
            # Scale by the previous node's probability to avoid underflow on long strings.
            log_scale = log_alpha[prev_start : prev_start + end - start]
            path_probs = (
                np.exp(log_alpha[sources] - log_scale[string_ids])
                * probabilities[piece_ids]
            )
            log_alpha[start:end] = log_scale + np.log(
                np.bincount(string_ids, path_probs)
            )
        return log_alpha

    def counts(
        self, probabilities: np.ndarray, log_alpha: np.ndarray, node_flow: np.ndarray
    ) -> np.ndarray:
        """Propagate ``node_flow`` backward through the lattice in place and return each piece's expected count."""
        counts = np.zeros_like(probabilities)
        for position, (string_ids, sources, piece_ids) in reversed(
            list(enumerate(self._steps))
        ):
            targets = self._first_node[position + 1] + string_ids
            edge_flow = (
                node_flow[targets]
                * np.exp(log_alpha[sources] - log_alpha[targets])
                * probabilities[piece_ids]
            )
            np.add.at(counts, piece_ids, edge_flow)
            node_flow[sources] += edge_flow
        return counts


def _find_boundary_pieces(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Trie
) -> np.ndarray:
    """Return the word index, start, end and piece id of each piece that exits a non-final chunk, sorted by start."""
    lengths = np.diff(offsets)
    last_chunk_starts = (lengths - 1) // _STRETCH * _STRETCH
    word_ids = np.repeat(np.arange(len(lengths)), last_chunk_starts)
    starts = ranges(np.zeros_like(lengths), last_chunk_starts)
    matches = [np.zeros((4, 0), np.int64)]
    trie_nodes = np.zeros(len(word_ids), np.int32)
    depth = 0
    while len(word_ids):
        trie_nodes = vocabulary.step(
            trie_nodes, data[offsets[word_ids] + starts + depth]
        )
        depth = depth + 1
        piece_ids = vocabulary.piece[trie_nodes]
        exits_chunk = (
            (trie_nodes >= 0)
            & (piece_ids >= 0)
            & (starts % _STRETCH + depth >= _STRETCH)
        )
        matches.append(
            [
                word_ids[exits_chunk],
                starts[exits_chunk],
                starts[exits_chunk] + depth,
                piece_ids[exits_chunk],
            ]
        )
        is_active = (trie_nodes >= 0) & (starts + depth < lengths[word_ids])
        word_ids = word_ids[is_active]
        starts = starts[is_active]
        trie_nodes = trie_nodes[is_active]
    pieces = np.hstack(matches)
    return pieces[:, np.argsort(pieces[1])]


class Lattice:
    """Segmentation lattice for non-empty words of any length. The vocabulary must contain every single byte."""

    def __init__(self, words: pa.Array, vocabulary: Trie):
        data, offsets = strings_to_buffers(words)
        word_ids, piece_starts, piece_ends, piece_ids = _find_boundary_pieces(
            data, offsets, vocabulary
        )
        # A lane's key encodes its word index and its start offset within that word.
        stride = len(data) + 1
        lane_keys = np.union1d(
            np.arange(len(words)) * stride, word_ids * stride + piece_ends
        )
        self._word, lane_starts = np.divmod(lane_keys, stride)
        word_lengths = np.diff(offsets)[self._word]
        lengths = (
            np.minimum((lane_starts // _STRETCH + 1) * _STRETCH, word_lengths)
            - lane_starts
        )
        # Deduplicate lanes by content, since most lanes of a repetitive word are identical.
        lane_texts = strings_from_buffers(
            data[ranges(offsets[self._word] + lane_starts, lengths)],
            lengths_to_offsets(lengths),
        ).dictionary_encode()
        self._within = _Segmentations(lane_texts.dictionary, vocabulary)
        string_ids = lane_texts.indices.to_numpy()
        self._is_first = lane_starts == 0
        self._final = np.flatnonzero(lane_starts + lengths == word_lengths)
        self._last_nodes = self._within.nodes(string_ids, lengths)[self._final]

        chunk_ids = piece_starts // _STRETCH
        first_lanes = np.searchsorted(
            lane_keys, word_ids * stride + chunk_ids * _STRETCH
        )
        lane_counts = (
            np.searchsorted(lane_keys, word_ids * stride + piece_starts, "right")
            - first_lanes
        )
        lane_ids = ranges(first_lanes, lane_counts)
        match_ids = np.repeat(np.arange(len(word_ids)), lane_counts)
        sources = self._within.nodes(
            string_ids[lane_ids], piece_starts[match_ids] - lane_starts[lane_ids]
        )
        edges = np.array(
            [
                lane_ids,
                sources,
                piece_ids[match_ids],
                np.searchsorted(lane_keys, word_ids * stride + piece_ends)[match_ids],
            ]
        )
        self._hops = [
            _CrossLaneEdges(*edges[:, start:end])
            for start, end in itertools.pairwise(run_offsets(chunk_ids[match_ids]))
        ]

    def _forward(
        self, probabilities: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log probabilities of each node within its lane, of entering each lane, and of each word."""
        log_alpha = self._within.forward(probabilities)
        log_entry = np.where(self._is_first, 0.0, -np.inf)
        for lane_ids, sources, piece_ids, targets in self._hops:
            np.logaddexp.at(
                log_entry,
                targets,
                log_entry[lane_ids]
                + log_alpha[sources]
                + np.log(probabilities[piece_ids]),
            )
        log_final = log_entry[self._final] + log_alpha[self._last_nodes]
        return (
            log_alpha,
            log_entry,
            np.logaddexp.reduceat(log_final, run_offsets(self._word[self._final])[:-1]),
        )

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over its segmentations."""
        return self._forward(probabilities)[-1]

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting every segmentation by its posterior probability."""
        log_alpha, log_entry, word_log_probs = self._forward(probabilities)
        node_flow = np.zeros_like(log_alpha)
        lane_flow = np.zeros_like(log_entry)
        counts = np.zeros_like(probabilities)
        final_lanes = self._final
        word_ids = self._word[self._final]
        lane_flow[final_lanes] = word_counts[word_ids] * np.exp(
            log_entry[final_lanes]
            + log_alpha[self._last_nodes]
            - word_log_probs[word_ids]
        )
        np.add.at(node_flow, self._last_nodes, lane_flow[final_lanes])
        for lane_ids, sources, piece_ids, targets in reversed(self._hops):
            ratios = np.exp(
                log_entry[lane_ids] + log_alpha[sources] - log_entry[targets]
            )
            edge_flow = lane_flow[targets] * ratios * probabilities[piece_ids]
            for totals, indices in (
                (counts, piece_ids),
                (node_flow, sources),
                (lane_flow, lane_ids),
            ):
                np.add.at(totals, indices, edge_flow)
        return counts + self._within.counts(probabilities, log_alpha, node_flow)
