"""Vectorized lookup tables that resolve an array of keys in one call."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd


class PairTable:
    """A mapping from pairs of non-negative integers to integers, with a ``default`` for missing pairs."""

    def __init__(self, entries: Mapping[tuple[int, int], int], default: int):
        self._keys = pd.Index(
            np.array([left << 32 | right for left, right in entries], np.int64)
        )
        self._values = np.array([*entries.values(), default], np.int32)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the value of each pair."""
        keys = left.astype(np.int64) << 32 | right
        return self._values[self._keys.get_indexer(keys.ravel())].reshape(keys.shape)


class Trie:
    """A prefix tree of vocabulary pieces. Node 0 is the root; ``piece[node]`` is the piece id ending there, or -1."""

    def __init__(self, pieces: Mapping[int, Sequence[int]]):
        children, terminals = {}, {}
        for piece_id, symbols in pieces.items():
            node = 0
            for symbol in symbols:
                node = children.setdefault((node, symbol), len(children) + 1)
            terminals[node] = piece_id
        self._children = PairTable(children, default=-1)
        self.piece = np.full(len(children) + 1, -1, np.int32)
        self.piece[list(terminals)] = list(terminals.values())

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding symbol, or -1 if there is none."""
        return self._children.get(nodes, symbols)

    def longest(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the piece id of the longest prefix match for each non-empty ``symbols[start:end]``, or -1."""
        longest_ids = np.full(len(starts), -1, np.int32)
        rows = np.arange(len(starts))
        positions = starts
        nodes = np.zeros(len(starts), np.int32)
        while len(rows):
            nodes = self.step(nodes, symbols[positions])
            piece_ids = self.piece[nodes]
            matched = np.flatnonzero((nodes >= 0) & (piece_ids >= 0))
            longest_ids[rows[matched]] = piece_ids[matched]
            active = np.flatnonzero((nodes >= 0) & (positions + 1 < ends[rows]))
            rows = rows[active]
            positions = positions[active] + 1
            nodes = nodes[active]
        return longest_ids
