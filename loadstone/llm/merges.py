"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is a word's encoding if and only if each token is the encoding of its own text and each adjacent
pair is the encoding of its concatenated text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
The encoder proposes greedy longest matches, checks all adjacent pairs, and runs exact BPE only on words that fail.
"""

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from loadstone.llm.arrays import build_list_array, ranges
from loadstone.llm.trie import PairTable, Trie

_NO_MERGE = np.iinfo(np.int32).max
# Vectorized steps only pay off when many words share them. Longer words are rare and are handled separately.
_SHORT_WORD_MAX_LENGTH = 64


class MergeTable:
    """Ranked BPE merges. Token ids below ``n_symbols`` are base symbols; merge ``n`` creates token ``n_symbols + n``.

    A lower token id therefore always has higher merge priority.
    """

    def __init__(self, n_symbols: int, merges: Sequence[tuple[int, int]]):
        self._symbols = n_symbols
        self._left, self._right = np.array(
            [(-1, -1)] * n_symbols + list(merges), np.int32
        ).T.copy()
        self._merged = PairTable(
            {pair: token for token, pair in enumerate(merges, n_symbols)}, _NO_MERGE
        )
        merged_tokens = np.arange(n_symbols, n_symbols + len(merges))
        compatible = self._stay_apart(
            self._left[merged_tokens], self._right[merged_tokens], merged_tokens
        ).tolist()
        token_symbols = [(symbol,) for symbol in range(n_symbols)]
        reachable = [True] * n_symbols
        for (left, right), is_compatible in zip(merges, compatible):
            token_symbols.append(token_symbols[left] + token_symbols[right])
            reachable.append(is_compatible and reachable[left] and reachable[right])
        self._lengths = np.array([len(sequence) for sequence in token_symbols])
        self._trie = Trie(
            {
                token: sequence
                for token, sequence in enumerate(token_symbols)
                if reachable[token]
            }
        )

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the tokens of each word; ``offsets`` gives the word boundaries in ``symbols``."""
        token_at = self.propose(symbols, offsets)
        failed_words = self.failing_words(token_at, offsets)
        starts = offsets[failed_words]
        lengths = np.diff(offsets)[failed_words]
        token_at[ranges(starts, lengths)] = -1
        is_short = lengths <= _SHORT_WORD_MAX_LENGTH
        self._merge_together(symbols, starts[is_short], lengths[is_short], token_at)
        for start, end in zip(starts[~is_short], (starts + lengths)[~is_short]):
            token_at[start:end] = self._merge_by_heap(symbols[start:end].tolist())
        positions = np.flatnonzero(token_at >= 0)
        return build_list_array(
            token_at[positions], np.searchsorted(positions, offsets)
        )

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize by greedy longest match, and return the token starting at each position, or -1.

        Proposals are verified afterwards, so long words can safely be matched in independent chunks.
        """
        token_at = np.full(len(symbols), -1, np.int32)
        chunk_counts = -(-np.diff(offsets) // _SHORT_WORD_MAX_LENGTH)
        starts = ranges(offsets[:-1], chunk_counts, _SHORT_WORD_MAX_LENGTH)
        ends = np.minimum(
            starts + _SHORT_WORD_MAX_LENGTH, np.repeat(offsets[1:], chunk_counts)
        )
        while len(starts):
            token_at[starts] = tokens = self._trie.longest(symbols, starts, ends)
            starts = starts + self._lengths[tokens]
            active = np.flatnonzero(starts < ends)
            starts, ends = starts[active], ends[active]
        return token_at

    def failing_words(self, token_at: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words whose proposal contains an incompatible pair of adjacent tokens."""
        positions = np.flatnonzero(token_at >= 0)
        tokens = token_at[positions]
        word_indices = np.searchsorted(offsets, positions, "right") - 1
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        compatible = self._stay_apart(
            tokens[pair_starts],
            tokens[pair_starts + 1],
            np.full(len(pair_starts), _NO_MERGE),
        )
        return np.flatnonzero(np.bincount(word_indices[pair_starts[~compatible]]))

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary isn't crossed by any merge with an id below ``limit``.

        Merges at the boundary are undone in reverse order. At each step, the two tokens adjacent to the
        boundary must not have a merge that takes priority over the one just undone.
        """
        compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            crosses_boundary = self._merged.get(left, right) < limit
            compatible[pair_indices[crosses_boundary]] = False
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left, right) >= self._symbols)
            )
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            undo_left = left > right
            # Ties go to the leftmost merge, so a crossing merge also takes priority over an equal right token.
            limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return compatible

    def _merge_together(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        token_at: np.ndarray,
    ):
        """Run exact BPE on a batch of short words and write their tokens to ``token_at``.

        Words with the same token count form a matrix, padded on each side with a sentinel that never merges. Each
        step applies every row's highest-priority merge, then batches the rows with the words one symbol shorter.
        """
        max_length = lengths.max(initial=0)
        sentinel = len(self._lengths)
        tokens = np.zeros((0, max_length + 2), np.int32)
        merges = np.zeros((0, max_length + 1), np.int32)
        row_starts = starts[:0]
        for width in range(max_length, 0, -1):
            new_starts = starts[lengths == width]
            new_rows = np.full((len(new_starts), width + 2), sentinel, np.int32)
            new_rows[:, 1:-1] = symbols[new_starts[:, None] + np.arange(width)]
            row_starts = np.concatenate([row_starts, new_starts])
            tokens = np.concatenate([tokens, new_rows])
            merges = np.concatenate(
                [merges, self._merged.get(new_rows[:, :-1], new_rows[:, 1:])]
            )

            merge_cols = merges.argmin(axis=1)
            best_merges = merges[np.arange(len(merge_cols)), merge_cols]
            has_merge = best_merges != _NO_MERGE
            final_tokens = tokens[~has_merge, 1:-1]
            token_lengths = self._lengths[final_tokens]
            token_at[
                row_starts[~has_merge, None]
                + token_lengths.cumsum(axis=1)
                - token_lengths
            ] = final_tokens

            keep_mask = np.repeat(has_merge, width + 2).reshape(-1, width + 2)
            keep_mask[np.arange(len(merge_cols)), merge_cols] = False
            tokens = tokens[keep_mask].reshape(-1, width + 1)
            merges = merges[keep_mask[:, :-1]].reshape(-1, width)
            row_starts = row_starts[has_merge]
            merge_cols = merge_cols[has_merge]
            best_merges = best_merges[has_merge]
            rows = np.arange(len(row_starts))
            tokens[rows, merge_cols] = best_merges
            merges[rows, merge_cols - 1] = self._merged.get(
                tokens[rows, merge_cols - 1], best_merges
            )
            merges[rows, merge_cols] = self._merged.get(
                best_merges, tokens[rows, merge_cols + 1]
            )

    @cached_property
    def _token_of_pair(self) -> dict[tuple[int, int], int]:
        pairs = zip(
            self._left[self._symbols :].tolist(), self._right[self._symbols :].tolist()
        )
        return {pair: token for token, pair in enumerate(pairs, self._symbols)}

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Run exact BPE on one long word, and return the token starting at each position, or -1."""
        pair_to_token = self._token_of_pair
        tokens = [*symbols, -1]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens) - 1))
        heap = [
            (pair_to_token[pair], pos)
            for pos, pair in enumerate(zip(symbols, symbols[1:]))
            if pair in pair_to_token
        ]
        heapq.heapify(heap)
        while heap:
            token, pos = heapq.heappop(heap)
            if pair_to_token.get((tokens[pos], tokens[next_pos[pos]])) != token:
                continue
            tokens[pos], tokens[next_pos[pos]] = token, -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (pair := (tokens[left], tokens[right])) in pair_to_token:
                    heapq.heappush(heap, (pair_to_token[pair], left))
        return tokens[:-1]
