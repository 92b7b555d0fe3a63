"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from loadstone.llm.arrays import (
    hash_strings,
    mix64,
    lengths_to_offsets,
    parent_indices,
    ranges,
    sorted_distinct,
)
from loadstone.llm.words import split_words

_MAX_COORDINATES = 256
_EMPTY = np.iinfo(np.uint64).max
_PLACEMENTS_PER_BATCH = 2**15
# A set that still has empty bins after this many rounds has few distinct elements, so it is worth deduplicating.
_ROUNDS_WITH_REPEATS = 16


class Banding(NamedTuple):
    """LSH parameters: sketches have ``bands * rows`` coordinates, and similar sets match in at least ``agreements``."""

    bands: int
    rows: int
    agreements: int

    @staticmethod
    def choose(similarity: float, miss_rate: float) -> "Banding":
        """Return the strictest filters that each miss sets of this Jaccard similarity at about ``miss_rate``."""
        for rows in range(16, 0, -1):
            bands = math.ceil(
                math.log(miss_rate) / math.log1p(-min(similarity**rows, 1 - miss_rate))
            )
            if bands * rows <= _MAX_COORDINATES:
                break
        size = bands * rows

        def lower_tail_bound(agreements: int) -> float:
            """Return the Chernoff bound, which holds for these sketches as it does for independent coordinates."""
            fraction = agreements / size
            return (similarity / fraction) ** agreements * (
                (1 - similarity) / (1 - fraction)
            ) ** (size - agreements)

        tail_counts = [
            count
            for count in range(1, int(similarity * size))
            if lower_tail_bound(count) <= miss_rate
        ]
        return Banding(bands, rows, max(tail_counts, default=0) + 1)


class Shingles:
    """The ``width``-word shingles of each text. A shorter text has one shingle, and a text with no words has none.

    Words are split on ASCII whitespace, and ASCII letters are lowercased.
    """

    def __init__(self, texts: pa.Array, width: int):
        self._words = split_words(pc.ascii_lower(texts))
        self._width = width
        word_counts = np.diff(self._words.offsets)
        self.offsets = lengths_to_offsets(
            np.maximum(word_counts - width + 1, word_counts > 0)
        )
        self._text = parent_indices(self.offsets)

    def _columns(self, word_values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the values of every shingle's first word, second word and so on, zero-padded past the end of a text."""
        _, word_ids, offsets = self._words
        starts = ranges(offsets[:-1], np.diff(self.offsets))
        text_ends = offsets[1:][self._text]
        padded_values = np.append(
            word_values[word_ids], np.zeros(self._width, word_values.dtype)
        )
        for position in range(self._width):
            yield padded_values[starts + position] * (starts + position < text_ends)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle, in text order."""
        combined = np.zeros(len(self._text), np.uint64)
        for word_hashes in self._columns(hash_strings(self._words.distinct)):
            combined = mix64(combined + word_hashes)
        return combined

    def sets(self, scopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as dense integer ids, along with the per-text offsets.

        Ids are collision-free: two are equal if and only if both the shingles and their texts' ``scopes`` are equal.
        """
        base = len(self._words.distinct) + 1
        shingle_ids = scopes[self._text]
        for word_ids in self._columns(np.arange(1, base)):
            if int(shingle_ids.max(initial=0)) * base >= 2**62:
                shingle_ids = pd.factorize(shingle_ids)[0]
            shingle_ids = shingle_ids * base + word_ids
        pairs = sorted_distinct(self._text << 32 | pd.factorize(shingle_ids)[0])
        return pairs & 0xFFFFFFFF, np.searchsorted(
            pairs, np.arange(len(self.offsets)) << 32
        )


def sketch(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Return a sketch of ``size`` coordinates for each set of hashed elements.

    Two sets match in each coordinate with probability equal to their Jaccard similarity. In each of the first ``size``
    rounds, every element is assigned a random bin and a random value, with larger values in later rounds. Round
    ``size + i`` assigns all elements to bin ``i``, so a non-empty set has no empty bins. Each coordinate is the minimum
    value in its bin. A set stops early once all its bins are filled, which takes one round for a large set.
    """
    bins = np.full((len(offsets) - 1, size), _EMPTY, np.uint64)
    set_ids = parent_indices(offsets)
    pending_sets = np.flatnonzero(np.diff(offsets))
    rounds_done = 0
    while len(pending_sets):
        rounds = np.arange(
            rounds_done,
            min(rounds_done + 1 + _PLACEMENTS_PER_BATCH // len(hashes), 2 * size),
            dtype=np.uint64,
        )[:, None]
        round_hashes = mix64(hashes + mix64(rounds))
        bin_ids = np.where(
            rounds < size, (round_hashes & 0xFFFFFFFF) * size >> 32, rounds % size
        ).astype(np.int64)
        np.minimum.at(
            bins.ravel(),
            (set_ids * size + bin_ids).ravel(),
            (rounds << 32 | round_hashes >> 32).ravel(),
        )
        rounds_done += len(rounds)
        pending_sets = pending_sets[bins[pending_sets].max(axis=1) == _EMPTY]
        is_active = np.bincount(pending_sets, minlength=len(bins)).astype(bool)[set_ids]
        if rounds_done - len(rounds) < _ROUNDS_WITH_REPEATS <= rounds_done:
            is_active &= (
                ~pd.DataFrame({"set": set_ids, "hash": hashes}).duplicated().to_numpy()
            )
        hashes = hashes[is_active]
        set_ids = set_ids[is_active]
    return bins
