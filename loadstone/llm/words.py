"""Vectorized word splitting. Words are dictionary-encoded so that expensive work runs once per distinct word."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loadstone.llm.arrays import (
    strings_to_buffers,
    lengths_to_offsets,
    strings_from_buffers,
)


class EncodedWords(NamedTuple):
    """The dictionary of ``distinct`` words, each occurrence's index into it (``numbers``), and per-text ``offsets``."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def dictionary_encode_words(words: pa.Array, offsets: np.ndarray) -> EncodedWords:
    """Dictionary-encode ``words`` so that equal words share an id."""
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(
    texts: pa.Array, is_separator: Callable[[np.ndarray], np.ndarray] = is_white_space
) -> EncodedWords:
    """Split texts into words, defined as maximal runs of non-separator bytes."""
    data, text_offsets = strings_to_buffers(texts)
    in_word = ~is_separator(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    first_idx = np.flatnonzero(in_word & ~continues_word[:-1])
    last_idx = np.flatnonzero(in_word & ~continues_word[1:])
    return dictionary_encode_words(
        strings_from_buffers(
            data[in_word], lengths_to_offsets(last_idx - first_idx + 1)
        ),
        np.searchsorted(first_idx, text_offsets),
    )
