"""Encode texts to BPE token ids and decode them, with the same results as the ``tokenizers`` library.

Each task splits its texts into chunks that can be encoded independently, and encodes each distinct chunk once
with ``MergeTable``. There is no shuffle. The library is only used to normalise and pre-tokenize chunks that are
not a single plain word.
"""

import json
import re
import string
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.llm.arrays import (
    strings_to_buffers,
    flatten_lists,
    concat_lists,
    build_list_array,
    lengths_to_offsets,
    slices_by_size,
    strings_from_buffers,
)
from loadstone.llm.merges import MergeTable
from loadstone.llm.tasks import column, map_texts, columns_except
from loadstone.llm.words import EncodedWords, is_white_space, dictionary_encode_words

# The (normalizer, pre-tokenizer) configs for which chunks are known to be independent: a plain byte-level
# tokenizer, and one that lowercases its text and drops whitespace.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_TOKENIZER_CONFIG = (None, _BYTE_LEVEL | {"use_regex": True})
_WORD_TOKENIZER_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
)
# Matches a chunk that is a single word in NFC: common Latin, Greek and Cyrillic letters, kana and CJK ideographs.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿΑ-ΡΣ-Ωά-ώЀ-џぁ-ゖァ-ヺ一-龥]+$"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

SLICE_BYTES = 8 * 2**20
_SYMBOLS_PER_BATCH = 2**19


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise a code point from U+0100 upwards."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


class Tokenizer:
    """A byte-level BPE tokenizer, with an optional end-of-word suffix, loaded from a ``tokenizers`` JSON file.

    An unsupported configuration raises ``ValueError``. Only the driver needs access to the file.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        config = (spec["normalizer"], spec["pre_tokenizer"])
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        for token in spec["added_tokens"]:
            unsupported_options += [
                token[name]
                for name in ("single_word", "lstrip", "rstrip", "normalized")
            ]
        unsupported_options.append(
            spec["decoder"] and spec["decoder"]["type"] != "ByteLevel"
        )
        if (
            model["type"] != "BPE"
            or config not in (_BYTE_TOKENIZER_CONFIG, _WORD_TOKENIZER_CONFIG)
            or any(unsupported_options)
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer of a supported kind"
            )

        hf_tokenizer = tokenizers.Tokenizer.from_file(path)
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._byte_of = {
            ord(character): byte for byte, character in enumerate(_bytes_to_unicode())
        }
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._may_cut = self._cut_table()
        self._read_merges(model)

        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special).items()
        }
        to_bytes = self._to_bytes if spec["decoder"] else str.encode
        self._separator = b"" if spec["decoder"] else b" "
        self._spellings = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 1)
            ]
        )

    def _to_bytes(self, token: str) -> bytes:
        return token.translate(self._byte_of).encode("latin-1")

    def _read_merges(self, model: dict) -> None:
        """Build the merge table, ranking tokens by priority: bytes, then end-of-word bytes if any, then merges."""
        suffix = model["end_of_word_suffix"]
        base_tokens = _bytes_to_unicode()
        base_tokens += [token + suffix for token in base_tokens] if suffix else []
        num_symbols, merges = len(base_tokens), []
        token_to_rank = {token: rank for rank, token in enumerate(base_tokens)}
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in token_to_rank
                or right not in token_to_rank
                or left + right in token_to_rank
            ):
                raise ValueError(
                    f"the merge of {left!r} and {right!r} must make a new token of two earlier ones"
                )
            merges.append((token_to_rank[left], token_to_rank[right]))
            token_to_rank[left + right] = len(token_to_rank)
        self._word_end = num_symbols - 256
        self._merges = MergeTable(num_symbols, merges)
        self._ids = np.array(
            [model["vocab"][token] for token in token_to_rank], np.int32
        )

    def _cut_table(self) -> np.ndarray:
        """Build a lookup table of the byte pairs where a text can be split without changing its pre-tokenization.

        A split is safe between a letter and punctuation, and between any visible ASCII character and whitespace,
        unless the pair occurs in a special token.
        """
        can_split = np.zeros((256, 256), bool)
        can_split[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        can_split[0x21:0x7F, is_white_space(np.arange(256))] = True
        for special_token in map(str.encode, self._special):
            can_split[list(special_token[:-1]), list(special_token[1:])] = False
        return can_split.ravel()

    def _chunks(self, texts: pa.Array) -> EncodedWords:
        data, text_offsets = strings_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        # A non-ASCII character may itself be whitespace, so only split at a space after it if a word follows.
        space_positions = (
            np.flatnonzero(
                (data[:-2] >= 0x80) & (data[1:-1] == 0x20) & (data[2:] > 0x20)
            )
            + 1
        )
        unsafe_bytes = [
            *_UNICODE_SPACE_LEAD_BYTES,
            *(part[0] for token in self._special for part in token.encode().split()),
        ]
        is_boundary[
            space_positions[~np.isin(data[space_positions + 1], unsafe_bytes)]
        ] = True
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return dictionary_encode_words(
            strings_from_buffers(data, chunk_offsets),
            np.searchsorted(chunk_offsets, text_offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for batch_slice in slices_by_size(
            pc.binary_length(words).to_numpy(), _SYMBOLS_PER_BATCH
        ):
            data, offsets = strings_to_buffers(words[batch_slice])
            symbols = data.astype(np.int32)
            symbols[offsets[1:] - 1] += self._word_end
            tokens, offsets = flatten_lists(self._merges.encode(symbols, offsets))
            encoded.append(build_list_array(self._ids[tokens], offsets))
        return pa.concat_arrays(encoded)

    def _encode_unusual(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks that may need normalising, or that contain multiple words or special tokens."""
        word_to_index = {token: index for index, token in enumerate(self._special)}
        word_indices, offsets = [], [0]
        for chunk in chunks.to_pylist():
            for part in self._special_pattern.split(chunk):
                if part in self._special:
                    word_indices.append(word_to_index[part])
                    continue
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                    word_indices.append(
                        word_to_index.setdefault(
                            self._to_bytes(word), len(word_to_index)
                        )
                    )
            offsets.append(len(word_indices))
        encoded_special = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )
        encoded_words = self._encode_words(
            pa.array(list(word_to_index)[len(encoded_special) :], pa.binary())
        )
        return concat_lists(
            pa.concat_arrays([encoded_special, encoded_words]).take(
                np.array(word_indices, int)
            ),
            np.array(offsets),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Special tokens in the text are recognised, but none are added."""
        distinct_chunks, chunk_indices, offsets = self._chunks(texts)
        chunks = distinct_chunks.cast(pa.large_string())
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = chunks.filter(is_plain)
        if self._normalizer:
            words = pc.utf8_lower(pc.ascii_ltrim_whitespace(words))
        encoded = pa.concat_arrays(
            [self._encode_words(words), self._encode_unusual(chunks.filter(~is_plain))]
        )
        encoded_indices = (
            np.where(is_plain, is_plain.cumsum(), len(words) + (~is_plain).cumsum()) - 1
        )
        return concat_lists(encoded.take(encoded_indices[chunk_indices]), offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        texts = []
        for batch_slice in slices_by_size(
            ids.value_lengths().fill_null(0).to_numpy(), _SYMBOLS_PER_BATCH
        ):
            values, offsets = flatten_lists(ids[batch_slice])
            in_range = (values >= 0) & (values < len(self._spellings))
            token_bytes = self._spellings.take(
                pa.array(np.where(in_range, values, 0).astype(np.int32), mask=~in_range)
            )
            valid_offsets = lengths_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )
            joined = pc.binary_join(
                build_list_array(token_bytes.drop_null(), valid_offsets[offsets]),
                self._separator,
            )
            texts += [text.decode(errors="replace") for text in joined.to_pylist()]
        return pa.array(texts, pa.string())


def encode(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the token ``ids`` of each text, without truncation.

    A null or empty text gives an empty array. Each input row produces one output row, including duplicate rows and
    rows with a null document id.
    """
    return map_texts(
        docs,
        lambda texts: [tokenizer.encode(texts)],
        "ids array<int>",
        keep,
        SLICE_BYTES,
    )


def decode(
    encoded: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``text`` decoded from ``ids``. Null or empty ``ids`` give an empty string.

    If the tokenizer file has no decoder, the result is the token strings joined by spaces.
    """

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return encoded.select(
        *map(column, columns_except(keep, "text")), decode_ids("ids").alias("text")
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode in one pass to show what a model will see. Returns ``keep``, ``ids`` and ``decoded``."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)]

    return map_texts(
        docs, encode_and_decode, "ids array<int>, decoded string", keep, SLICE_BYTES
    )
