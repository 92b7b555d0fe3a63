"""Apply the fill-in-the-middle (FIM) transformation to texts (Bavarian et al., 2022), and reverse it.

Each text is split into pieces with a bounded number of code points, keyed by row and output position. A secondary
sort (partition by row, then sort by position within partitions) streams the pieces of each output in order.
Restoring identifies the sections from the sentinels in that stream and sorts again within the same partitions. As a
result, texts are shuffled once, Spark's sorter spills whatever doesn't fit in memory, and a text of any length can be
hashed with only one piece in memory.

Each input row produces one output row, including duplicate rows. A null text is treated as empty, a null id is hashed
as an empty string, and any other columns are ignored.
"""

import dataclasses
import hashlib
import itertools
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadstone.llm.tasks import Batches, sanitized_text

PREFIX, MIDDLE, SUFFIX = range(3)
PLAIN = "plain"
# The output order of the sections in each FIM format.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

_LAYOUT_SCHEMA = (
    "doc_id long, n long, form string, prefix_chars long, middle_chars long"
)
_BATCH_CHARS = 2**20
_ROW_CHARS = 128
# The sort key for restoring is section * _SECTION_SPAN + piece index; no text has this many pieces.
_SECTION_SPAN = 2**40


class Layout(NamedTuple):
    """The FIM format and section lengths for a text of ``n`` code points. A plain text has no sections."""

    n: int
    form: str = PLAIN
    prefix_chars: int | None = None
    middle_chars: int | None = None


@dataclasses.dataclass(frozen=True)
class Settings:
    """FIM settings: ``percent`` of the texts are transformed, and ``spm_percent`` of those use the SPM format.

    ``sentinels`` mark the start of the prefix, middle and suffix. ``piece_chars`` doesn't affect results.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    piece_chars: int = 16_384

    def __post_init__(self):
        if self.piece_chars < 1:
            raise ValueError("pieces must hold at least one code point")
        proper_suffixes = tuple(
            sentinel[i:] for sentinel in self.sentinels for i in range(1, len(sentinel))
        )
        has_nested = any(
            inner in outer for inner, outer in itertools.permutations(self.sentinels, 2)
        )
        if (
            len(self.sentinels) != 3
            or has_nested
            or any(sentinel.startswith(proper_suffixes) for sentinel in self.sentinels)
        ):
            raise ValueError(
                f"three sentinels that can't overlap are needed, not {self.sentinels}"
            )

    def layout(self, doc_id: int | None, text: str) -> Layout:
        """Sample a text's format and split points deterministically from the seed and ``doc_id``.

        A text that is empty or contains a sentinel stays plain.
        """
        key = f"{self.seed}:{'' if doc_id is None else doc_id}"
        *split_hashes, fim_hash, spm_hash = struct.unpack_from(
            ">4I", hashlib.sha256(key.encode()).digest()
        )
        if (
            not text
            or fim_hash % 100 >= self.percent
            or any(sentinel in text for sentinel in self.sentinels)
        ):
            return Layout(len(text))
        middle_start, middle_end = sorted(
            split_hash % (len(text) + 1) for split_hash in split_hashes
        )
        return Layout(
            len(text),
            "spm" if spm_hash % 100 < self.spm_percent else "psm",
            middle_start,
            middle_end - middle_start,
        )


class _StreamedText(NamedTuple):
    """One text in a sorted stream: its ``key``, header fields (``heading``) and a single-use ``pieces`` iterator."""

    key: tuple[int, int]
    heading: tuple
    pieces: Iterator[str]


def _piece_schema(header_schema: str) -> str:
    """Return the schema for split texts, which have a header row at position -1 and one row per piece."""
    return f"route long, row long, position long, piece string, heading struct<{header_schema}>"


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, emitting batches of about a million code points."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        buffer, buffered_chars = [], 0
        for row in func(
            row
            for batch in batches
            for row in zip(*(values.to_pylist() for values in batch.columns))
        ):
            buffer.append(row)
            buffered_chars += _ROW_CHARS + sum(
                len(value) for value in row if isinstance(value, str)
            )
            if buffered_chars >= _BATCH_CHARS:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffered_chars = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _keyed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``doc_id`` and ``columns``, preceded by a partition key (``route``) and a unique row id (``row``).

    The partition key doesn't depend on row order, so a retried task sends each row to the same partition as its first
    attempt. The key includes the input partition id, which limits skew when most rows share a ``doc_id``.
    """
    doc_id = F.col("doc_id").cast("long")
    partition_key = F.xxhash64(doc_id, F.spark_partition_id())
    return docs.select(
        partition_key.alias("route"),
        F.monotonically_increasing_id().alias("row"),
        doc_id,
        *columns,
    )


def _map_sorted_texts(
    pieces: DataFrame, func: Callable[[_StreamedText], Iterable[tuple]], schema: str
) -> DataFrame:
    """Sort each partition by row and position, and call ``func`` on each streamed text.

    All pieces of a text must be in the same partition.
    """

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text_rows in itertools.groupby(rows, itemgetter(0, 1)):
            header = tuple(next(text_rows)[-1].values())
            yield from func(_StreamedText(key, header, map(itemgetter(-2), text_rows)))

    return _map_rows(
        pieces.sortWithinPartitions("row", "position"), process_partition, schema
    )


def _output_pieces(
    text: str, layout: Layout, settings: Settings
) -> Iterator[tuple[int, str]]:
    """Split a text from left to right, yielding (output position, piece) pairs."""
    piece_chars = settings.piece_chars
    if layout.form == PLAIN:
        yield from (
            (start, text[start : start + piece_chars])
            for start in range(0, layout.n, piece_chars)
        )
        return
    section_bounds = list(
        itertools.pairwise(
            [
                0,
                layout.prefix_chars,
                layout.prefix_chars + layout.middle_chars,
                layout.n,
            ]
        )
    )
    section_sizes = [
        len(sentinel) + end - start
        for sentinel, (start, end) in zip(settings.sentinels, section_bounds)
    ]
    section_order = FORMS[layout.form]
    for section, (sentinel, (section_start, section_end)) in enumerate(
        zip(settings.sentinels, section_bounds)
    ):
        position = sum(
            section_sizes[preceding]
            for preceding in section_order[: section_order.index(section)]
        )
        yield position, sentinel + text[
            section_start : min(section_start + piece_chars, section_end)
        ]
        for start in range(section_start + piece_chars, section_end, piece_chars):
            yield position + len(sentinel) + start - section_start, text[
                start : min(start + piece_chars, section_end)
            ]


def _source_pieces(
    pieces: Iterable[str], form: str | None, settings: Settings
) -> Iterator[tuple[int, str]]:
    """Strip the sentinels from an output's pieces, yielding (sort key, piece) pairs that sort into source order."""
    section = PREFIX
    for piece_index, piece in enumerate(pieces):
        if form in FORMS and piece.startswith(settings.sentinels):
            section = next(
                i
                for i, sentinel in enumerate(settings.sentinels)
                if piece.startswith(sentinel)
            )
            piece = piece.removeprefix(settings.sentinels[section])
        yield section * _SECTION_SPAN + piece_index, piece


def _split_and_repartition(docs: DataFrame, settings: Settings) -> DataFrame:
    def split_texts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, doc_id, text in rows:
            layout = settings.layout(doc_id, text)
            yield *key, -1, None, (doc_id, *layout)
            yield from (
                (*key, *positioned_piece, None)
                for positioned_piece in _output_pieces(text, layout, settings)
            )

    return _map_rows(
        _keyed(docs, sanitized_text().alias("text")),
        split_texts,
        _piece_schema(_LAYOUT_SCHEMA),
    ).repartition("route")


def transform(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return ``doc_id``, the ``Layout`` fields, and the FIM-transformed text as ``output``."""
    pieces = _split_and_repartition(docs, settings)
    return _map_sorted_texts(
        pieces,
        lambda text: [(*text.heading, "".join(text.pieces))],
        f"{_LAYOUT_SCHEMA}, output string",
    )


def restore(outputs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return ``doc_id`` and the original ``text``, from ``output`` and ``form``. An unknown form counts as plain."""
    sentinel_lookahead = re.compile(
        f"(?={'|'.join(map(re.escape, settings.sentinels))})"
    )
    piece_chars = max(settings.piece_chars, *map(len, settings.sentinels))

    def split_outputs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, doc_id, form, output in rows:
            yield *key, -1, None, (doc_id,)
            sections = sentinel_lookahead.split(output or "")
            pieces = (
                section[start : start + piece_chars]
                for section in sections
                for start in range(0, len(section), piece_chars)
            )
            yield from (
                (*key, *positioned_piece, None)
                for positioned_piece in _source_pieces(pieces, form, settings)
            )

    pieces = _map_rows(
        _keyed(outputs, "form", "output"), split_outputs, _piece_schema("doc_id long")
    ).repartition("route")
    return _map_sorted_texts(
        pieces,
        lambda text: [(*text.heading, "".join(text.pieces))],
        "doc_id long, text string",
    )


def round_trip_digests(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Transform and restore each text, hashing both results incrementally instead of concatenating their pieces.

    Returns ``doc_id``, the ``Layout`` fields, ``output_sha256`` and ``restored_sha256``.
    """

    def hash_and_restore_output(text: _StreamedText) -> Iterator[tuple]:
        digest = hashlib.sha256()
        layout = Layout(*text.heading[1:])

        def update_digest(piece: str) -> str:
            digest.update(piece.encode())
            return piece

        for positioned_piece in _source_pieces(
            map(update_digest, text.pieces), layout.form, settings
        ):
            yield *text.key, *positioned_piece, None
        yield *text.key, -1, None, (*text.heading, digest.hexdigest())

    def hash_restored(text: _StreamedText) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for piece in text.pieces:
            digest.update(piece.encode())
        yield *text.heading, digest.hexdigest()

    header_schema = f"{_LAYOUT_SCHEMA}, output_sha256 string"
    restored = _map_sorted_texts(
        _split_and_repartition(docs, settings),
        hash_and_restore_output,
        _piece_schema(header_schema),
    )
    return _map_sorted_texts(
        restored, hash_restored, f"{header_schema}, restored_sha256 string"
    )
