"""Deduplicate runs of lines across a corpus, using only built-in Spark functions.

Documents are split into sliding windows of three lines by default. Among identical windows, the first by document id
and position is the original, and all lines covered by a later occurrence are removed. This applies even when it overlaps
the original, so the five lines ``a b a b a`` become ``a b``. Windows are shuffled as 128-bit hashes and counted with
map-side aggregation, so even boilerplate that appears in a third of all documents does not cause a skewed task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup
from loadstone.common.rows import compute_once
from loadstone.common.scratch import materialize
from loadstone.llm.tasks import column, columns_except

WINDOW_LINES = 3

_DOCUMENT_KEYS = ["id", "text_hash"]
_WINDOW_KEYS = ["high", "low"]


def _with_document_keys(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Key each document by its id (nulls last) and a text hash, which distinguishes rows that share an id."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return docs.select(
        doc_id.alias("id"),
        F.xxhash64("text").alias("text_hash"),
        F.col("text").alias("text"),
        *extra_cols,
    )


def _hash_line_windows(docs: DataFrame, size: int) -> DataFrame:
    """Return the document keys, starting ``line`` and hash of every window that is not whitespace-only."""

    def hash_line(line: Column) -> Column:
        high = F.xxhash64(line)
        low = F.xxhash64(F.lit("low"), line)
        return F.struct(
            high.alias("high"), low.alias("low"), line.rlike(r"\S").alias("filled")
        )

    def hash_window(start: Column) -> Column:
        lines = F.slice("lines", start + 1, size)
        hashes = (F.xxhash64(lines[key]).alias(key) for key in _WINDOW_KEYS)
        return F.struct(
            start.alias("line"),
            *hashes,
            F.array_contains(lines["filled"], True).alias("filled"),
        )

    lines_df = compute_once(
        _with_document_keys(docs), lines=F.transform(F.split("text", "\n"), hash_line)
    )
    starts = F.when(
        F.size("lines") >= size, F.sequence(F.lit(0), F.size("lines") - size)
    )
    return (
        lines_df.select(*_DOCUMENT_KEYS, F.inline(F.transform(starts, hash_window)))
        .where("filled")
        .drop("filled")
    )


def _merge_duplicate_ranges(windows_df: DataFrame, size: int) -> DataFrame:
    """Merge each document's duplicate windows into line ranges, returned in the ``removed`` column."""
    position = F.struct(*_DOCUMENT_KEYS, "line")
    counts_df = windows_df.groupBy(*_WINDOW_KEYS).agg(
        F.min(position).alias("first"), F.count("*").alias("occurrences")
    )
    repeated_df = materialize(
        counts_df.where(F.col("occurrences") > 1).drop("occurrences")
    )
    duplicates_df = lookup(windows_df, repeated_df, _WINDOW_KEYS, "inner").where(
        position != F.col("first")
    )
    starts_df = duplicates_df.groupBy(*_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_set("line")).alias("firsts")
    )

    def has_gap(prev_start: Column, next_start: Column) -> Column:
        return F.coalesce(prev_start + size < next_start, F.lit(True))

    def to_line_range(first_start: Column, last_start: Column) -> Column:
        return F.struct(first_start.alias("start"), (last_start + size).alias("end"))

    first_starts = F.filter(
        "firsts", lambda line, i: has_gap(F.get("firsts", i - 1), line)
    )
    last_starts = F.filter(
        "firsts", lambda line, i: has_gap(line, F.get("firsts", i + 1))
    )
    return starts_df.select(
        *_DOCUMENT_KEYS,
        F.zip_with(first_starts, last_starts, to_line_range).alias("removed"),
    )


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return every row with its deduplicated ``text``, plus ``n_lines``, ``n_removed`` and the ``removed`` ranges.

    Lines are split on line feeds and compared exactly. Ranges are zero-based and end-exclusive. Whitespace-only
    windows are ignored, and texts shorter than one window are unchanged. A null text stays null and has zero lines;
    a text with all lines removed becomes empty. Null ids sort last. Rows with the same id and text are treated as one
    document and get the same result. Other columns are preserved, unless their names collide with the new columns.
    """
    windows_df = materialize(_hash_line_windows(docs, window_lines))
    ranges_df = materialize(_merge_duplicate_ranges(windows_df, window_lines))
    output_cols = columns_except(docs.columns, "n_lines", "n_removed", "removed")
    aliases = {
        name: f"_{i}" for i, name in enumerate(columns_except(output_cols, "text"))
    }
    df = _with_document_keys(
        docs, *(column(name).alias(alias) for name, alias in aliases.items())
    )
    df = lookup(df, ranges_df, _DOCUMENT_KEYS)
    df = compute_once(
        df, lines=F.split("text", "\n"), removed=F.coalesce("removed", F.array())
    )

    n_lines = F.coalesce(F.array_size("lines"), F.lit(0))
    kept_starts = F.array_prepend("removed.end", 0)
    kept_ends = F.array_append("removed.start", n_lines)
    kept_segments = F.zip_with(
        kept_starts,
        kept_ends,
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    cleaned_text = F.when(
        F.size("removed") > 0, F.array_join(F.flatten(kept_segments), "\n")
    ).otherwise(F.col("text"))
    n_removed = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return df.select(
        *(
            (F.col(aliases[name]) if name in aliases else cleaned_text).alias(name)
            for name in output_cols
        ),
        n_lines.cast("long").alias("n_lines"),
        n_removed.cast("long").alias("n_removed"),
        "removed",
    )
