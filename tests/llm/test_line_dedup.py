import random

from pyspark.sql import functions as F

from loadstone.llm import line_dedup, queries
from tests.llm.corpora import DOCS_SCHEMA, sort_rows, collect_sorted_rows
from tests.llm.sql import collect_sql_rows

REPORT_COLUMNS = ["doc_id", "text", "n_lines", "n_removed"]


def reference_line_dedup(rows):
    seen_windows, cleaned_rows = set(), {}
    for doc_id, text in sort_rows(set(rows)):
        lines, removed_indices = [] if text is None else text.split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if window in seen_windows and "".join(window).strip():
                removed_indices |= {i, i + 1, i + 2}
            seen_windows.add(window)
        cleaned_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        cleaned_rows[doc_id, text] = (
            doc_id,
            cleaned_text,
            len(lines),
            len(removed_indices),
        )
    return sort_rows(cleaned_rows[row] for row in rows)


def test_merges_overlapping_and_adjacent_windows_into_ranges(frame):
    rows = [
        (1, "a\nb\nc\nd\n-\nx\ny\nz"),
        (2, "new\na\nb\nc\nd\nx\ny\nz\nown\nb\nc\nd"),
    ]
    first, second = (
        line_dedup.remove_repeated_lines(frame(rows, DOCS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert first == (*rows[0], 8, 0, []) and second == (
        2,
        "new\nown",
        12,
        10,
        [(1, 8), (9, 12)],
    )


def test_handles_edge_case_rows(frame):
    long_text = "\n".join(f"line {i % 30_000}" for i in range(50_000))
    rows = [
        (None, "a\nb\nc"),
        (1, None),
        (2, ""),
        (3, "a\nb"),
        (4, "a\nb\nc"),
        (4, "a\nb\nc"),
        (5, "a\nb\nc\n"),
    ]
    rows += [
        (6, "\n \n\n\n\n\n"),
        (7, "r\nr\nr\nr\nr"),
        (8, "ab\n\nc"),
        (8, "a\nb\nc\r"),
        (9, long_text),
    ]
    docs = frame(rows, DOCS_SCHEMA).withColumns(
        {name: F.lit("clash") for name in ("id", "lines", "removed", "high")}
    )
    cleaned_df = line_dedup.remove_repeated_lines(docs)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "id",
        "lines",
        "high",
        "n_lines",
        "n_removed",
        "removed",
    ]
    assert collect_sorted_rows(
        cleaned_df.where("id = 'clash' AND lines = 'clash'").select(REPORT_COLUMNS)
    ) == reference_line_dedup(rows)
    assert line_dedup.remove_repeated_lines(frame([], DOCS_SCHEMA)).isEmpty()


def test_deduplicates_high_frequency_boilerplate(frame, as_if_huge):
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choices("abcdefghijkl", k=rng.randint(0, 12))) for _ in range(300)
    ]
    rows = [
        (doc_id, text + "\nAll\nrights\nreserved" * (doc_id % 3 == 2))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(
        line_dedup.remove_repeated_lines(frame(rows, DOCS_SCHEMA)).select(
            REPORT_COLUMNS
        )
    ) == reference_line_dedup(rows)


def test_query_matches_reference_sql(spark, data_dir):
    cleaned_df = queries.repeated_lines_removed(spark, data_dir).select(REPORT_COLUMNS)
    assert collect_sorted_rows(cleaned_df) == collect_sql_rows(
        queries.REPEATED_LINES_REMOVED_SQL, data_dir
    )
