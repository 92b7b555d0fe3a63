import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadstone.llm import exact_dedup, queries
from tests.llm.corpora import DOCS_SCHEMA, sort_rows, generate_text, collect_sorted_rows
from tests.llm.sql import collect_sql_rows

LONG_TEXT = "long text " * 200_000
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " "),
        (4, "\t\r\n"),
        (9, "a b"),
        (5, "a\x0b\x0c b"),
        (6, " a b"),
        (7, "a\xa0b"),
    ],
    *[
        (8, "A b"),
        (10, "same"),
        (10, "same"),
        (10, "other"),
        (None, "same"),
        (None, "no id"),
        (-1, "é "),
    ],
    *[(11, LONG_TEXT + "x"), (12, LONG_TEXT + "y"), (13, LONG_TEXT + "\nx")],
]


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in sort_rows(rows):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sort_rows(
        (doc_id, ids[0], len(ids), i == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i, doc_id in enumerate(ids)
    )


def test_resolves_hash_collisions_by_comparing_contents():
    contents = pa.array([b"a", b"b", b"a", b"", b"b", b"ab", b""])
    assert exact_dedup.find_first_occurrences(
        contents, np.full(7, 14, np.uint64)
    ).tolist() == [0, 1, 0, 3, 1, 5, 3]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_assigns_every_row_to_its_duplicate_group(frame, rows):
    docs = frame(rows, DOCS_SCHEMA).withColumns(
        {name: F.lit("clash") for name in ("kept", "record", "bucket", "weight")}
    )
    assert collect_sorted_rows(
        exact_dedup.duplicate_groups(docs.repartition(3))
    ) == reference_duplicate_groups(rows)


def test_drop_duplicates_preserves_schema_and_values(frame):
    rows = [
        ("p", "a  b", 2, [1]),
        ("q", "a b", 3, None),
        (None, None, 4, []),
        ("r", "", 5, [2]),
        ("p", "a  b", 2, [1]),
    ]
    docs = frame(rows, "payload string, text string, doc_id int, `size.of` array<int>")
    deduped_df = exact_dedup.drop_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and collect_sorted_rows(deduped_df) == [
        rows[0],
        rows[2],
    ]


def test_repartitions_oversized_buckets_until_within_size_limit(frame, as_if_huge):
    rng, max_bucket_size = random.Random(3), 2000
    texts = [generate_text(rng, 30) for _ in range(150)]
    rows = [
        (doc_id, texts[0] if doc_id % 3 == 1 else rng.choice(texts))
        for doc_id in range(450)
    ]
    docs = frame(rows, DOCS_SCHEMA)

    levels = list(
        exact_dedup._partition_recursively(docs, F.lit(True), max_bucket_size)
    )
    assert len(levels) > 1
    for level in levels:
        assert (
            level.settled.groupBy("bucket")
            .sum("size")
            .where(F.col("sum(size)") > max_bucket_size)
            .isEmpty()
        )
    assert collect_sorted_rows(
        exact_dedup.duplicate_groups(docs, max_bucket_size)
    ) == reference_duplicate_groups(rows)


def test_query_matches_reference_sql(spark, data_dir):
    assert collect_sorted_rows(
        queries.exact_duplicates(spark, data_dir)
    ) == collect_sql_rows(queries.EXACT_DUPLICATES_SQL, data_dir)
