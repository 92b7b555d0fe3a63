import hashlib
import random

import pytest
from pyspark.sql import functions as F

from loadstone.llm import fill_in_middle, queries
from loadstone.llm.fill_in_middle import Settings
from tests.comparison import get_physical_plan
from tests.llm.corpora import DOCS_SCHEMA, sort_rows, generate_text, collect_sorted_rows
from tests.llm.sql import collect_sql_rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_fim_transform(doc_id, text):
    text = text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    start, end = sorted([h1 % (len(text) + 1), h2 % (len(text) + 1)])
    if h4 % 100 < 20:
        return (
            doc_id,
            len(text),
            "spm",
            start,
            end - start,
            f"<S>{text[end:]}<P>{text[:start]}<M>{text[start:end]}",
        )
    return (
        doc_id,
        len(text),
        "psm",
        start,
        end - start,
        f"<P>{text[:start]}<S>{text[end:]}<M>{text[start:end]}",
    )


def reference_digests(rows):
    transformed = (
        (reference_fim_transform(doc_id, text), text or "") for doc_id, text in rows
    )
    return sort_rows(
        (*row[:-1], sha256(row[-1]), sha256(text)) for row, text in transformed
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    edge_cases = [
        None,
        "",
        "x",
        "<P>",
        "a<M>b",
        "<<<PPP>>>",
        "P><S",
        "😀é́\x00\r\n漢" * 9,
        generate_text(rng, 9000, "bb"),
    ]
    partial_sentinels = [
        "".join(rng.choices(["<", "P", "S>", "<M", "😀"], k=6)) for _ in range(150)
    ]
    return [
        *enumerate(edge_cases * 5 + partial_sentinels, -3),
        (7, "one id"),
        (7, "one id"),
        (7, "two texts"),
        (None, "no id at all"),
    ]


@pytest.mark.parametrize("piece_chars", [2, 16_384])
def test_transform_matches_reference_and_round_trips(frame, rows, piece_chars):
    settings = Settings(piece_chars=piece_chars)
    docs = frame(rows, DOCS_SCHEMA).withColumns(
        {name: F.lit("clash") for name in ("row", "route", "form", "n", "output")}
    )
    transformed_df = fill_in_middle.transform(docs, settings)
    assert collect_sorted_rows(transformed_df) == sort_rows(
        reference_fim_transform(*row) for row in rows
    )
    assert collect_sorted_rows(
        fill_in_middle.restore(transformed_df, settings)
    ) == sort_rows((doc_id, text or "") for doc_id, text in rows)


def test_computes_digests_across_batches_with_one_shuffle(frame, rows, as_if_huge):
    digests_df = fill_in_middle.round_trip_digests(
        frame(rows, DOCS_SCHEMA), Settings(piece_chars=50)
    )
    assert collect_sorted_rows(digests_df) == reference_digests(rows)
    assert get_physical_plan(digests_df).count(") Exchange") == 1


def test_duplicate_rows_do_not_cause_partition_skew(spark, as_if_huge):
    docs = spark.range(0, 320, 1, 32).select(
        F.lit(5).alias("doc_id"), F.lit("the same text").alias("text")
    )
    partition_sizes = (
        fill_in_middle.transform(docs).groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 320
        and max(size for _, size in partition_sizes) <= 100
    )


def test_supports_custom_sentinels_and_rates(frame):
    settings = Settings(
        seed=9, percent=100, spm_percent=100, sentinels=("[pre]", "[mid]", "[suf]")
    )
    rows = [(1, "a <P> stays as it is"), (2, "but [mid] is reserved")]
    transformed_df = fill_in_middle.transform(frame(rows, DOCS_SCHEMA), settings)
    assert collect_sorted_rows(
        transformed_df.select("form", F.left("output", F.lit(5)))
    ) == [("plain", "but ["), ("spm", "[suf]")]
    assert collect_sorted_rows(fill_in_middle.restore(transformed_df, settings)) == rows


@pytest.mark.parametrize(
    "sentinels",
    [("a", "a", "b"), ("", "a", "b"), ("|p|", "|m|", "|s|"), ("ab", "bc", "d")],
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="sentinels"):
        Settings(sentinels=sentinels)


def test_empty_input_produces_empty_output(frame):
    assert fill_in_middle.round_trip_digests(frame([], DOCS_SCHEMA)).isEmpty()
    assert fill_in_middle.restore(
        fill_in_middle.transform(frame([], DOCS_SCHEMA))
    ).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    assert collect_sorted_rows(
        queries.infilling_examples(spark, data_dir)
    ) == collect_sql_rows(queries.INFILLING_EXAMPLES_SQL, data_dir)
