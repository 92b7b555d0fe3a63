"""Tests that an incrementally updated index matches a full rebuild."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from loadstone.operators import term_index
from loadstone.operators.search import Clause
from loadstone.plans.indexing import (
    AnalyzedIndex,
    InvertedIndex,
    delete_and_index,
    merge_and_index,
)
from loadstone.schema import REQUEST_SCHEMA, SEARCH_FIELDS, build_ddl_schema
from loadstone.sources.collection import Collection
from loadstone.sources.table import Table
from loadstone.sources.text_files import stream_lines
from loadstone.streaming.documents import SearchableDelivery
from tests.comparison import assert_same_rows, get_physical_plan
from tests.odd_tables import make_document_line

TEXT_FIELD = "text1_txt_en"
CLAUSES = [
    Clause(TEXT_FIELD, "cat", boost=3),
    Clause(TEXT_FIELD, "bird"),
    Clause("string1_s", "x"),
]


@pytest.fixture
def collection(frame, tmp_path):
    texts = {
        "a": "Cat cat, dog",
        "b": "cat",
        "c": "cats dog",
        "d": None,
        "e": "only here",
    }
    rows = [
        {"id": doc_id, "shard": "s", TEXT_FIELD: text, "string1_s": "x"}
        for doc_id, text in texts.items()
    ]
    return Collection.from_documents(
        frame(rows, build_ddl_schema(["id", "shard", *SEARCH_FIELDS])),
        f"{tmp_path}/documents",
    )


@pytest.fixture
def index(spark, collection, tmp_path):
    index = InvertedIndex(spark, f"{tmp_path}/index")
    index.build(collection.read())
    return index


def assert_same_index(actual, expected):
    assert_same_rows(actual.read(), expected.read())
    assert_same_rows(actual.terms(), expected.terms())
    assert_same_rows(actual.field_statistics(), expected.field_statistics())
    assert_same_rows(actual.search(CLAUSES), expected.search(CLAUSES))


def test_index_matches_rebuild_after_upserts_and_deletes(
    spark, frame, lines_of, collection, index, tmp_path
):
    def merge(**texts):
        lines = [
            make_document_line(id=doc_id, text1_txt_en=text)
            for doc_id, text in texts.items()
        ]
        merge_and_index(lines_of({"f": lines}), collection, index)

    rebuilt = InvertedIndex(spark, f"{tmp_path}/rebuilt")
    for update in (
        lambda: merge(a="bird", e="", new="cat bird bird"),
        lambda: merge(a="Cat cat, dog", newer="cat"),
        lambda: delete_and_index(F.col(TEXT_FIELD) == "cat", collection, index),
    ):
        update()
        rebuilt.build(collection.read())
        assert_same_index(index, rebuilt)

    parts = index.parts
    merge(a="Cat cat, dog")
    assert index.parts == parts and get_physical_plan(index.search(CLAUSES)).count(
        "EqualTo(term,bird)"
    ) >= 2 * len(parts)
    requests = frame(
        [{"query_id": 1, "clauses": [(TEXT_FIELD, "cat", False, 2.0)]}], REQUEST_SCHEMA
    )
    assert_same_rows(
        *(
            idx.prepare(requests, collection.read()).page_hits()
            for idx in (index, rebuilt)
        )
    )
    index.compact()
    assert_same_index(index, rebuilt)
    assert (
        "Exchange" not in get_physical_plan(index.postings())
        and len(index.unused_folders()) == 4
    )


def test_update_skips_unchanged_text_and_writes_only_delta(
    spark, frame, collection, index, tmp_path
):
    text = F.when(F.col("id") == "a", "cat cat bird").otherwise(
        F.raise_error("an unchanged text was read")
    )
    index.update(
        collection.read().withColumn(TEXT_FIELD, text),
        frame([("a",), ("a",), ("unknown",)], "id string"),
    )
    delta_df = Table(
        spark, f"{tmp_path}/index/parts/{list(index.parts)[-1]}/postings"
    ).read()
    assert_same_rows(
        delta_df.select("term", "id", "sign"), [("dog", "a", -1), ("bird", "a", 1)]
    )


def test_failed_update_leaves_index_unchanged_and_can_be_retried(collection, index):
    original_hits = index.search(CLAUSES).collect()
    with mock.patch.object(
        index._fields, "replace", side_effect=OSError("made-up crash")
    ), pytest.raises(OSError):
        delete_and_index(F.col("id") < "c", collection, index)
    assert_same_rows(index.search(CLAUSES), original_hits)
    snapshot = index.snapshot()
    delete_and_index(F.lit(True), collection, index)
    assert_same_rows(snapshot.search(CLAUSES), original_hits)
    assert (
        index.read().isEmpty()
        and index.field_statistics().isEmpty()
        and collection.read().isEmpty()
    )


def test_analyzed_index_update_applies_stopwords_and_synonyms(
    spark, lines_of, collection, tmp_path
):
    conf = lines_of({"stopwords_en.txt": ["dog"], "synonyms.txt": ["puss => cat bird"]})
    index, rebuilt = (
        AnalyzedIndex(spark, f"{tmp_path}/{name}", conf)
        for name in ("index", "rebuilt")
    )
    index.build(collection.read())
    merge_and_index(
        lines_of({"f": [make_document_line(id="a", text1_txt_en="dog puss puss")]}),
        collection,
        index,
    )
    rebuilt.build(collection.read())
    assert_same_index(index, rebuilt)
    with pytest.raises(ValueError, match="word lists"):
        InvertedIndex(spark, f"{tmp_path}/index").update(
            collection.read(), collection.read()
        )
    with pytest.raises(FileNotFoundError):
        InvertedIndex(spark, f"{tmp_path}/absent").update(
            collection.read(), collection.read()
        )


def test_streaming_indexes_documents_with_bounded_part_count(spark, tmp_path):
    index, rebuilt = (
        InvertedIndex(spark, f"{tmp_path}/{name}") for name in ("index", "rebuilt")
    )
    job = SearchableDelivery(spark, f"{tmp_path}/documents", index)
    (tmp_path / "inbox").mkdir()
    for i, text in enumerate(["cat", "bird", "cat bird"]):
        lines = (
            make_document_line(id=doc_id, text1_txt_en=text)
            for doc_id in ("again", f"d{i}")
        )
        (tmp_path / "inbox" / f"{i}.tsv").write_text("\n".join(lines))
        job.catch_up(stream_lines(spark, f"{tmp_path}/inbox"))
    rebuilt.build(job.collection.read())
    assert_same_index(index, rebuilt)
    assert index.search(CLAUSES).count() == 4 and len(index.parts) == 2


def test_postings_without_retractions_skip_aggregation(
    spark, frame, collection, index, tmp_path
):
    texts = {"a": "cat cat bird"} | {f"new{i}": f"cat bird w{i}" for i in range(100)}
    rows = [
        {"id": doc_id, "shard": "s", TEXT_FIELD: text, "string1_s": "x"}
        for doc_id, text in texts.items()
    ]
    changed_df = frame(rows, build_ddl_schema(["id", "shard", *SEARCH_FIELDS]))
    documents = collection.read().where("id != 'a'").unionByName(changed_df)
    rebuilt = InvertedIndex(spark, f"{tmp_path}/rebuilt")
    rebuilt.build(documents)
    with mock.patch.object(
        term_index, "net_changes", wraps=term_index.net_changes
    ) as net_changes_spy:
        index.update(documents, changed_df)
        assert_same_rows(index.read(), rebuilt.read())
    assert (
        sum(
            call.args[0].count()
            for call in net_changes_spy.call_args_list
            if "term" in call.args[0].columns
        )
        == 4
    )


def test_reading_updated_index_scans_base_postings_once(collection, index):
    delete_and_index(F.col("id") == "a", collection, index)
    leaves = index.read()._jdf.queryExecution().optimizedPlan().collectLeaves()
    scanned_paths = [
        leaves.apply(i).relation().location().rootPaths().toString()
        for i in range(leaves.size())
    ]
    assert (
        sum(f"{next(iter(index.parts))}/postings" in paths for paths in scanned_paths)
        == 1
    )
    assert not any("/terms/" in paths for paths in scanned_paths)


def test_postings_are_sorted_by_sign_then_term(frame):
    rows = [(TEXT_FIELD, f"w{i}", "a", 1, 20, 1 if i % 2 else -1) for i in range(20)]
    signed_postings = frame(
        rows, "field string, term string, id string, tf int, field_len int, sign int"
    )
    sort_keys = [
        (row.sign, row.term)
        for row in term_index.sort_postings(signed_postings).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_full_and_filtered_reads_match_for_duplicate_and_null_ids(
    spark, frame, tmp_path
):
    def make_documents(*rows):
        return frame(rows, f"id string, {TEXT_FIELD} string")

    unchanged_rows = [
        ("twice", "cat"),
        ("twice", "cat"),
        (None, "cat"),
        ("empty", None),
    ]
    index = InvertedIndex(spark, str(tmp_path))
    index.build(
        make_documents(
            *unchanged_rows, ("a", "cat dog"), ("a", "cat dog"), ("b", "dog")
        ),
        [TEXT_FIELD],
    )
    changed_df = make_documents(
        ("a", "cat bird"), ("a", "cat bird"), ("b", None), (None, "dog")
    )
    index.update(changed_df, changed_df)
    expected = (
        [("cat", "twice")] * 2 + [("cat", None)] + [("cat", "a")] * 2 + [("bird", "a")]
    )
    for fields in (None, [TEXT_FIELD]):
        assert_same_rows(index.postings(fields).select("term", "id"), expected)
    assert list(index.parts.values()) == [6, 3]
