import math
from datetime import datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadstone.operators import matching, search
from loadstone.operators.workload import Workload
from loadstone.plans.indexing import AnalyzedIndex, InvertedIndex
from loadstone.plans.searching import run_workload
from loadstone.schema import REQUEST_SCHEMA, SEARCH_FIELDS, build_ddl_schema
from loadstone.sources.datasets import read_table
from loadstone.sources.table import Table
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def documents(frame):
    rows = [
        {"id": "a", "integer1_i": 2, "string1_s": "x", "text1_txt_en": "Cat cat, dog"},
        {"id": "b", "integer1_i": 1, "string1_s": "x", "text1_txt_en": "cat"},
        {"id": "c", "integer1_i": 2, "text1_txt_en": "cats dog"},
        {"id": "d", "string1_s": "X", "text1_txt_en": "..."},
    ]
    return frame(rows, build_ddl_schema(["id", "integer1_i", *SEARCH_FIELDS]))


@pytest.fixture(scope="module")
def requests(frame):
    rows = [
        {
            "query_id": 1,
            "clauses": [("text1_txt_en", "CAT", True, 3.0)],
            "facet_fields": ["string1_s"],
        },
        {"query_id": 2, "clauses": [("string1_s", "none", False, None)]},
        {
            "query_id": 3,
            "sort_keys": [("integer1_i", True)],
            "page_start": 1,
            "page_rows": 2000,
            "fl": ["id"],
        },
    ]
    return frame(rows, REQUEST_SCHEMA)


def test_scores_match_bm25_formula(requests, documents):
    def bm25(tf, length):
        return (
            3
            * math.log(1 + (3 - 2 + 0.5) / (2 + 0.5))
            * tf
            * 2.2
            / (tf + 1.2 * (0.25 + 0.75 * length / 2))
        )

    scores = (
        Workload(requests, documents)
        .matches()
        .where("query_id = 1")
        .select("id", "score")
    )
    assert_same_rows(scores, [("a", bm25(2, 3)), ("b", bm25(1, 1))])


def test_run_workload_writes_pages_counts_facets_and_zero_results(
    spark, requests, documents, tmp_path
):
    def read_output(name):
        return Table(spark, str(tmp_path / name)).read()

    Table(spark, str(tmp_path / "zero_results")).append(requests.where("query_id = 2"))
    pages = run_workload(requests, documents, str(tmp_path), ["string1_s"])
    query1_hits = [(1, 1, "b", 2, "x"), (1, 2, "a", 2, "x")]
    query3_hits = [(3, 2, "c", 4, None), (3, 3, "b", 4, None)]
    assert_same_rows(
        pages.drop("score"), [*query1_hits, *query3_hits, (3, 4, "d", 4, None)]
    )
    assert_same_rows(read_output("hit_counts"), [(1, 2), (2, 0), (3, 4)])
    assert_same_rows(read_output("facets"), [(1, "string1_s", "x", 2, 1)])
    assert_same_rows(read_output("zero_results").select("query_id"), [(2,), (2,)])


def test_single_request_pagination_breaks_ties_by_id(documents):
    hits = search.search(
        documents,
        [search.Clause("string1_s", "x"), search.Clause("text1_txt_en", "DOG")],
    )
    page = search.paginate_hits(hits, [F.desc("integer1_i")], start=1, rows=5)
    assert_same_rows(
        page.select("hit_rank", "id", "num_found"), [(2, "c", 3), (3, "b", 3)]
    )
    assert search.search(documents).count() == 4


def test_index_read_prunes_partitions_by_field(spark, documents, tmp_path):
    index = InvertedIndex(spark, str(tmp_path))
    index.build(documents)
    assert_same_rows(
        index.field_statistics(), [("string1_s", 3, 1.0), ("text1_txt_en", 3, 2.0)]
    )
    postings = index.read(["string1_s"])
    assert_same_rows(
        postings.select("term", "id", "doc_freq"),
        [("x", "a", 2), ("x", "b", 2), ("X", "d", 1)],
    )
    assert all("field=string1_s" in path for path in postings.inputFiles())


def test_index_search_matches_scan_scores_and_pushes_down_terms(
    spark, requests, documents, tmp_path
):
    index = InvertedIndex(spark, str(tmp_path))
    index.build(documents)
    hits = index.search(
        [
            search.Clause("text1_txt_en", "CAT", True, 2),
            search.Clause("text1_txt_en", "cat"),
        ]
    )
    assert "EqualTo(term,cat)" in get_physical_plan(hits)
    assert_same_rows(
        hits,
        Workload(requests, documents)
        .matches()
        .where("query_id = 1")
        .select("id", "score"),
    )


def test_filters_and_exact_terms_are_pushed_down(spark, data_dir):
    filters = [
        search.in_range("long1_l", 5),
        search.in_hour_range(
            "timestamp1_tdt", datetime(2013, 1, 1), datetime(2014, 1, 1)
        ),
    ]
    hits = search.search(
        read_table(spark, data_dir, "indexed_docs"),
        [search.Clause("string1_s", "x")],
        filters,
    )
    pushed_filters = next(
        line
        for line in get_physical_plan(hits).splitlines()
        if line.startswith("PushedFilters")
    )
    assert all(
        text in pushed_filters
        for text in ("OrEqual(long1_l", "OrEqual(timestamp1_tdt", "EqualTo(string1_s")
    )


def test_index_matches_full_scan_on_all_search_fields(
    spark, data_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    documents = read_table(spark, data_dir, "indexed_docs")
    index = InvertedIndex(spark, str(tmp_path))
    index.build(documents)
    for required_field in (None, *SEARCH_FIELDS):
        clauses = [
            search.Clause(
                f, "true" if f.endswith("_b") else "vemu", f == required_field
            )
            for f in SEARCH_FIELDS
        ]
        assert_same_rows(
            index.search(clauses).select("id"),
            search.search(documents, clauses).select("id"),
        )
    with pytest.raises(ValueError, match="string3_s"):
        index.search([search.Clause("string3_s", "vemu")])

    requests = read_table(spark, data_dir, "query_specs")
    docs_without_text = documents.withColumns(
        {"text1_txt_en": F.lit(""), "text3_txt_en": F.lit("")}
    )
    requests = requests.where(
        "NOT exists(coalesce(filters, array()), item -> item.field LIKE 'text%')"
    )
    assert_same_rows(
        index.prepare(requests, docs_without_text).page_hits(),
        Workload(requests, documents).page_hits(),
    )

    rare_term = (
        index.terms(["text3_txt_en"]).where("doc_freq = 1 AND term > 'm'").first().term
    )
    terms_per_file = [
        pq.read_table(path)["term"].to_pylist()
        for path in tmp_path.glob("**/postings/**/*text3*/*.parquet")
    ]
    assert (
        len(terms_per_file) > 3
        and sum(min(terms) <= rare_term <= max(terms) for terms in terms_per_file) == 1
    )


def test_common_term_is_matched_once_across_requests(spark, frame, documents):
    clause_lists = [
        [("string1_s", "x", False, None), ("text1_txt_en", f"rare{n}", False, n)]
        for n in range(50)
    ]
    rows = [
        {"query_id": n, "clauses": clauses, "facet_fields": ["integer1_i"]}
        for n, clauses in enumerate(clause_lists)
    ]
    workload = Workload(frame(rows, REQUEST_SCHEMA), documents)
    captured_matches = []

    def capture_matches(*args, original=matching.match_conditions):
        captured_matches.append(original(*args))
        return captured_matches[-1]

    with mock.patch.object(matching, "match_conditions", capture_matches):
        results = (
            workload.hit_counts().where("num_found = 2"),
            workload.facet_counts(),
            workload.page_hits(),
        )
    assert [result.count() for result in results] == [50, 100, 100]
    assert [matches.count() for matches in captured_matches] == [2, 2, 2]
    assert not any(
        ") Exchange" in get_physical_plan(matches)
        or "_txt_en" in get_physical_plan(matches)
        for matches in captured_matches
    )


def test_negative_boost_can_demote_top_hit_of_common_term(frame, documents):
    clauses = [
        ("string1_s", "x", False, None),
        ("text1_txt_en", "cat", False, 0.0),
        ("text1_txt_en", "dog", False, -9),
    ]
    requests = frame(
        [{"query_id": 1, "clauses": clauses, "page_rows": 1}], REQUEST_SCHEMA
    )
    assert_same_rows(Workload(requests, documents).page_hits().select("id"), [("b",)])


def test_analyzer_config_applies_to_index_and_requests(
    spark, frame, lines_of, documents, tmp_path
):
    conf = lines_of(
        {
            "stopwords_en.txt": ["dog"],
            "synonyms.txt": ["puss => cat"],
            "stemdict_en.txt": ["cats\tcat"],
        }
    )
    term_lists = [["PUSS"], ["dog"], ["dog", "cats"]]
    rows = [
        {"query_id": n, "clauses": [("text1_txt_en", t, True, None) for t in terms]}
        for n, terms in enumerate(term_lists)
    ]
    index = AnalyzedIndex(spark, f"{tmp_path}/index", conf)
    index.build(documents)
    pages = run_workload(
        frame(rows, REQUEST_SCHEMA), documents, str(tmp_path), index=index, facets=False
    )
    expected = [
        (query_id, *hit)
        for query_id in (0, 2)
        for hit in ((1, "a", 2), (2, "b", 1), (3, "c", 2))
    ]
    assert_same_rows(
        pages.where("score > 0").select("query_id", "hit_rank", "id", "integer1_i"),
        expected,
    )
