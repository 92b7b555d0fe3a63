import re
import statistics
from collections import Counter
from datetime import datetime
from unittest import mock

from pyspark.sql import functions as F

from loadstone.operators.keying import KeyedDocuments
from loadstone.operators.replay import plan_replay, replay_queries
from loadstone.queries import logs
from loadstone.sources.datasets import read_table
from tests.comparison import assert_same_rows, assert_proportion

INSTANCE_SCHEMA = "host string, instance_state string"


def has(text, token):
    return token in re.findall(r"[^\W_]+", (text or "").lower())


def has_term_pair(text, first, second, distances):
    tokens = list(enumerate(re.findall(r"[^\W_]+", (text or "").lower())))
    return any(
        (pos + distance, second) in tokens
        for pos, token in tokens
        if token == first
        for distance in distances
    )


def is_in_range(value, lo, hi):
    return value is not None and lo <= value <= hi


# Logged query -> equivalent predicate on a single document.
SUPPORTED_REQUESTS = {
    "rows=10&fq=": lambda d: True,
    "q=*%3A*&fq=boolean1_b:true": lambda d: d.boolean1_b,
    "q=string1_s:vemu+text1_txt_en:BIRUN%5E3": lambda d: d.string1_s == "vemu"
    or has(d.text1_txt_en, "birun"),
    "q=string1_s:vemu+%2Btext1_txt_en:birun&sort=id+asc": lambda d: has(
        d.text1_txt_en, "birun"
    ),
    "q=%2Btext1_txt_en:birun%5E9&rows=20": lambda d: has(d.text1_txt_en, "birun"),
    "q=%2Btext1_txt_en:sutak+%2Btext3_txt_en:sutak": lambda d: (
        has(d.text1_txt_en, "sutak") and has(d.text3_txt_en, "sutak")
    ),
    "q=string1_s:vemu+string2_s:vemu&fq=tags_ss:x": lambda d: (
        "vemu" in (d.string1_s, d.string2_s) and "x" in (d.tags_ss or [])
    ),
    "fq=tags_ss:y+%7C%7C+id:d1": lambda d: "y" in (d.tags_ss or []) or d.id == "d1",
    "fq=string3_s:1%5C:x": lambda d: d.string3_s == "1:x",
    "fq=%7B!cache=false%7Dinteger1_i:[10+TO+10]": lambda d: d.integer1_i == 10,
    "fq=long1_l:[*+TO+5]&fq=double1_d:[*+TO+*]": lambda d: is_in_range(
        d.long1_l, -(2**63), 5
    )
    and d.double1_d is not None,
    "fq=timestamp1_tdt:[2013-06-01T00:30:00Z/HOUR+TO+*]": lambda d: (
        is_in_range(d.timestamp1_tdt, datetime(2013, 6, 1), datetime.max)
    ),
    "fq=-lang_s:[*+TO+*]": lambda d: d.lang_s is None,
    "q=text1_txt_en:(birun+OR+Sutak)": lambda d: has(d.text1_txt_en, "birun")
    or has(d.text1_txt_en, "sutak"),
    "q=string1_s:vemu+boolean1_b:true&fq=id:(d1+d2+%7C%7C+d3+d4)": lambda d: (
        (d.string1_s == "vemu" or d.boolean1_b) and d.id in ("d1", "d2", "d3", "d4")
    ),
    "q=string1_s:vemu+boolean1_b:true&fq=tags_ss:y+string2_s:vemu": lambda d: (
        (d.string1_s == "vemu" or d.boolean1_b)
        and ("y" in (d.tags_ss or []) or d.string2_s == "vemu")
    ),
    "q=text1_txt_en:nowhere": lambda d: False,
    "q=text1_txt_en:%22birun+sutak%22%7E2": lambda d: has_term_pair(
        d.text1_txt_en, "birun", "sutak", [-1, 1, 2, 3]
    ),
    "q=text1_txt_en:%22Birun+sutak%22%5E2+id:d1": lambda d: (
        has_term_pair(d.text1_txt_en, "birun", "sutak", [1]) or d.id == "d1"
    ),
    "fq=id:d1+sutak": lambda d: d.id == "d1"
    or has(d.text1_txt_en, "sutak")
    or has(d.text3_txt_en, "sutak"),
    "fq=string3_s:%221:x%22": lambda d: d.string3_s == "1:x",
}
# Logged query -> expected error if a server would reject it, otherwise None.
UNSUPPORTED_REQUESTS = {
    "q=id:d1&sort=id": "bad_sort",
    "q=colour_s:red": "unknown_field",
    "q=id:d1&fq=%7B!cache=false": "unclosed_settings",
    "q=NOT+birun": None,
    "q=[1+TO+9]": None,
    "q=text1_txt_en:%22birun+sutak": None,
    "q=text1_txt_en:(birun+AND+sutak)": None,
    "q=text1_txt_en:(birun+-sutak)": None,
    "q=id:d1+AND+id:d2": None,
    "q=text1_txt_en:bir*": None,
    "q=-string1_s:vemu": None,
    "q=id:d1+integer1_i:[1+TO+9]": None,
    "fq=integer1_i:[x+TO+9]": None,
}


def test_replay_hit_counts_match_full_scan(spark, frame, odd_dir):
    documents = read_table(spark, odd_dir, "indexed_docs")
    rows = documents.collect()
    counts = {
        query: sum(bool(predicate(row)) for row in rows)
        for query, predicate in SUPPORTED_REQUESTS.items()
    }
    expected = [
        (query, "ok", count, count == 0, None) for query, count in counts.items()
    ]
    for query, error in UNSUPPORTED_REQUESTS.items():
        expected.append((query, "error" if error else "unanswered", None, False, error))
    queries = frame(
        [(query,) for query in (*SUPPORTED_REQUESTS, *UNSUPPORTED_REQUESTS)],
        "query_text string",
    )
    assert_same_rows(replay_queries(queries, documents), expected)


def test_range_queries_with_shared_terms_have_exact_counts(
    spark, frame, odd_dir, as_if_huge
):
    documents = read_table(spark, odd_dir, "indexed_docs")
    base_query = "q=boolean1_b:true+text3_txt_en:sutak&fq=double1_d:*"
    matching_docs = [
        d
        for d in documents.collect()
        if (d.boolean1_b or has(d.text3_txt_en, "sutak")) and d.double1_d is not None
    ]
    bounds = [-(2**63), 4, 5, 9_000_000, 2**63 - 1]
    expected = {
        f"{base_query}&fq=long1_l:[{lo}+TO+{hi}]": sum(
            is_in_range(doc.long1_l, lo, hi) for doc in matching_docs
        )
        for lo in bounds
        for hi in bounds
    }
    results = replay_queries(
        frame([(query,) for query in expected], "query_text string"), documents
    )
    assert_same_rows(results.select("query_text", "num_found"), expected.items())


def test_every_corpus_query_gets_a_status(spark, data_dir):
    results = logs.logged_query_replay(spark, data_dir).collect()
    assert_same_rows(
        [row[:1] for row in results],
        logs.replay_corpus_build(spark, data_dir).select("query_text"),
    )
    assert all((row.num_found is None) == (row.status != "ok") for row in results)
    assert all((row.error is not None) == (row.status == "error") for row in results)
    assert sum(row.status == "ok" for row in results) > 0.85 * len(results)
    assert not [row for row in results if row.status == "unanswered"]
    assert any(row.num_found for row in results if "%22" in row.query_text)


def test_replay_plan_distributes_queries_randomly_across_running_hosts(spark, frame):
    queries = spark.range(3000).select(
        F.format_string("q=id:%04d", "id").alias("query_text")
    )
    instances = [("a", "running")] * 5 + [
        ("b", "running"),
        ("c", "running"),
        ("d", "stopped"),
        (None, "running"),
    ]
    plan = sorted(plan_replay(queries, frame(instances, INSTANCE_SCHEMA)).collect())

    order = [row.send_order for row in plan]
    assert (
        sorted(order) == list(range(1, 3001))
        and abs(statistics.correlation(order, sorted(order))) < 0.1
    )
    host_counts = Counter(row.host for row in plan)
    assert set(host_counts) == {"a", "b", "c"}
    assert_proportion(host_counts["a"], 3000, 1 / 3)
    assert plan[0].url == f"http://{plan[0].host}:8984/search/perf/select?q=id:0000"
    assert_same_rows(
        plan_replay(queries.repartition(3), frame(instances[::-1], INSTANCE_SCHEMA)),
        plan,
    )


def test_replay_plan_without_running_hosts_has_null_urls(frame):
    plan = plan_replay(
        frame([("q=a:b",)], "query_text string"),
        frame([("a", "stopped")], INSTANCE_SCHEMA),
    )
    assert_same_rows(plan, [("q=a:b", 1, None, None)])


def test_common_term_yields_one_join_key_across_term_combinations(frame):
    documents = frame(
        [(f"d{i}", f"cat w{i}") for i in range(50)], "id string, text1_txt_en string"
    )
    expected = {
        f"q=text1_txt_en:(cat+OR+w{n})&fq=text1_txt_en:(w{n}+OR+w{n + 1}+OR+dog)": 2
        for n in range(49)
    }
    with mock.patch.object(
        KeyedDocuments, "__new__", side_effect=KeyedDocuments.__new__
    ) as constructor_spy:
        results = replay_queries(
            frame([(query,) for query in expected], "query_text string"), documents
        )
    assert_same_rows(results.select("query_text", "num_found"), expected.items())
    assert constructor_spy.call_args.args[1].agg(F.max(F.size("keys"))).first()[0] == 3
