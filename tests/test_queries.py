"""Validate every query that has a SQL equivalent against its reference SQL."""

import inspect

import pytest

from loadstone.queries import all_queries
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in all_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
# Queries that switch execution strategy for large tables.
SIZE_AWARE_QUERIES = [
    "bm25_top_hits",
    "build_postings",
    "decayed_query_rates",
    "grouped_host_readings",
    "incremental_index_update",
    "latency_timers",
    "newest_hits",
    "parse_log_events",
    "pruned_top_hits",
    "query_run_comparison",
    "replay_corpus_build",
    "requests_in_flight",
    "session_renewals",
    "signal_boosts",
    "slow_request_conditions",
    "stem_overrides",
    "tokenize_with_elision",
    "upsert_documents",
    "workload_facets",
]
# Queries that inspect intermediate results and could fail when those are empty.
DATA_DRIVEN_QUERIES = [
    "analyzed_search_run",
    "collection_backup",
    "expire_time_partitions",
    "field_stats",
    "incremental_index_update",
    "indexing_throughput",
    "newest_hits",
    "pruned_top_hits",
    "recorded_load_run",
    "related_documents",
    "replay_corpus_build",
    "resume_interrupted_load",
    "search_workload_run",
    "signal_boosts",
    "signals_aggregation",
    "slow_request_conditions",
    "sorted_bulk_load",
    "stream_alerts",
    "stream_closed_sessions",
    "stream_live_dashboard",
    "stream_log_indexing",
    "stream_searchable_index",
    "stream_timer_report",
    "stream_to_endpoint",
    "zoom_level_series",
]


def check(spark, name, input_dir):
    query, reference_sql = QUERIES_WITH_SQL[name]
    result_df = query(spark, input_dir)
    plan = get_physical_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
    assert_matches_sql(result_df, reference_sql, input_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_data(spark, data_dir, name):
    check(spark, name, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, odd_dir, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize("name", SIZE_AWARE_QUERIES)
def test_matches_sql_with_large_table_strategy(spark, odd_dir, as_if_huge, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize("name", DATA_DRIVEN_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)
