"""End-to-end CLI tests against files on disk. All logs and documents are synthetic."""

import gzip
from datetime import datetime

import pytest

from loadstone.cli import build_parser, main
from loadstone.commands import COMMANDS
from loadstone.plans.indexing import InvertedIndex
from loadstone.queries import measurements, streams
from loadstone.sources.collection import Collection
from loadstone.sources.endpoints import rehearsal_endpoint
from loadstone.sources.indexer_format import Ledger
from loadstone.sources.table import Table
from loadstone.sources.text_files import read_text
from loadstone.streaming.logs import CentralLog, ReplayCorpus
from loadstone.streaming.monitoring import Alerts
from loadstone.streaming.query_runs import ClientSessions
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_tables import make_document_line, make_request_log_line


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command and assert its exit code, expanding ``@`` to the test's temporary directory."""

    def run_command(command, exit_code=0):
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
            == exit_code
        )

    return run_command


@pytest.fixture
def write(tmp_path):
    def write_file(name, lines):
        content = "".join(f"{line}\n" for line in lines).encode()
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )

    return write_file


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name, table_cls=Table: table_cls(spark, str(tmp_path / name)).read()


@pytest.mark.parametrize("name", COMMANDS)
def test_help_prints_usage(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert f"usage: loadstone {name}" in capsys.readouterr().out


def test_generate_load_backup_restore_round_trip(spark, run, write, stored, tmp_path):
    write("keys/bases.txt", ["a", "", "b"])
    write("conf/fields.spec", ["integer1_i i:1:2:u:0", "text1_txt_en s:1:9:z:0 5"])
    write("conf/words.txt", ["one", "two"])
    run("generate @keys @conf @docs --keys-per-base 3 --docs-per-key 4 --seed 1")
    run("copy @docs @copy --files 2")
    run("load @copy @perf --batch-size 5 --writers 2")
    loaded = stored("perf", Collection).collect()
    assert len(loaded) == 24

    run("backup @perf @backup")
    run("backup @perf @backup", exit_code=1)
    run("delete @perf --where integer1_i=0")
    assert_same_rows(
        stored("perf", Collection), [row for row in loaded if row.integer1_i == 1]
    )
    run("restore @backup @perf")
    run("export @perf @export")
    exported, generated = (
        read_text(spark, str(tmp_path / name)).collect() for name in ("export", "docs")
    )
    assert_same_rows(
        [row.line.split("\t")[:-1] for row in exported],
        [row.line.split("\t")[:-1] for row in generated],
    )


def test_runs_generated_workload(run, write, stored):
    write("docs/a.tsv", [make_document_line(id=f"d{i}") for i in range(3)])
    run("load-periods @docs @perf --days 7")
    run("generate-workload @perf @requests --requests 40")
    run("run-workload @requests @perf @results")
    hit_counts = stored("results/hit_counts").collect()
    assert len(hit_counts) == 40 and {row.num_found for row in hit_counts} == {0, 3}
    assert not stored("results/pages").where("score > 0 AND long1_l = -3").isEmpty()

    write("conf/stopwords_en.txt", ["unused"])
    run("run-analyzed @requests @perf @conf @analyzed")
    assert_same_rows(stored("analyzed/pages"), stored("results/pages"))


def test_mines_replays_and_analyzes_server_logs(spark, run, write, stored, tmp_path):
    write(
        "logs/n0/8984/search.log",
        [make_request_log_line("q=string1_s:vemu^2"), "java.lang.Exception"],
    )
    write(
        "logs/n0/8985/search.1.log.gz",
        [
            make_request_log_line("q=string1_s:é"),
            make_request_log_line("q=string1_s:vemu^2"),
        ],
    )
    write("logs/n1/8984/search.log", ["", "java.lang.Exception"])
    write("logs/n1/8984/search.log.1", [make_request_log_line("q=ignored")])
    run("mine-queries @logs @corpus")
    corpus = sorted(
        row.line for row in read_text(spark, str(tmp_path / "corpus")).collect()
    )
    assert corpus == [
        "0 [perf_ path=/select params={q=string1_s:vemu%5E2}",
        "1 [perf_ path=/select params={q=string1_s:é}",
    ]
    run("mine-queries @absent @nothing", exit_code=1)
    run("mine-queries @logs @nothing --collection other", exit_code=1)

    write("docs/a.tsv", [make_document_line()])
    run("load-resumably @docs @perf")
    run("--save @hits replay @corpus @perf")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "hits")).select("num_found"), [(1,), (0,)]
    )
    run("grep @logs Exce.tion --host n1 --port 8984 --output @found")
    assert_same_rows(stored("found"), [("n1", 8984, 2, "java.lang.Exception")])
    run("query-costs @logs --output @costs")
    assert_same_rows(
        stored("costs"), [("perf", "string1_s", "", 3, 0, 3702, 1234, 1234.0)]
    )


def test_streaming_text_files_preserves_line_numbers(run, write, stored):
    write("docs/b.tsv", ["", make_document_line(string1_s="current")])
    run("stream-documents @docs @perf")
    write(
        "docs/a.tsv",
        [make_document_line(string1_s="late"), make_document_line(id="other")],
    )
    run("stream-documents @docs @perf")
    documents_df = stored("perf", Collection).select(
        "id", "file_name", "line_no", "string1_s"
    )
    assert_same_rows(
        documents_df, [("a", "b.tsv", 2, "current"), ("other", "a.tsv", 2, "vemu")]
    )

    write(
        "logs/n0/8984/search.1.log",
        [
            make_request_log_line("q=a:b"),
            "2024-01-02 03:04:05,006 [main] WARN  core - slow",
        ],
    )
    run("stream-logs problems @logs @central")
    run("stream-logs corpus @logs @corpus")
    assert_same_rows(
        stored("central", CentralLog).select("host", "port", "line_no", "message"),
        [("n0", 8984, 2, "slow")],
    )
    assert_same_rows(stored("corpus", ReplayCorpus), [("q=a:b", 1, 1)])


def test_dashboard_refresh_overwrites_previous_output(run, stored, odd_dir):
    run(f"refresh-dashboard {odd_dir}/monitor_events.parquet @board")
    assert not any(
        stored(f"board/{name}").isEmpty() for name in ("series", "warnings", "events")
    )
    run(
        f"refresh-dashboard {odd_dir}/monitor_events.parquet @board --start 2024-03-10T01:00 --end 2024-03-10T01:30"
    )
    for name, time_col in {
        "series": "bucket_start",
        "warnings": "event_timestamp",
        "events": "event_timestamp",
    }.items():
        assert_same_rows(
            stored(f"board/{name}").select(time_col).distinct(),
            [(datetime(2024, 3, 10, 1, 30),)],
        )


def test_report_applies_thresholds_and_appends_slow_requests(run, stored, odd_dir):
    def count_slow_requests(options):
        run(f"report {odd_dir}/query_samples.parquet @test {options}")
        return sum(row.slow for row in stored("test/report").collect())

    default_count = count_slow_requests("")
    strict_count = count_slow_requests("--slow-ms 0 --slow-replay-ms 0")
    assert (
        0 < default_count < strict_count
        and stored("test/slow").count() == default_count + strict_count
    )


def test_list_machines_filters_by_user_and_computes_uptime(
    spark, run, odd_dir, tmp_path
):
    run(
        f"--save @listing list-machines {odd_dir}/cloud_instances.parquet --user u --at 2024-01-10T14:00:10"
    )
    machines = spark.read.parquet(str(tmp_path / "listing")).collect()
    assert {row.username for row in machines} == {"u"} and min(
        row.uptime_s for row in machines
    ) == 9


def test_direct_load_is_compatible_with_other_commands(
    spark, run, write, stored, tmp_path, capsys
):
    write(
        "docs/a.tsv",
        [
            make_document_line(),
            make_document_line(),
            make_document_line(integer1_i="x"),
        ],
    )
    run("check @docs @good @bad")
    assert (stored("good").count(), stored("bad").count()) == (2, 1)
    run("load-direct @docs @direct")
    run("reshard @direct @perf --shards 2")
    run("merge @docs @perf")
    run("pack @perf @payloads --payload-format csv")
    assert sum(row.n_docs for row in stored("payloads").collect()) == 4
    run("build-index @perf @index")
    assert_same_rows(
        InvertedIndex(spark, f"{tmp_path}/index").terms(["string1_s"]),
        [("string1_s", "vemu", 4)],
    )
    run("expire @perf", exit_code=1)
    run("throughput @perf")
    run("unused @perf")
    captured = capsys.readouterr()
    assert (
        "docs_per_sec" in captured.out
        and captured.out.count("/data/write=") == 1
        and "split by time" in captured.err
    )


def test_downstream_jobs_preserve_direct_load_fields(run, write, stored):
    write("docs/a.tsv", [make_document_line(), make_document_line(integer1_i="7")])
    write(
        "more/a.tsv", [make_document_line(id="merged", integer1_i="2", string1_s="s2")]
    )
    write("late/a.tsv", [make_document_line(id="upserted", integer1_i="3")])
    run("load-direct @docs @perf")
    run("merge @more @perf")
    run("delete @perf --where integer1_i=7")
    run("load-resumably @late @perf")
    run("compact @perf")
    run("reshard @perf @perf --shards 2")
    fields_df = stored("perf", Collection).select(
        "source_id", "integer1_i", "string1_s", "fields.integer1_i"
    )
    assert_same_rows(
        fields_df,
        [("a", 1, "vemu", "1"), (None, 2, "s2", None), (None, 3, "vemu", None)],
    )


@pytest.mark.parametrize(
    "line",
    [
        *(
            f"{name} @docs @out --endpoints"
            for name in ("load", "load-periods", "load-signals", "load-resumably")
        ),
        "stream-documents @docs @out --max-bytes 1 --endpoints",
        "send-recorded @docs @out",
    ],
)
def test_load_commands_send_to_endpoints_and_record_requests(
    run, write, stored, monkeypatch, line
):
    def accept_only_csv(request):
        if (
            request.payload_format.content_type != "text/csv"
            or not request.payload.startswith("a,1,")
        ):
            raise ValueError(request.payload)

    monkeypatch.setattr("loadstone.commands.post_over_http", accept_only_csv)
    write("docs/a.tsv", [make_document_line()])
    run(f"{line} http://indexer.example --payload-format csv")
    requests_df = stored("out/requests").select("endpoint_url", "n_docs", "reply")
    assert_same_rows(requests_df, [("http://indexer.example", 1, "ok")])


def test_runs_predefined_queries_by_name(run, odd_dir, capsys):
    run(f"query cluster_stats {odd_dir}")
    run(f"query no_such_query {odd_dir}", exit_code=1)
    captured = capsys.readouterr()
    assert "n0:8984_node" in captured.out and "cluster_stats" in captured.err


def test_send_load_signals_and_benchmark_accept_synthetic_documents(
    spark, run, write, stored, tmp_path, monkeypatch
):
    monkeypatch.setattr("loadstone.commands.post_over_http", rehearsal_endpoint)
    write("keys/prefixes.txt", ["a", "a"])
    write("conf/fields.spec", ["integer1_i i:1:9:u:0"])
    run("index-synthetic @keys @conf @perf --writers 2 --docs-per-writer 3")
    run("export @perf @docs")
    run("send @docs @ledger http://indexer.example --retry-wait 0")
    assert [row.outcome for row in stored("ledger").collect()] == ["indexed"] * 6
    run("load-signals @docs @signals --aggregate")
    assert_same_rows(stored("signals_aggr").select("signals"), [(6,)])
    run("--save @report benchmark @docs @runs --no-direct --no-partitioned")
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert_same_rows(
        report_df.select("variant", "documents"), [("plain", 6), ("scripted", 6)]
    )


def test_commands_on_parquet_inputs(run, write, stored, odd_dir):
    write("logs/search.log", [make_request_log_line("q=a:b")])
    run(f"plan-replay @logs {odd_dir}/cloud_instances.parquet @plan")
    assert stored("plan").first().url.endswith("/search/perf/select?q=a:b")
    run(f"stream-events alerts {odd_dir}/monitor_events.* @alerts")
    assert_matches_sql(stored("alerts", Alerts), streams.STREAM_ALERTS_SQL, odd_dir)
    run(f"stream-samples sessions {odd_dir}/query_samples.* @sessions")
    assert_matches_sql(
        stored("sessions", ClientSessions), streams.STREAM_CLIENT_SESSIONS_SQL, odd_dir
    )


def test_boosts_are_weighted_by_signal_type_and_age(run, frame, stored, tmp_path):
    now = datetime(2024, 1, 31)
    month_ago = datetime(2024, 1, 1)
    next_year = datetime(2025, 1, 1)
    signals = [(1, now, "click", "Two  words", "a")] * 2 + [
        (2, month_ago, "View", "two words ", "a")
    ]
    signals += [
        (3, month_ago, "bookmark", "two words", "b"),
        (4, now, "view", "two words", "c"),
    ]
    signals += [
        (5, next_year, "bookmark", "two words", "c"),
        (6, now, "bookmark", "two words", "gone"),
    ]
    schema = "signal_id long, signal_at timestamp_ntz, signal_type string, query_text string, doc_id string"
    frame(signals, schema).write.parquet(f"{tmp_path}/signals")
    frame([("a",), ("b",), ("c",)], "id string").write.parquet(f"{tmp_path}/docs")
    run("learn-boosts @signals @docs --output @boosts --now 2024-01-31 --per-query 2")
    assert_same_rows(
        stored("boosts"),
        [("two words", "b", 1, 1.5, 1), ("two words", "a", 2, 1.125, 2)],
    )


def test_index_reflects_collection_upserts_and_deletes(
    spark, run, write, stored, tmp_path, capsys
):
    write(
        "docs/a.tsv",
        [make_document_line(id=doc_id, string1_s="old") for doc_id in "abc"],
    )
    write(
        "more/b.tsv",
        [make_document_line(id=doc_id, string1_s="new") for doc_id in "cd"],
    )
    run("load @docs @perf")
    run("build-index @perf @index")
    run("update-index @perf @index --folder @more --delete-where id='a'")
    run("compact-index @index")
    assert capsys.readouterr().out.count("/index/parts/") == 3
    postings_df = (
        InvertedIndex(spark, str(tmp_path / "index"))
        .read(["string1_s"])
        .select("id", "term", "doc_freq")
    )
    assert_same_rows(postings_df, [("b", "old", 1), ("c", "new", 2), ("d", "new", 2)])
    run("generate-lookalike @perf @like 50 --seed 3")
    assert_same_rows(
        stored("like").select("string1_s").distinct(), [("old",), ("new",)]
    )


def test_commands_for_tables_dashboards_and_comparisons(
    spark, run, stored, odd_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("loadstone.commands.post_over_http", lambda request: None)
    run(
        f"send-table {odd_dir}/indexed_docs.parquet @ledger made-up-url --payload-format csv"
    )
    assert "'docs_failed': 0" in capsys.readouterr().out
    run(f"compare-runs {odd_dir}/query_samples.parquet @ratios")
    assert stored("ratios").columns[-3:] == ["median_ms", "baseline_ms", "ratio"]
    spark.read.parquet(f"{odd_dir}/monitor_events.parquet").write.parquet(
        str(tmp_path / "events")
    )
    run("stream-dashboard @events @live --once")
    run("--save @shown show-dashboard @live")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "shown")),
        streams.STREAM_LIVE_DASHBOARD_SQL,
        odd_dir,
    )
    run("stream-events alerts @events @alerts")
    run("--save @raised show-live alerts @alerts")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "raised")), streams.STREAM_ALERTS_SQL, odd_dir
    )


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("explain-slow", measurements.SLOW_REQUEST_CONDITIONS_SQL),
        ("run-hosts", measurements.RUN_HOST_CONDITIONS_SQL),
    ],
    ids=["requests", "runs"],
)
def test_commands_for_host_conditions(spark, run, odd_dir, tmp_path, name, statement):
    run(
        f"--save @shown {name} {odd_dir}/query_samples.parquet {odd_dir}/monitor_events.parquet"
    )
    assert_matches_sql(spark.read.parquet(str(tmp_path / "shown")), statement, odd_dir)


def test_send_stream_and_show_timers_commands(
    spark, run, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("loadstone.commands.post_over_http", lambda request: None)
    spark.range(0, 30, 1, 1).write.parquet(str(tmp_path / "inbox"))
    run("send-stream @inbox @ledger made-up-url")
    assert [
        entry["docs_indexed"] for entry in Ledger(str(tmp_path / "ledger")).writes()
    ] == [30]
    spark.read.parquet(f"{odd_dir}/query_samples.parquet").write.parquet(
        str(tmp_path / "samples")
    )
    run("stream-samples timers @samples @timers")
    run("--save @shown show-timers @timers")
    latest_minute_sql = f"SELECT * FROM ({streams.STREAM_TIMER_REPORT_SQL}) QUALIFY minute_start = max(minute_start) OVER ()"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "shown")), latest_minute_sql, odd_dir
    )
