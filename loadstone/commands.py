"""Job entry points that take paths and plain values. ``cli`` exposes each one as a subcommand."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.common.files import qualified_uri
from loadstone.operators import (
    host_conditions,
    instances,
    log_events,
    measurements,
    monitoring,
    query_mining,
)
from loadstone.operators.batch_tasks import Delivery
from loadstone.operators.delivery_reports import compute_load_counters
from loadstone.operators.replay import replay_queries
from loadstone.operators.request_generation import generate_requests
from loadstone.operators.signals import (
    BOOSTS_PER_QUERY,
    HALF_LIFE_DAYS,
    compute_document_boosts,
)
from loadstone.operators.stages import tag_with_source
from loadstone.plans import (
    dashboard,
    document_files,
    incremental,
    indexing,
    loads,
    maintenance,
    query_runs,
    searching,
    synthetic,
)
from loadstone.queries import all_queries
from loadstone.schema import (
    DEFAULT_SEED,
    EVENT_SCHEMA,
    INGEST_TIME_FIELD,
    SAMPLE_SCHEMA,
)
from loadstone.sources import text_files
from loadstone.sources.collection import DEFAULT_SHARDS, Collection, Periods
from loadstone.sources.endpoints import post_over_http
from loadstone.sources.indexer_format import Ledger
from loadstone.sources.table import Table
from loadstone.streaming.documents import DocumentDelivery, SearchableDelivery
from loadstone.streaming.logs import CentralLog, ReplayCorpus
from loadstone.streaming.monitoring import (
    REFRESH_INTERVAL,
    Alerts,
    HostSeries,
    LiveDashboard,
    SlidingLoad,
)
from loadstone.streaming.query_runs import (
    ClientSessions,
    ClosedSessions,
    QueryRates,
    TimerReport,
)

COMMANDS: dict[str, Callable] = {}
LIVE_TABLES = {
    "corpus": ReplayCorpus,
    "problems": CentralLog,
    "series": HostSeries,
    "sliding-load": SlidingLoad,
    "alerts": Alerts,
    "rates": QueryRates,
    "timers": TimerReport,
    "sessions": ClientSessions,
    "closed-sessions": ClosedSessions,
}

PayloadFormat = Literal["json", "csv"]


def command(function: Callable) -> Callable:
    """Register a function as a command under its own name, replacing underscores with hyphens."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _rows(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as a collection, a Loadstone table or plain Parquet."""
    table = Table(spark, path)
    if not table.exists():
        return spark.read.parquet(path)
    return (
        Collection(spark, path).read()
        if "shards" in table.head().properties
        else table.read()
    )


def _save_result(result_df: DataFrame, output: str | None) -> DataFrame:
    """Return the result, first writing it to the ``output`` table if one is given."""
    if output is None:
        return result_df
    table = Table(result_df.sparkSession, output)
    table.replace(result_df)
    return table.read()


def _parquet_stream(
    spark: SparkSession, folder: str, schema: str, max_bytes: int | None
) -> DataFrame:
    return (
        text_files.build_stream_reader(spark, max_bytes).schema(schema).parquet(folder)
    )


def _delivery(batch_size: int, endpoints: Sequence[str], **settings) -> Delivery:
    if endpoints:
        return Delivery(batch_size, post_over_http, tuple(endpoints), **settings)
    return Delivery(batch_size, **settings)


@command
def generate(
    spark: SparkSession,
    key_bases: str,
    conf: str,
    output: str,
    keys_per_base: int = synthetic.KEYS_PER_BASE,
    docs_per_key: int = synthetic.DOCS_PER_KEY,
    seed: int = DEFAULT_SEED,
) -> None:
    """Write synthetic document files from a folder of key bases and a configuration folder."""
    key_bases_df = text_files.read_key_bases(spark, key_bases)
    conf_lines = text_files.read_lines(spark, conf)
    synthetic.write_dataset(
        key_bases_df, conf_lines, output, keys_per_base, docs_per_key, seed
    )


@command
def generate_lookalike(
    spark: SparkSession,
    collection: str,
    output: str,
    count: int,
    seed: int = DEFAULT_SEED,
) -> None:
    """Write ``count`` synthetic documents that match a collection's value, text length and word distributions."""
    synthetic.write_lookalike(
        _rows(spark, collection).drop(INGEST_TIME_FIELD),
        Table(spark, output),
        count,
        seed,
    )


@command
def index_synthetic(
    spark: SparkSession,
    prefixes: str,
    conf: str,
    collection: str,
    writers: int = synthetic.WRITERS_PER_PREFIX,
    docs_per_writer: int = synthetic.DOCS_PER_WRITER,
    batch_size: int = 10,
    seed: int = DEFAULT_SEED,
    payload_format: PayloadFormat = "json",
    endpoints: Sequence[str] = (),
) -> None:
    """Load synthetic documents into a collection without writing intermediate files."""
    prefixes_df = text_files.read_key_bases(spark, prefixes)
    conf_lines = text_files.read_lines(spark, conf)
    target = Collection.open_or_create(spark, collection)
    delivery_config = _delivery(batch_size, endpoints, payload_format=payload_format)
    synthetic.index_synthetic(
        prefixes_df, conf_lines, target, writers, docs_per_writer, delivery_config, seed
    )


@command
def load(
    spark: SparkSession,
    folder: str,
    collection: str,
    batch_size: int = Delivery.batch_size,
    writers: int = loads.DEFAULT_WRITERS,
    tag_source: bool = False,
    payload_format: PayloadFormat = "json",
    endpoints: Sequence[str] = (),
) -> loads.LoadReport:
    """Truncate a collection and load document files into it in timestamp order."""
    lines = text_files.read_lines(spark, folder)
    target = Collection.open_or_create(spark, collection)
    stages = [tag_with_source] if tag_source else []
    delivery_config = _delivery(batch_size, endpoints, payload_format=payload_format)
    return loads.load_sorted(lines, target, delivery_config, writers, stages)


@command
def load_direct(
    spark: SparkSession,
    folder: str,
    collection: str,
    batch_size: int = Delivery.batch_size,
    seed: int = DEFAULT_SEED,
    endpoints: Sequence[str] = (),
) -> loads.LoadReport:
    """Truncate a collection and load each input line as a separate document."""
    lines = text_files.read_lines(spark, folder)
    target = Collection.open_or_create(spark, collection)
    return loads.load_direct(lines, target, _delivery(batch_size, endpoints), seed)


@command
def load_periods(
    spark: SparkSession,
    folder: str,
    collection: str,
    time_field: str = Periods.field,
    days: int = Periods.days,
    max_active: int = Periods.max_active,
    delete_expired: bool = False,
    batch_size: int = loads.LARGE_BATCHES.batch_size,
    payload_format: PayloadFormat = "json",
    endpoints: Sequence[str] = (),
) -> loads.LoadReport:
    """Load document files into a time-partitioned collection, replacing its contents."""
    lines = text_files.read_lines(spark, folder)
    partitioning = Periods(time_field, days, max_active, delete_expired)
    delivery_config = _delivery(batch_size, endpoints, payload_format=payload_format)
    return loads.load_by_period(
        lines,
        Collection.create(spark, collection, periods=partitioning),
        delivery_config,
    )


@command
def load_signals(
    spark: SparkSession,
    folder: str,
    collection: str,
    aggregate: bool = False,
    batch_size: int = loads.LARGE_BATCHES.batch_size,
    payload_format: PayloadFormat = "json",
    endpoints: Sequence[str] = (),
) -> None:
    """Reload a signals collection and optionally roll it up into the corresponding aggregate collection."""
    delivery_config = _delivery(batch_size, endpoints, payload_format=payload_format)
    signals = loads.load_signals(
        text_files.read_lines(spark, folder), collection, delivery_config
    )
    if aggregate:
        loads.aggregate_signals(signals)


@command
def learn_boosts(
    spark: SparkSession,
    signals: str,
    collection: str,
    output: str | None = None,
    now: datetime | None = None,
    per_query: int = BOOSTS_PER_QUERY,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Compute boosts for the documents that users selected most for each query in a signals table."""
    signals_df = _rows(spark, signals)
    docs_df = _rows(spark, collection)
    return _save_result(
        compute_document_boosts(
            signals_df, docs_df, now or datetime.now(UTC), per_query, half_life_days
        ),
        output,
    )


@command
def load_resumably(
    spark: SparkSession,
    folder: str,
    collection: str,
    batch_size: int = Delivery.batch_size,
    steps: int = incremental.DEFAULT_STEPS,
    payload_format: PayloadFormat = "json",
    endpoints: Sequence[str] = (),
) -> None:
    """Incrementally load document files not yet in the collection's ledger. Safe to interrupt and rerun."""
    lines = text_files.read_lines(spark, folder)
    target = Collection.open_or_create(spark, collection)
    incremental.load_resumably(
        lines,
        target,
        _delivery(batch_size, endpoints, payload_format=payload_format),
        steps,
    )


@command
def merge(spark: SparkSession, folder: str, collection: str) -> DataFrame:
    """Upsert document files into a collection and count the inserted and replaced documents."""
    changes_df = incremental.merge_lines(
        text_files.read_lines(spark, folder), Collection(spark, collection)
    )
    return changes_df.groupBy("action").count()


@command
def benchmark(
    spark: SparkSession,
    folder: str,
    output: str,
    direct: bool = True,
    partitioned: bool = True,
    batch_size: int = loads.LARGE_BATCHES.batch_size,
    endpoints: Sequence[str] = (),
) -> DataFrame:
    """Load document files using up to four strategies and report the throughput of each."""
    enabled = {"direct": direct, "partitioned": partitioned}
    variants = [
        variant for variant in loads.BENCHMARK_VARIANTS if enabled.get(variant, True)
    ]
    lines = text_files.read_lines(spark, folder)
    return loads.run_index_benchmark(
        lines, output, variants, _delivery(batch_size, endpoints)
    )


@command
def check(
    spark: SparkSession, folder: str, accepted: str, quarantine: str
) -> dict[str, int]:
    """Strictly validate document files and write valid and invalid lines to separate tables."""
    lines = text_files.read_lines(spark, folder)
    return document_files.quarantine_lines(
        lines, Table(spark, accepted), Table(spark, quarantine)
    )


@command
def send(
    spark: SparkSession,
    folder: str,
    ledger: str,
    endpoints: Sequence[str],
    batch_size: int = 100,
    timeout: float = Delivery.timeout,
    retry_wait: float = Delivery.retry_wait,
) -> dict[str, int]:
    """POST the lines of document files to indexing endpoints, and record each line's outcome."""
    delivery_config = _delivery(
        batch_size, endpoints, timeout=timeout, retry_wait=retry_wait
    )
    return document_files.send_lines(
        text_files.read_lines(spark, folder), Table(spark, ledger), delivery_config
    )


@command
def send_recorded(
    spark: SparkSession,
    folder: str,
    output: str,
    endpoints: Sequence[str],
    batch_size: int = 100,
    payload_format: PayloadFormat = "json",
    timeout: float = Delivery.timeout,
    retry_wait: float = Delivery.retry_wait,
) -> DataFrame:
    """POST document files to indexing endpoints, record every request, and report the run's counters."""
    settings = {
        "payload_format": payload_format,
        "timeout": timeout,
        "retry_wait": retry_wait,
        "retry_alone": False,
    }
    delivery_config = _delivery(batch_size, endpoints, **settings)
    return compute_load_counters(
        document_files.send_recorded(
            text_files.read_lines(spark, folder), output, delivery_config
        )
    )


@command
def send_table(
    spark: SparkSession,
    table: str,
    ledger: str,
    endpoints: Sequence[str],
    batch_size: int = Delivery.batch_size,
    payload_format: PayloadFormat = "json",
) -> dict[str, int]:
    """POST the rows of any table to indexing endpoints, and count the documents processed, indexed and failed."""
    delivery_config = _delivery(batch_size, endpoints, payload_format=payload_format)
    return document_files.send_table(
        _rows(spark, table).drop("shard"),
        Ledger(qualified_uri(spark, ledger)),
        delivery_config,
    )


@command
def send_stream(
    spark: SparkSession,
    folder: str,
    ledger: str,
    endpoints: Sequence[str],
    every: str | None = None,
    max_bytes: int | None = None,
    batch_size: int = Delivery.batch_size,
    payload_format: PayloadFormat = "json",
) -> None:
    """POST rows from Parquet files as they arrive in a folder. The schema is inferred from the existing files."""
    stream_df = _parquet_stream(
        spark, folder, spark.read.parquet(folder).schema.toDDL(), max_bytes
    )
    delivery_config = _delivery(batch_size, endpoints, payload_format=payload_format)
    document_files.send_stream(
        stream_df, Ledger(qualified_uri(spark, ledger)), delivery_config, every
    ).awaitTermination()


@command
def pack(
    spark: SparkSession,
    collection: str,
    output: str,
    payload_format: PayloadFormat = "json",
    batch_size: int = 100,
) -> None:
    """Serialize a collection's documents into one payload per batch."""
    docs_df = _rows(spark, collection).drop("shard", "fields")
    document_files.store_payloads(
        docs_df, Table(spark, output), payload_format, batch_size
    )


@command
def export(spark: SparkSession, collection: str, output: str) -> None:
    """Export a collection as document files."""
    document_files.export_documents(_rows(spark, collection), output)


@command
def copy(
    spark: SparkSession,
    folder: str,
    output: str,
    files: int = document_files.DEFAULT_COPY_FILES,
) -> None:
    """Copy a folder of text files, repartitioning it into the given number of evenly sized files."""
    document_files.copy_lines(text_files.read_text(spark, folder), output, files)


@command
def delete(spark: SparkSession, collection: str, where: str | None = None) -> None:
    """Delete the documents matching a Spark SQL predicate, or all documents if none is given."""
    maintenance.delete_where(
        Collection(spark, collection), None if where is None else F.expr(where)
    )


@command
def reshard(
    spark: SparkSession, collection: str, output: str, shards: int = DEFAULT_SHARDS
) -> None:
    """Rewrite a collection with a different number of shards."""
    maintenance.reshard(
        _rows(spark, collection), output, shards, Collection(spark, collection).periods
    )


@command
def compact(spark: SparkSession, collection: str) -> None:
    """Compact the small files that streaming and resumable loads leave in a collection."""
    maintenance.compact(Collection(spark, collection))


@command
def expire(spark: SparkSession, collection: str) -> list[str]:
    """Apply a time-partitioned collection's retention policy and list the dropped partitions."""
    return Collection(spark, collection).expire()


@command
def unused(spark: SparkSession, table: str) -> str:
    """List the data folders and files that a table or collection no longer references."""
    return "\n".join(Table(spark, table).unused_folders())


@command
def backup(spark: SparkSession, collection: str, folder: str) -> None:
    """Back up a collection to a new folder."""
    source = Collection(spark, collection)
    maintenance.write_backup(source.read(), folder, source.shards)


@command
def restore(spark: SparkSession, folder: str, collection: str) -> None:
    """Restore a backup into a collection with the same shard layout."""
    maintenance.restore(folder, Collection(spark, collection))


@command
def throughput(spark: SparkSession, collection: str) -> DataFrame:
    """Estimate a collection's ingestion throughput in documents per second."""
    return measurements.compute_throughput_by_shard(_rows(spark, collection))


@command
def build_index(spark: SparkSession, collection: str, output: str) -> None:
    """Build a collection's inverted index."""
    indexing.InvertedIndex(spark, output).build(_rows(spark, collection))


@command
def update_index(
    spark: SparkSession,
    collection: str,
    index: str,
    folder: str | None = None,
    delete_where: str | None = None,
    conf: str | None = None,
    lang: str = "en",
) -> None:
    """Upsert a ``folder`` of document files into a collection and its index, then delete rows matching a SQL predicate.

    If the index was built with analyzer word lists, pass the same ``conf`` again.
    """
    target = Collection(spark, collection)
    inverted_index = indexing.InvertedIndex(spark, index)
    if conf:
        inverted_index = indexing.AnalyzedIndex(
            spark, index, text_files.read_lines(spark, conf), lang
        )
    if folder:
        indexing.merge_and_index(
            text_files.read_lines(spark, folder), target, inverted_index
        )
    if delete_where:
        indexing.delete_and_index(F.expr(delete_where), target, inverted_index)


@command
def compact_index(spark: SparkSession, index: str) -> str:
    """Compact an index's updates into a single segment and list the folders it no longer references."""
    inverted_index = indexing.InvertedIndex(spark, index)
    inverted_index.compact()
    return "\n".join(inverted_index.unused_folders())


@command
def generate_workload(
    spark: SparkSession,
    collection: str,
    output: str,
    requests: int = 50_000,
    seed: int = DEFAULT_SEED,
) -> None:
    """Generate random search requests for a collection."""
    Table(spark, output).replace(
        generate_requests(_rows(spark, collection), requests, seed)
    )


@command
def run_workload(
    spark: SparkSession,
    requests: str,
    collection: str,
    output: str,
    index: str | None = None,
) -> None:
    """Run a table of search requests and write result pages, hit counts and facets. Uses ``index`` if given."""
    inverted_index = index and indexing.InvertedIndex(spark, index)
    searching.run_workload(
        _rows(spark, requests), _rows(spark, collection), output, index=inverted_index
    )


@command
def run_analyzed(
    spark: SparkSession,
    requests: str,
    collection: str,
    conf: str,
    output: str,
    lang: str = "en",
) -> None:
    """Index a collection with the stop words, synonyms and stems in ``conf``, then run requests against that index."""
    docs_df = _rows(spark, collection)
    index = indexing.AnalyzedIndex(
        spark, f"{output}/index", text_files.read_lines(spark, conf), lang
    )
    index.build(docs_df)
    searching.run_workload(_rows(spark, requests), docs_df, output, index=index)


@command
def mine_queries(
    spark: SparkSession,
    logs: str,
    output: str,
    collection: str = query_mining.DEFAULT_COLLECTION,
) -> None:
    """Extract a corpus of queries to replay from a folder of server logs."""
    lines = text_files.read_text(spark, logs, query_mining.QUERY_LOG_GLOB)
    if query_runs.write_replay_corpus(lines, output, collection).isEmpty():
        raise ValueError(f"the logs in {logs} hold no queries of {collection}")


@command
def plan_replay(
    spark: SparkSession,
    logs: str,
    machines: str,
    output: str,
    collection: str = query_mining.DEFAULT_COLLECTION,
    seed: int = DEFAULT_SEED,
) -> None:
    """Randomize the order of the queries in a folder of server logs and assign each a running machine and a URL."""
    lines = text_files.read_text(spark, logs, query_mining.QUERY_LOG_GLOB)
    query_runs.write_replay_plan(
        lines, _rows(spark, machines), Table(spark, output), collection, seed
    )


@command
def replay(
    spark: SparkSession,
    corpus: str,
    collection: str,
    name: str = query_mining.DEFAULT_COLLECTION,
    output: str | None = None,
) -> DataFrame:
    """Replay the corpus queries logged for collection ``name`` against a stored collection and count the hits."""
    queries_df = (
        query_mining.extract_queries(text_files.read_text(spark, corpus), name)
        .select("query_text")
        .distinct()
    )
    return _save_result(replay_queries(queries_df, _rows(spark, collection)), output)


@command
def query_costs(spark: SparkSession, logs: str, output: str | None = None) -> DataFrame:
    """Rank the search types in a folder of server logs by total query time."""
    costs_df = query_mining.summarize_search_costs(
        text_files.read_text(spark, logs, query_mining.QUERY_LOG_GLOB)
    )
    return _save_result(costs_df, output).orderBy(F.desc("total_qtime_ms"))


@command
def grep(
    spark: SparkSession,
    logs: str,
    pattern: str,
    host: str | None = None,
    port: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Search each node's current log under ``<logs>/<host>/<port>`` for a regular expression."""
    lines = text_files.read_node_logs(spark, logs, log_events.CURRENT_LOG_FILE, host)
    return _save_result(log_events.grep(lines, pattern, host, port), output)


@command
def report(
    spark: SparkSession,
    samples: str,
    output: str,
    slow_ms: int = measurements.SlowThresholds.random_ms,
    slow_replay_ms: int = measurements.SlowThresholds.replay_ms,
) -> DataFrame:
    """Finalize a query test: append to its auxiliary logs and write its report."""
    thresholds = measurements.SlowThresholds(slow_ms, slow_replay_ms)
    return query_runs.finalize_query_test(_rows(spark, samples), output, thresholds)


@command
def compare_runs(spark: SparkSession, samples: str, output: str) -> DataFrame:
    """Compare each query test with the previous run and write the change for each query in both runs to ``output``."""
    return query_runs.compare_runs(_rows(spark, samples), Table(spark, output)).orderBy(
        F.desc("time_ratio")
    )


@command
def explain_slow(
    spark: SparkSession,
    samples: str,
    events: str,
    lead_seconds: int = 60,
    output: str | None = None,
) -> DataFrame:
    """Show host load and warnings for each slow request, from ``lead_seconds`` before the request until its response."""
    summary_df = host_conditions.summarize_hosts_for_slow_requests(
        _rows(spark, samples), _rows(spark, events), lead_seconds
    )
    return _save_result(summary_df, output).orderBy(F.desc("round_trip_ms"))


@command
def run_hosts(spark: SparkSession, samples: str, events: str) -> DataFrame:
    """Show the load and warnings of each host while each query test was using it."""
    return host_conditions.summarize_hosts_for_runs(
        _rows(spark, samples), _rows(spark, events)
    ).orderBy("run_id", "host")


@command
def list_machines(
    spark: SparkSession,
    machines: str,
    user: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """List running machines, optionally filtered by user, with their uptime as of ``at`` (default: now)."""
    instances_df = instances.list_running_instances(
        _rows(spark, machines), at or datetime.now(UTC), user
    )
    return instances_df.orderBy("username", "cluster_name", "member_no")


@command
def refresh_dashboard(
    spark: SparkSession,
    events: str,
    output: str,
    last: str = monitoring.DASHBOARD_SPAN,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Refresh the dashboard from ``start``, or for the ``last`` interval before ``end`` or the latest event."""
    if start:
        time_range = monitoring.Span(start, end or datetime.now(UTC))
    else:
        time_range = monitoring.Span.ending(end, last) if end else last
    dashboard.refresh_dashboard(_rows(spark, events), output, time_range)


@command
def stream_documents(
    spark: SparkSession,
    folder: str,
    collection: str,
    every: str | None = None,
    max_bytes: int | None = None,
    batch_size: int = 100,
    payload_format: PayloadFormat = "json",
    endpoints: Sequence[str] = (),
    index: str | None = None,
) -> None:
    """Stream document files from a folder into a collection, once or at the trigger interval ``every``.

    ``max_bytes`` limits the size of each micro-batch. If an ``index`` folder is given, documents are also indexed
    there as they arrive.
    """
    delivery_config = _delivery(batch_size, endpoints, payload_format=payload_format)
    if index:
        job = SearchableDelivery(
            spark, collection, indexing.InvertedIndex(spark, index), delivery_config
        )
    else:
        job = DocumentDelivery(spark, collection, delivery_config)
    job.start(
        text_files.stream_lines(spark, folder, max_bytes=max_bytes), every
    ).awaitTermination()


@command
def stream_logs(
    spark: SparkSession,
    job: Literal["corpus", "problems"],
    logs: str,
    output: str,
    every: str | None = None,
    max_bytes: int | None = None,
) -> None:
    """Update the replay corpus or the central problem log from a stream of log files."""
    lines = text_files.parse_node_log_paths(
        text_files.stream_lines(spark, logs, max_bytes=max_bytes)
    )
    LIVE_TABLES[job](spark, output).start(lines, every).awaitTermination()


@command
def stream_events(
    spark: SparkSession,
    job: Literal["series", "sliding-load", "alerts"],
    events: str,
    output: str,
    every: str | None = None,
    max_bytes: int | None = None,
) -> None:
    """Update time series, sliding-window load or alerts from a Parquet stream of monitoring events."""
    stream_df = _parquet_stream(spark, events, EVENT_SCHEMA, max_bytes)
    LIVE_TABLES[job](spark, output).start(stream_df, every).awaitTermination()


@command
def stream_samples(
    spark: SparkSession,
    job: Literal["rates", "timers", "sessions", "closed-sessions"],
    samples: str,
    output: str,
    every: str | None = None,
    max_bytes: int | None = None,
) -> None:
    """Update a per-minute report or client sessions from a Parquet stream of query samples."""
    stream_df = _parquet_stream(spark, samples, SAMPLE_SCHEMA, max_bytes)
    LIVE_TABLES[job](spark, output).start(stream_df, every).awaitTermination()


@command
def show_live(
    spark: SparkSession, job: Literal[*LIVE_TABLES], folder: str
) -> DataFrame:
    """Show the current result of the stream that writes to ``folder``, whether or not it is running."""
    return LIVE_TABLES[job](spark, folder).read()


@command
def show_timers(spark: SparkSession, folder: str, last: str = "0m") -> DataFrame:
    """Show streamed timers for the latest minute and the ``last`` interval before it, without scanning the history."""
    return (
        TimerReport(spark, folder)
        .latest(last)
        .orderBy("minute_start", "run_id", "timer", "scope")
    )


@command
def stream_dashboard(
    spark: SparkSession,
    events: str,
    output: str,
    last: str = monitoring.DASHBOARD_SPAN,
    every: str = REFRESH_INTERVAL,
    once: bool = False,
    max_bytes: int | None = None,
) -> None:
    """Maintain the history of incoming events, and a dashboard of the ``last`` interval in the ``panels`` table."""
    stream_df = _parquet_stream(spark, events, EVENT_SCHEMA, max_bytes)
    LiveDashboard(spark, output, last).start(
        stream_df, None if once else every
    ).awaitTermination()


@command
def show_dashboard(
    spark: SparkSession,
    folder: str,
    last: str = monitoring.DASHBOARD_SPAN,
    end: datetime | None = None,
) -> DataFrame:
    """Show a streamed dashboard for the ``last`` interval before ``end``, or before its latest event."""
    return (
        LiveDashboard(spark, folder, last)
        .show(end and monitoring.Span.ending(end, last))
        .orderBy("panel", "row_no")
    )


@command
def query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a predefined query, such as ``cluster_stats``, over a folder of Parquet tables."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name](spark, tables)
