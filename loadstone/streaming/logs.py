"""Streaming jobs over server log lines (``schema.LOG_LINE_SCHEMA``): the replay corpus and the central log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.operators.log_events import PROBLEM_LEVELS, parse_event_lines
from loadstone.operators.query_mining import DEFAULT_COLLECTION, extract_logged_queries
from loadstone.plans.maintenance import compact_table
from loadstone.schema import LOG_FILE_KEY
from loadstone.sources.table import MicroBatch, Table
from loadstone.sources.text_files import with_line_numbers
from loadstone.streaming.live_table import LiveTable, StreamJob


class ReplayCorpus(LiveTable):
    """Tracks each distinct query of a collection, with ``times_seen`` and the number of ``hosts`` that logged it."""

    def __init__(
        self, spark: SparkSession, path: str, collection: str = DEFAULT_COLLECTION
    ):
        super().__init__(spark, path)
        self.collection = collection

    def summarize(self, df: DataFrame) -> DataFrame:
        queries = extract_logged_queries(df, self.collection)
        return queries.groupBy("query_text", "host").agg(
            F.count("*").alias("times_seen")
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("query_text", "host").agg(
            F.sum("times_seen").alias("times_seen")
        )

    def read(self) -> DataFrame:
        by_query = self.merged().groupBy("query_text")
        return by_query.agg(
            F.sum("times_seen").alias("times_seen"), F.count("*").alias("hosts")
        )


class CentralLog(StreamJob):
    """Consolidates events of the given ``levels`` from all logs into a table partitioned by ``log_day``."""

    def __init__(
        self, spark: SparkSession, path: str, levels: Sequence[str] = PROBLEM_LEVELS
    ):
        super().__init__(spark, path)
        self.levels = levels
        self.table = Table(spark, path)

    def add(self, df: DataFrame, batch: MicroBatch) -> None:
        events = parse_event_lines(with_line_numbers(df), self.levels)
        log_day = F.col("logged_at").cast("date").alias("log_day")
        output_df = events.select(
            *LOG_FILE_KEY, "line_no", log_day, "logged_at", "log_level", "message"
        )
        self.table.declare(output_df.schema, partition_by="log_day")
        # Rebalance to avoid small files while still splitting a skewed day across tasks.
        self.table.append(output_df.hint("rebalance", "log_day"), batch)

    def compact(self) -> None:
        compact_table(self.table)

    def read(self) -> DataFrame:
        return self.table.read()
