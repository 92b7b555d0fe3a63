"""Tables that a stream updates incrementally, with no limit on late data.

A windowed aggregation must either drop late rows or keep every window in state indefinitely. Here each micro-batch
is reduced to partial aggregates that are appended to a table and merged on read, so a batch's cost depends only on
its size, late rows are never dropped, and the query is stateless. The data and the batch ID are committed atomically,
which gives exactly-once results across restarts. The table is partitioned by event-time period, so that neither
compaction nor reads of recent results scan the full history.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadstone.common import files
from loadstone.common.scratch import materialize, scratch_scope
from loadstone.functions.times import HOUR, to_naive_utc, bucket_start
from loadstone.operators.monitoring import Span
from loadstone.plans.maintenance import compact_table
from loadstone.sources.table import MicroBatch, Table

PERIOD_COLUMN = "period"


class StreamJob(ABC):
    """Base class for streaming jobs that keep their output and checkpoint under ``path``.

    If the checkpoint is lost, the job fails until its tables have been cleared.
    """

    batches_per_compaction = 256

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into the rows and columns that the job needs."""
        return stream

    @abstractmethod
    def add(self, df: DataFrame, batch: MicroBatch) -> None:
        """Write a micro-batch of prepared rows. Must be idempotent, as the batch is replayed after a crash."""

    @abstractmethod
    def compact(self) -> None:
        """Compact the data appended by micro-batches into fewer files."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all rows processed so far."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval``, process the available data and stop."""
        checkpoint_dir = f"{self.path}/checkpoint"

        @scratch_scope()
        def process_batch(df: DataFrame, batch_id: int) -> None:
            self.add(
                df,
                MicroBatch(
                    files.read_json(self.spark, f"{checkpoint_dir}/metadata")["id"],
                    batch_id,
                ),
            )
            if (batch_id + 1) % self.batches_per_compaction == 0:
                self.compact()

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.prepare(stream).writeStream.foreachBatch(process_batch)
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.read()


class LiveTable(StreamJob):
    """A streaming job that aggregates each micro-batch separately and merges the results on read.

    Partial aggregates are partitioned by the column named in ``time``, bucketed into ``period`` seconds. An existing
    table keeps the period that it was created with.
    """

    time: str | None = None

    def __init__(self, spark: SparkSession, path: str, period: int = HOUR):
        super().__init__(spark, path)
        self.table = Table(spark, path)
        self.period = self.table.head().properties.get(PERIOD_COLUMN, period)

    @abstractmethod
    def summarize(self, df: DataFrame) -> DataFrame:
        """Reduce a micro-batch of prepared rows to partial aggregates."""

    @abstractmethod
    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates from any set of micro-batches, preserving their schema."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        partials = self._dated(self.summarize(self.prepare(stream)))
        self.table.declare(
            partials.schema, self.time and PERIOD_COLUMN, {PERIOD_COLUMN: self.period}
        )
        return super().start(stream, trigger_interval)

    def add(self, df: DataFrame, batch: MicroBatch) -> None:
        partials = self._dated(self.summarize(df))
        # Rebalance to avoid small files while still splitting a skewed period across tasks.
        self.table.append(
            partials.hint("rebalance", PERIOD_COLUMN) if self.time else partials, batch
        )

    def merged(self, time_range: Span | None = None) -> DataFrame:
        """Return the merged aggregates, optionally filtered to ``time_range`` with partition pruning."""
        if time_range:
            partials = (
                self.table.read(self._periods(time_range))
                .where(time_range.holds(self.time))
                .drop(PERIOD_COLUMN)
            )
        else:
            partials = self.table.read().drop(PERIOD_COLUMN)
        # No merge is needed if only the first micro-batch has been committed.
        return partials if self.table.head().batch_id == 0 else self.merge(partials)

    def compact(self) -> None:
        compact_table(
            self.table,
            lambda partials: self._dated(self.merge(partials.drop(PERIOD_COLUMN))),
        )

    def read(self) -> DataFrame:
        return self.merged()

    def _period_of(self, time: str) -> Column:
        return F.coalesce(
            bucket_start(F.col(time), self.period).cast("string"), F.lit("unknown")
        )

    def _dated(self, partials: DataFrame) -> DataFrame:
        return (
            partials.withColumn(PERIOD_COLUMN, self._period_of(self.time))
            if self.time
            else partials
        )

    def _periods(self, time_range: Span) -> list[str]:
        if not time_range.start or not time_range.end:
            return []
        lower = str(to_naive_utc(time_range.start) - timedelta(seconds=self.period))
        upper = str(to_naive_utc(time_range.end))
        return [period for period in self.table.partitions() if lower < period <= upper]


class DeduplicatedEventTable(LiveTable):
    """A live table that deduplicates events by ``event_id``, no matter how late a duplicate arrives.

    Seen IDs are stored in a separate table, partitioned by the period of ``event_timestamp``. Duplicates share a
    timestamp, so a micro-batch reads only the partitions that its events fall in, regardless of the table's size.
    """

    def __init__(self, spark: SparkSession, path: str, period: int = HOUR):
        super().__init__(spark, path, period)
        self.seen = Table(spark, f"{path}/seen")

    def add(self, df: DataFrame, batch: MicroBatch) -> None:
        if self.seen.has_batch(batch):
            return
        events = df.withColumn(PERIOD_COLUMN, self._period_of("event_timestamp"))
        new_events = events.distinct()
        if self.seen.partitions():
            periods = [
                period
                for (period,) in events.select(PERIOD_COLUMN).distinct().collect()
            ]
            new_events = new_events.join(self.seen.read(periods), "event_id", "anti")
        new_events = materialize(new_events)
        # Commit the IDs last, so that a replay after a crash between the two writes treats the same events as new.
        super().add(new_events.drop(PERIOD_COLUMN), batch)
        new_ids = new_events.select("event_id", PERIOD_COLUMN)
        self.seen.declare(new_ids.schema, PERIOD_COLUMN)
        self.seen.append(new_ids.hint("rebalance", PERIOD_COLUMN), batch)

    def compact(self) -> None:
        super().compact()
        compact_table(self.seen)
