"""Streaming jobs over query samples (``schema.SAMPLE_SCHEMA``): per-minute reports and client sessions."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from loadstone.common.scratch import materialize
from loadstone.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    bucket_start,
    epoch_micros,
    from_epoch_micros,
)
from loadstone.operators import timer_sketches
from loadstone.operators.measurements import SlowThresholds
from loadstone.operators.monitoring import Span
from loadstone.operators.partial_results import (
    merge_minute_totals,
    compute_minute_totals,
    with_rates,
)
from loadstone.operators.sessions import (
    SESSION_SECONDS,
    sessionize_by_idle_gap,
    merge_sessions,
)
from loadstone.sources.table import MicroBatch
from loadstone.streaming import session_state
from loadstone.streaming.live_table import PERIOD_COLUMN, LiveTable
from loadstone.streaming.session_state import CLIENT_KEY, SESSION_SCHEMA, STATE_SCHEMA

_TOTALS_PARTITION = "totals"


class QueryRates(LiveTable):
    """Aggregates requests, errors, slow requests, mean latency and 1-, 5- and 15-minute rates per run and minute."""

    time = "minute_start"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: SlowThresholds = SlowThresholds(),
        period: int = HOUR,
    ):
        super().__init__(spark, path, period)
        self.thresholds = thresholds

    def summarize(self, df: DataFrame) -> DataFrame:
        return compute_minute_totals(df, self.thresholds)

    def merge(self, partials: DataFrame) -> DataFrame:
        return merge_minute_totals(partials)

    def read(self, time_range: Span | None = None) -> DataFrame:
        """Return all minutes, or those that start in ``time_range``."""
        return with_rates(self.merged(time_range))


class TimerReport(LiveTable):
    """Reports count, min, max and quantiles of round-trip and server time, per minute and cumulatively per run.

    A micro-batch's per-period totals go to a dedicated partition, in the same commit as its per-minute summaries.
    """

    time = "minute_start"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        accuracy: int = timer_sketches.SKETCH_ACCURACY,
        period: int = HOUR,
    ):
        super().__init__(spark, path, period)
        self.accuracy = accuracy

    def summarize(self, df: DataFrame) -> DataFrame:
        minutes = timer_sketches.summarize_timers(df, self.accuracy)
        totals = timer_sketches.compute_period_totals(
            minutes, self.period, self.accuracy
        )
        return minutes.withColumn("is_total", F.lit(False)).unionByName(
            totals.withColumn("is_total", F.lit(True))
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        return timer_sketches.merge_summaries(partials, self.accuracy)

    def read(self, time_range: Span | None = None) -> DataFrame:
        """Return all minutes, or those that start in ``time_range``, reading only the totals of earlier periods."""
        summaries = self.table.read(
            time_range and [*self._periods(time_range), _TOTALS_PARTITION]
        )
        minutes, totals = (
            summaries.where(
                F.col(PERIOD_COLUMN).eqNullSafe(_TOTALS_PARTITION) == is_total
            )
            for is_total in (False, True)
        )
        if time_range:
            totals = totals.join(minutes.select("run_id").distinct(), "run_id", "semi")
        merged = (
            self.merge(partials.drop(PERIOD_COLUMN, "is_total"))
            for partials in (minutes, totals)
        )
        report = timer_sketches.build_timer_report(*merged, self.period, self.accuracy)
        return report.where(time_range.holds(self.time)) if time_range else report

    def latest(self, last: str = "0m") -> DataFrame:
        """Return the latest minute across all runs, plus the minutes in the ``last`` interval before it."""
        time_partitions = [
            period for period in self.table.partitions() if period[0].isdecimal()
        ]
        return self.read(
            Span.ending(
                self.table.read(time_partitions[-1:]).agg(F.max(self.time)).first()[0],
                last,
            )
        )

    def _period_of(self, time: str) -> Column:
        return F.when(F.col("is_total"), _TOTALS_PARTITION).otherwise(
            super()._period_of(time)
        )


class ClientSessions(LiveTable):
    """Sessionizes requests per client thread with an idle timeout of ``gap`` seconds. Late rows may merge sessions."""

    time = "session_end"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: int = SESSION_SECONDS,
        period: int = HOUR,
    ):
        super().__init__(spark, path, period)
        self.gap = gap

    def summarize(self, df: DataFrame) -> DataFrame:
        return sessionize_by_idle_gap(df, gap=self.gap)

    def merge(self, partials: DataFrame) -> DataFrame:
        return merge_sessions(partials, gap=self.gap)


class ClosedSessions(ClientSessions):
    """Emits only closed sessions: those that ended over ``gap`` seconds before the latest request from any client.

    Open sessions are kept in streaming state, and a timeout emits them even if the client sends no more requests. A
    row that is too late for the state is emitted immediately, and extends or merges earlier sessions on read.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        sent_at = F.col("sent_at")
        error = F.col("failed").eqNullSafe(True).cast("bigint")
        request_cols = {
            "at": epoch_micros(sent_at),
            "bucket": bucket_start(sent_at, self.gap),
            "error": error,
        }
        requests = (
            stream.dropna(subset="sent_at")
            .withColumns(request_cols)
            .select(*CLIENT_KEY, *request_cols)
        )
        partial_sessions = requests.mapInArrow(
            session_state.summarize_requests, SESSION_SCHEMA
        )
        # Spark drops rows older than the watermark, so duplicate each partial session: a timestamped copy advances
        # the watermark, and a copy with a null timestamp reaches the stateful operator.
        exploded = partial_sessions.withColumn(
            "clock", F.explode(F.array(F.timestamp_micros("end"), F.lit(None)))
        )
        by_client = (
            exploded.withWatermark("clock", "0 seconds")
            .where(F.isnull("clock"))
            .groupBy(CLIENT_KEY)
        )
        close_sessions = partial(
            session_state.close_idle_sessions, gap=self.gap * MICROS_PER_SECOND
        )
        timeout = GroupStateTimeout.EventTimeTimeout
        return by_client.applyInPandasWithState(
            close_sessions, SESSION_SCHEMA, STATE_SCHEMA, "append", timeout
        )

    def summarize(self, df: DataFrame) -> DataFrame:
        time_cols = (
            from_epoch_micros(F.col(bound)).alias(f"session_{bound}")
            for bound in ("start", "end")
        )
        return df.select(*CLIENT_KEY, *time_cols, "requests", "errors")

    def add(self, df: DataFrame, batch: MicroBatch) -> None:
        # State is only updated when the batch is evaluated, so materialize it even if it is already committed.
        super().add(materialize(df), batch)
