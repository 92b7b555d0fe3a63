"""Parse server log lines into events. The log format is ``time [thread] LEVEL logger context - message``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadstone.common import limits
from loadstone.common.rows import compute_once
from loadstone.functions.numbers import floor_div
from loadstone.functions.text import substring_after
from loadstone.schema import LOG_FILE_KEY

CURRENT_LOG_FILE = "search.log"
PROBLEM_LEVELS = ("WARN", "ERROR", "FATAL")

_TIME_WIDTH = len("yyyy-MM-dd HH:mm:ss,SSS")
_LOG_LINE_PATTERN = r"(?s)^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} \[[^\]]*+\] [A-Z]++ ++[^ ]++.*? - "


def _parse_event_timestamp() -> Column:
    """Return the timestamp of a line that starts an event, or null for any other line."""
    timestamp_str = F.replace(
        F.substring("line", 1, _TIME_WIDTH), F.lit(","), F.lit(".")
    )
    return F.when(
        F.col("line").rlike(_LOG_LINE_PATTERN), timestamp_str.try_cast("timestamp_ntz")
    )


def _level() -> Column:
    return F.substring_index(substring_after(F.col("line"), "] "), " ", 1)


def _extract_event_fields(events: DataFrame) -> DataFrame:
    """Extract the event fields from lines already known to match the log format."""
    after_level = F.ltrim(substring_after(substring_after(F.col("line"), "] "), " "))
    return events.withColumns(
        {
            "thread_name": F.substr(
                F.substring_index("line", "]", 1), F.lit(_TIME_WIDTH + 3)
            ),
            "log_level": _level(),
            "logger": F.substring_index(after_level, " ", 1),
            "message": substring_after(after_level, " - "),
        }
    ).drop("line")


def parse_event_lines(lines: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Parse the lines that start an event with a log level in ``levels``. Supports streaming DataFrames.

    ``line`` is replaced by ``logged_at``, ``thread_name``, ``log_level``, ``logger`` and ``message``.
    """
    candidates = lines.where(_level().isin(list(levels)))
    return _extract_event_fields(
        compute_once(candidates, logged_at=_parse_event_timestamp()).where(
            F.col("logged_at").isNotNull()
        )
    )


def _count_carryover_lines(annotated_lines: DataFrame) -> DataFrame:
    """Count, per block, the continuation lines of its last event that fall in later blocks."""
    event_line_no = F.when(F.col("logged_at").isNotNull(), F.col("line_no"))
    blocks = annotated_lines.groupBy(*LOG_FILE_KEY, "block").agg(
        F.min(event_line_no).alias("first_event"),
        F.collect_list(F.when(event_line_no.isNull(), F.col("line_no"))).alias(
            "other_lines"
        ),
    )
    leading_count = F.size(
        F.filter(
            "other_lines",
            lambda line_no: ~(line_no > F.col("first_event")).eqNullSafe(True),
        )
    )
    preceding_window = (
        Window.partitionBy(*LOG_FILE_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_event_block = F.max(
        F.when(F.col("first_event").isNotNull(), F.col("block"))
    ).over(preceding_window)
    carryover = blocks.select(
        *LOG_FILE_KEY, "block", "first_event", leading_count.alias("leading")
    ).withColumn("block", last_event_block)
    return (
        carryover.where(F.col("leading") > 0)
        .groupBy(*LOG_FILE_KEY, "block")
        .agg(F.sum("leading").alias("carried_over"))
    )


def parse_events(lines: DataFrame) -> DataFrame:
    """Parse events of all levels, with ``extra_lines``: the number of continuation lines before the file's next event.

    Files are partitioned into blocks by line number, so even a single large file is processed in parallel.
    """
    block_size = max(limits.rows_per_task(lines.sparkSession) // 10, 1)
    annotated_lines = lines.withColumns(
        {
            "logged_at": _parse_event_timestamp(),
            "block": floor_div(F.col("line_no"), block_size),
        }
    )
    is_event = F.col("logged_at").isNotNull()
    reverse_window = Window.partitionBy(*LOG_FILE_KEY, "block").orderBy(
        F.desc("line_no")
    )
    numbered_lines = annotated_lines.withColumn(
        "line", F.when(is_event, F.col("line"))
    ).withColumn("from_end", F.row_number().over(reverse_window))
    events = numbered_lines.where(is_event).withColumn(
        "next_event", F.lag("from_end").over(reverse_window)
    )
    extra_lines = (
        F.col("from_end")
        - 1
        + F.coalesce(-F.col("next_event"), "carried_over", F.lit(0))
    )
    with_carryover = events.join(
        _count_carryover_lines(annotated_lines), [*LOG_FILE_KEY, "block"], "left"
    )
    parsed = _extract_event_fields(
        with_carryover.select(
            *LOG_FILE_KEY,
            "line_no",
            "logged_at",
            "line",
            extra_lines.alias("extra_lines")
        )
    )
    return parsed.select(
        *(name for name in parsed.columns if name != "extra_lines"), "extra_lines"
    )


def grep(
    lines: DataFrame, pattern: str, host: str | None = None, port: int | None = None
) -> DataFrame:
    """Return the lines of each node's current log that contain a match for the regular expression ``pattern``."""
    current_lines = lines.where(F.col("file_name") == CURRENT_LOG_FILE)
    if host is not None:
        current_lines = current_lines.where(F.col("host") == host)
    if port is not None:
        current_lines = current_lines.where(F.col("port") == port)
    return current_lines.where(F.col("line").rlike(pattern)).select(
        "host", "port", "line_no", "line"
    )
