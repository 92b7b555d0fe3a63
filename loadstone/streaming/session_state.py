"""Executor-side functions that keep each client's open sessions in streaming state until they time out.

A session consists of its first and last request times in epoch microseconds, and its request and error counts.
This module is pickled by value and shipped with each task, so it must not import anything from the package.
"""

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLIENT_KEY = ["run_id", "thread_no"]
SESSION_COLUMNS = ["start", "end", "requests", "errors"]
SESSION_SCHEMA = "run_id bigint, thread_no int, start bigint, end bigint, requests bigint, errors bigint"
STATE_SCHEMA = "sessions array<array<bigint>>"


def summarize_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate requests by client and time ``bucket``, so even hot keys send few rows to the stateful operator."""
    for batch in batches:
        grouped = pa.table(batch).group_by([*CLIENT_KEY, "bucket"], use_threads=False)
        partials = grouped.aggregate(
            [("at", "min"), ("at", "max"), ("at", "count"), ("error", "sum")]
        )
        partials = partials.select(
            [*CLIENT_KEY, "at_min", "at_max", "at_count", "error_sum"]
        )
        yield from partials.rename_columns([*CLIENT_KEY, *SESSION_COLUMNS]).to_batches()


def _merge_sessions(partials: Iterable[list[int]], gap: int) -> list[list[int]]:
    sessions = []
    for start, end, requests, errors in sorted(partials):
        if sessions and start <= sessions[-1][1] + gap:
            start, prev_end, prev_requests, prev_errors = sessions.pop()
            end = max(end, prev_end)
            requests = requests + prev_requests
            errors = errors + prev_errors
        sessions.append([start, end, requests, errors])
    return sessions


def close_idle_sessions(
    client: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState, gap: int
) -> Iterator[pd.DataFrame]:
    """Merge new rows into a client's open sessions, and yield those that ended over ``gap`` before the watermark."""
    existing = list(map(list, state.get[0])) if state.exists else []
    sessions = _merge_sessions(
        [
            *existing,
            *(
                row
                for pdf in arrivals
                for row in pdf[SESSION_COLUMNS].dropna().values.tolist()
            ),
        ],
        gap,
    )
    watermark_micros = 1000 * state.getCurrentWatermarkMs()
    closed_sessions = [
        session for session in sessions if session[1] + gap < watermark_micros
    ]
    if open_sessions := sessions[len(closed_sessions) :]:
        state.update((open_sessions,))
        state.setTimeoutTimestamp(max((open_sessions[0][1] + gap) // 1000, 1))
    else:
        state.remove()
    if closed_sessions:
        yield pd.DataFrame(
            [(*client, *session) for session in closed_sessions],
            columns=[*CLIENT_KEY, *SESSION_COLUMNS],
        )
