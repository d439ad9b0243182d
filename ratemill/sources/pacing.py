"""Parallel API calls across workers, with per-feed rate limiting.

A feed's calls run sequentially within a single task, so rate limits and backoff need no coordination between
workers. Each feed's group stays small regardless of request volume, since it has one call per requested
date. Spark may retry tasks, so calls have at-least-once semantics; callers persist the responses.
"""

import math
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent import futures
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from ratemill.functions.dates import MICROS_PER_SECOND

# HTTP statuses that indicate throttling: Too Many Requests and Service Unavailable.
THROTTLE_STATUSES = (429, 503)

# Maximum number of responses a thread buffers before emitting a batch.
REPLIES_PER_BATCH = 64

_CALL_LOG_SCHEMA = pa.schema(
    {
        "process_name": pa.string(),
        "extract_date": pa.date32(),
        "url": pa.string(),
        "attempt": pa.int32(),
        "is_last_attempt": pa.bool_(),
        "called_at": pa.timestamp("us", "UTC"),
        "pause_seconds": pa.float64(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)


class Reply(NamedTuple):
    """The result of one API call. If no response was received, only ``error`` is set."""

    http_status: int | None = None
    body: str | None = None
    error: str | None = None


# Makes one API call, given its row and attempt number.
Caller = Callable[[dict, int], Reply]


def wait_until(due: int) -> int:
    """Sleep until ``due`` and return the current time, both in microseconds since the Unix epoch."""
    time.sleep(max(0.0, due / MICROS_PER_SECOND - time.time()))
    return max(due, time.time_ns() // 1000)


@dataclass(frozen=True)
class RateLimitPolicy:
    """Concurrency, retry and backoff settings for API calls.

    A throttled response multiplies the delay between a feed's calls by ``slow_down``, clamped to the min and max
    backoff, and the call is retried, up to ``attempts`` attempts in total. Any other response multiplies the delay
    by ``recovery``. The delay never drops below the interval required by the feed's rate limit.
    """

    tasks: int | None = None
    feeds_per_task: int = 32
    attempts: int = 3
    slow_down: float = 2.0
    recovery: float = 0.8
    min_push_back_seconds: float = 1.0
    max_push_back_seconds: float = 300.0

    def next_pause(self, delay: float, min_delay: float, is_throttled: bool) -> float:
        if not is_throttled:
            return max(min_delay, delay * self.recovery)
        backoff = max(delay * self.slow_down, self.min_push_back_seconds)
        return max(min_delay, min(backoff, self.max_push_back_seconds))


def call_feed(
    feed: dict, caller: Caller, policy: RateLimitPolicy, wait: Callable[[int], int]
) -> Iterator[dict]:
    """Make one feed's calls sequentially, yielding a log entry per attempt.

    A null or non-positive ``calls_per_minute`` means no rate limit.
    """
    rate_limit = feed["calls_per_minute"] or 0
    delay = min_delay = 60 / rate_limit if rate_limit > 0 else 0.0
    next_call_at = 0
    for call in feed["calls"]:
        for attempt in range(1, policy.attempts + 1):
            called_at = wait(next_call_at)
            response = caller(call, attempt)
            is_throttled = response.http_status in THROTTLE_STATUSES
            delay = policy.next_pause(delay, min_delay, is_throttled)
            next_call_at = called_at + math.ceil(delay * MICROS_PER_SECOND)
            yield {
                "process_name": feed["process_name"],
                "extract_date": call["extract_date"],
                "url": call.get("url"),
                "attempt": attempt,
                "is_last_attempt": not is_throttled or attempt == policy.attempts,
                "called_at": called_at,
                "pause_seconds": delay,
                **response._asdict(),
            }
            if not is_throttled:
                break


def drain_in_threads(
    logs: Iterator[Iterator[dict]], n_threads: int
) -> Iterator[list[dict]]:
    """Consume feed call logs concurrently, starting the next as each finishes so a slow feed doesn't block the rest."""

    def read_batch(log: Iterator[dict]) -> tuple[Iterator[dict], list[dict]]:
        return log, list(islice(log, REPLIES_PER_BATCH))

    with futures.ThreadPoolExecutor(n_threads) as pool:
        running = {pool.submit(read_batch, log) for log in islice(logs, n_threads)}
        while running:
            done, running = futures.wait(running, return_when=futures.FIRST_COMPLETED)
            for log, entries in (future.result() for future in done):
                next_logs = (
                    [log] if len(entries) == REPLIES_PER_BATCH else islice(logs, 1)
                )
                running |= {pool.submit(read_batch, log) for log in next_logs}
                yield entries


def make_calls(
    calls_df: DataFrame,
    feeds_df: DataFrame,
    caller: Caller,
    policy: RateLimitPolicy,
    wait: Callable[[int], int] = wait_until,
) -> DataFrame:
    """Make one API call per ``process_name`` and ``extract_date``, and return one row per attempt.

    ``caller`` receives all columns of the call's row except ``process_name``.
    """
    extra_cols = [
        name
        for name in calls_df.columns
        if name not in ("process_name", "extract_date")
    ]
    calls_by_feed_df = (
        calls_df.groupBy("process_name")
        .agg(
            sort_array(collect_list(struct("extract_date", *extra_cols))).alias("calls")
        )
        .join(
            feeds_df.select("process_name", "calls_per_minute"), "process_name", "left"
        )
        .repartition(
            policy.tasks or calls_df.sparkSession.sparkContext.defaultParallelism,
            "process_name",
        )
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        logs = (call_feed(feed, caller, policy, wait) for feed in rows)
        for entries in drain_in_threads(logs, policy.feeds_per_task):
            yield pa.RecordBatch.from_pylist(entries, _CALL_LOG_SCHEMA)

    return calls_by_feed_df.mapInArrow(
        process_partition, from_arrow_schema(_CALL_LOG_SCHEMA)
    )
