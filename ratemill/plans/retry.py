"""Retry failed fetches with exponential backoff."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length

from ratemill.functions.dates import timestamp_literal
from ratemill.operators.ledger import failed_dates, build_ledger_updates
from ratemill.operators.merge import semi_join_batch
from ratemill.operators.replies import classify
from ratemill.plans.extract import store_error_replies, land_payloads
from ratemill.schemas import CALL_KEY, COMPLETED
from ratemill.sources.api import REPLY_COLUMNS, Source
from ratemill.sources.warehouse import Run, Warehouse


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff policy: up to ``max_calls`` attempts, with the delay multiplied by ``backoff`` each time."""

    max_calls: int = 4
    first_wait_seconds: int = 300
    backoff: int = 2

    def __post_init__(self) -> None:
        if self.max_calls < 1:
            raise ValueError("max_calls must be at least 1")

    def wait_before(self, attempt: int) -> int:
        """Return the delay in seconds before the given attempt (1-based)."""
        return (
            0
            if attempt == 1
            else self.first_wait_seconds * self.backoff ** (attempt - 2)
        )


DEFAULT_POLICY = RetryPolicy()


def fetch_with_retry(
    warehouse: Warehouse,
    dates: DataFrame,
    source: Source,
    policy: RetryPolicy,
    run_time: datetime,
    sleep: Callable[[float], object] = time.sleep,
) -> DataFrame:
    """Fetch each process and date from the source until it succeeds or retries are exhausted.

    Returns each date's final response, with the number of ``calls`` and the total ``wait_seconds``.
    Pending dates are fetched as one batch, so no executor is blocked during backoff. Each attempt's responses
    are checkpointed, so neither reading the result nor restarting the run repeats any calls.
    """
    return _get_final_replies(
        _run_attempts(warehouse.run("retry", run_time), dates, source, policy, sleep)
    )


@dataclass(frozen=True)
class RetryingSource:
    """Source wrapper that adds retries to any ``job`` and logs every call to ``call_audit``."""

    warehouse: Warehouse
    source: Source
    job: str
    run_time: datetime
    policy: RetryPolicy = DEFAULT_POLICY
    sleep: Callable[[float], object] = time.sleep

    def fetch(self, calls: DataFrame, attempt: int = 1) -> DataFrame:
        run = self.warehouse.run(f"calls_of_{self.job}", self.run_time)
        checkpointed_calls = run.keep("calls", lambda: calls)
        attempts = _run_attempts(
            run, checkpointed_calls, self.source, self.policy, self.sleep
        )
        run.once("audit", lambda: self._audit(reduce(DataFrame.unionByName, attempts)))
        return checkpointed_calls.join(
            _get_final_replies(attempts).select(*CALL_KEY, *REPLY_COLUMNS), CALL_KEY
        )

    def _audit(self, responses: DataFrame) -> None:
        audit = responses.select(
            lit(self.job).alias("job"),
            timestamp_literal(self.run_time).alias("run_time"),
            *CALL_KEY,
            col("calls").alias("attempt"),
            (
                "url"
                if "url" in responses.columns
                else lit(None).cast("string").alias("url")
            ),
            "http_status",
            octet_length("body").cast("long").alias("body_bytes"),
            (col("status") == COMPLETED).alias("succeeded"),
        )
        self.warehouse.table("call_audit").insert_missing(
            audit, ["job", "run_time", *CALL_KEY, "attempt"]
        )


def retry_failed_dates(
    warehouse: Warehouse,
    source: Source,
    run_time: datetime,
    policy: RetryPolicy = DEFAULT_POLICY,
    sleep: Callable[[float], object] = time.sleep,
) -> None:
    """Retry the ledger's failed dates with backoff, land the responses, and update the ledger.

    The next extract sees the recovered dates as completed and updates the requests that depend on them.
    """
    ledger = warehouse.table("extract_ledger")
    responses = fetch_with_retry(
        warehouse, failed_dates(ledger.read()), source, policy, run_time, sleep
    )

    def write_results() -> None:
        land_payloads(warehouse, responses)
        store_error_replies(warehouse, responses)
        ledger.upsert(
            build_ledger_updates(
                semi_join_batch(ledger.read(), responses, CALL_KEY), responses, run_time
            ),
            CALL_KEY,
        )

    warehouse.run("retry", run_time).once("record", write_results)


def _run_attempts(
    run: Run,
    dates: DataFrame,
    source: Source,
    policy: RetryPolicy,
    sleep: Callable[[float], object],
) -> list[DataFrame]:
    """Return each attempt's checkpointed responses. A retry fetches only the dates that failed the previous attempt."""

    def call_source(pending_dates: DataFrame, attempt: int) -> DataFrame:
        if attempt > 1:
            sleep(policy.wait_before(attempt))
        total_wait = sum(map(policy.wait_before, range(1, attempt + 1)))
        responses = classify(source.fetch(pending_dates.select(*CALL_KEY), attempt))
        return responses.withColumns(
            {"calls": lit(attempt), "wait_seconds": lit(total_wait).cast("long")}
        )

    attempts = []
    for attempt in range(1, policy.max_calls + 1):
        attempts.append(
            run.keep(f"attempt_{attempt}", partial(call_source, dates, attempt))
        )
        dates = attempts[-1].filter(col("status") != COMPLETED)
        if dates.isEmpty():
            break
    return attempts


def _get_final_replies(attempts: list[DataFrame]) -> DataFrame:
    successes = [
        responses.filter(col("status") == COMPLETED) for responses in attempts[:-1]
    ]
    return reduce(DataFrame.unionByName, [*successes, attempts[-1]])
