"""Daily extract: fetch the incomplete dates of pending requests and record their statuses."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from ratemill.operators import ledger as ledger_ops
from ratemill.operators import requests as request_ops
from ratemill.operators.merge import semi_join_batch
from ratemill.operators.replies import (
    classify,
    build_error_entries,
    build_payload_files,
)
from ratemill.schemas import CALL_KEY, TABLES
from ratemill.scratch import staged
from ratemill.session import run_concurrently
from ratemill.sources.api import Source
from ratemill.sources.warehouse import Warehouse

# Write stages, in execution order. Payloads are persisted before anything is marked as completed.
STAGES = ("payloads", "ledger", "requests")

logger = logging.getLogger(__name__)


class ExtractRun:
    """A single extract run, identified by its run time.

    Requests and responses are checkpointed on first access, so a restarted run does not call the source again
    and leaves requests submitted in the meantime to the next run.
    """

    def __init__(
        self, warehouse: Warehouse, source: Source, run_time: datetime
    ) -> None:
        self.warehouse = warehouse
        self.source = source
        self.run_time = run_time
        self._run = warehouse.run("extract", run_time)

    @cached_property
    def requests(self) -> DataFrame:
        """The pending requests with their validated date lists."""
        return self._run.keep(
            "requests", lambda: request_ops.check_requests(self._pending)
        )

    @cached_property
    def replies(self) -> DataFrame:
        """One classified response for each process and date not yet completed."""

        def fetch_responses() -> DataFrame:
            requested_dates = request_ops.explode_request_dates(self.requests)
            ledger = semi_join_batch(
                self.warehouse.read("extract_ledger"),
                requested_dates,
                CALL_KEY,
                exact=False,
            )
            return classify(
                self.source.fetch(request_ops.unfinished_calls(self.requests, ledger))
            )

        return self._run.keep("replies", fetch_responses)

    @cached_property
    def failure_digest(self) -> DataFrame:
        """The failed requests with their dates and failure reasons, persisted for the caller to deliver."""
        return self._run.keep(
            "failure_digest",
            lambda: request_ops.failure_digest(self.requests, self.replies),
        )

    def has_started(self) -> bool:
        """Return whether this run has checkpointed its requests."""
        return self._run.has_kept("requests")

    def run(self, stop_after: str = STAGES[-1]) -> bool:
        """Run the remaining stages through ``stop_after``. Return False if no requests were pending."""
        stages = STAGES[: STAGES.index(stop_after) + 1]
        if not self.has_started() and self._pending.isEmpty():
            logger.info("No request is pending")
            return False
        steps = (self._store_replies, self._update_ledger, self._settle_requests)
        for stage, step in zip(stages, steps, strict=False):
            self._run.once(stage, step)
        return True

    @cached_property
    def _pending(self) -> DataFrame:
        take_in_requests(self.warehouse, ["requests"])
        return request_ops.filter_feed_requests(
            self.warehouse.read("requests"), self.warehouse.reopen("feeds").read()
        )

    def _store_replies(self) -> None:
        responses = self.replies
        run_concurrently(
            self.warehouse.spark,
            lambda: land_payloads(self.warehouse, responses),
            lambda: store_error_replies(self.warehouse, responses),
            lambda: self.failure_digest,
        )

    def _update_ledger(self) -> None:
        ledger = self.warehouse.table("extract_ledger")
        with staged(
            semi_join_batch(ledger.read(), self.replies, CALL_KEY, exact=False)
        ) as existing_entries:
            ledger.upsert(
                ledger_ops.build_ledger_upserts(
                    existing_entries, self.replies, self.run_time
                ),
                CALL_KEY,
            )

    def _settle_requests(self) -> None:
        processed_requests = self.requests.select(*TABLES["requests"].names)
        updates = request_ops.finalize_requests(
            processed_requests, self.failure_digest, self.run_time
        )
        self.warehouse.table("requests").upsert(updates, ["request_id"])


def run_extract(warehouse: Warehouse, source: Source, run_time: datetime) -> bool:
    """Fetch the incomplete dates of all pending requests, and record a status per date and request.

    Reusing a ``run_time`` resumes that run. If no requests are pending, nothing is written and False is returned.
    """
    return ExtractRun(warehouse, source, run_time).run()


def run_daily(
    warehouse: Warehouse,
    source_factory: Callable[[int], Source],
    first_run_time: datetime,
    days: int,
) -> int:
    """Run the extract on up to ``days`` consecutive days until nothing is pending, and return the number of runs.

    Each run reads the tables written by the previous one, so failed requests are retried and completed dates
    are skipped. ``source_factory`` returns the source for a zero-based day index.
    """
    for day in range(days):
        if not run_extract(
            warehouse, source_factory(day), first_run_time + timedelta(days=day)
        ):
            return day
    return days


def land_payloads(warehouse: Warehouse, responses: DataFrame) -> None:
    """Write each date's successful payload to the landing folder, overwriting only that date's file."""
    warehouse.landing.write(build_payload_files(responses))


def store_error_replies(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert failed responses into the ``errors`` table by process and date."""
    warehouse.table("errors").upsert(build_error_entries(responses), CALL_KEY)


def take_in_requests(
    warehouse: Warehouse, tables: Sequence[str] = ("requests", "range_requests")
) -> None:
    """Reload the upstream request tables and upsert new, edited and withdrawn requests.

    Every run that processes requests calls this first. Requests that no job has written are read directly from the
    upstream table, so only the written ones can be out of sync.
    """
    for name in tables:
        table = warehouse.reopen(name)
        if table.is_written() and table.origin is not None:
            if (stored := table.upserted_rows(["request_id"])) is None:
                upstream, stored = table.origin, table.read()
            else:
                upstream = semi_join_batch(table.origin, stored, ["request_id"])
            with staged(request_ops.new_or_edited(upstream, stored)) as updates:
                if not updates.isEmpty():
                    table.upsert(updates, ["request_id"])


def validate_requests(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Validate each pending request's date list, and quarantine invalid requests with their original text."""
    take_in_requests(warehouse, ["requests"])
    pending = request_ops.filter_feed_requests(
        warehouse.read("requests"), warehouse.read("feeds")
    )
    validated = warehouse.run("validate", run_time).keep(
        "requests", lambda: request_ops.check_requests(pending)
    )
    invalid = request_ops.filter_invalid_requests(validated)
    warehouse.quarantine("requests").replace(
        invalid.select(*pending.columns, "verdict")
    )
    return validated


def compact_ledger(warehouse: Warehouse) -> None:
    """Rewrite the ledger with one row per process and date."""
    table = warehouse.table("extract_ledger")
    table.replace(ledger_ops.sort_ledger(ledger_ops.compact(table.read())))
