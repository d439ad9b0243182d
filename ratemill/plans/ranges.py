"""Process date range requests for currency pairs, and backfill the history of configured pairs."""

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratemill.functions.dates import to_utc, timestamp_literal, explode_date_range
from ratemill.operators import gaps, ranges, tracking
from ratemill.operators.merge import find_rows_to_insert
from ratemill.operators.replies import classify_responses_with_quotes
from ratemill.plans.extract import take_in_requests
from ratemill.plans.refresh import propagate_to_weekly
from ratemill.schemas import CALL_KEY, COMPLETED, RATE_KEY, TRACKING_KEY
from ratemill.scratch import materialize
from ratemill.session import run_concurrently
from ratemill.sources.api import Source
from ratemill.sources.warehouse import Warehouse

# Write stages, in execution order. Rates are persisted before their day or request is marked as completed.
STAGES = ("rates", "tracking", "requests")


class RangeRun:
    """A single run over the pending range requests, identified by its run time.

    The set of days already stored is checkpointed on the first attempt, so a restart reports the same counts.
    """

    def __init__(
        self, warehouse: Warehouse, source: Source, run_time: datetime
    ) -> None:
        self.warehouse = warehouse
        self.source = source
        self.run_time = run_time
        self._run = warehouse.run("range_requests", run_time)

    @cached_property
    def requests(self) -> DataFrame:
        def read_pending_requests() -> DataFrame:
            take_in_requests(self.warehouse, ["range_requests"])
            return ranges.filter_pending_requests(self.warehouse.read("range_requests"))

        return self._run.keep("requests", read_pending_requests)

    @cached_property
    def days(self) -> DataFrame:
        """Every day of each valid request, flagged with whether its rate was stored before the run."""
        requested_days = ranges.explode_series_days(self.requests)
        rates_table = self.warehouse.table("rates")
        return self._run.keep(
            "days", lambda: gaps.with_stored_flag(requested_days, rates_table.read())
        )

    @cached_property
    def replies(self) -> DataFrame:
        return self._run.keep(
            "replies", lambda: _fetch(self.source, self.days.filter("NOT is_stored"))
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        """Each day with its fetched rate, or the reason no rate was fetched."""
        return self._run.keep(
            "outcomes", lambda: tracking.build_day_outcomes(self.days, self.replies)
        )

    @cached_property
    def results(self) -> DataFrame:
        """Each request's new status and its counts of stored, fetched and failed days."""
        return self._run.keep(
            "results",
            lambda: tracking.summarize_request_results(self.requests, self.outcomes),
        )

    def run(self, stop_after: str = STAGES[-1]) -> None:
        """Run the remaining stages through ``stop_after``."""
        stages = STAGES[: STAGES.index(stop_after) + 1]
        steps = (self._store_rates, self._track_days, self._settle_requests)
        for stage, step in zip(stages, steps, strict=False):
            self._run.once(stage, step)

    def _store_rates(self) -> None:
        rates = tracking.extract_fetched_rates(self.outcomes, self.run_time)
        run_concurrently(
            self.warehouse.spark,
            lambda: _insert_rates(self.warehouse, rates, self.run_time),
            lambda: _store_payloads(self.warehouse, self.replies, self.run_time),
            lambda: quarantine_invalid_requests(self.warehouse, self.requests),
            lambda: self.results,
        )

    def _track_days(self) -> None:
        self.warehouse.table("date_tracking").upsert(
            tracking.build_tracking_rows(self.outcomes), TRACKING_KEY
        )

    def _settle_requests(self) -> None:
        updates = tracking.get_request_status_updates(self.requests, self.results)
        self.warehouse.table("range_requests").upsert(updates, ["request_id"])


def run_range_requests(
    warehouse: Warehouse, source: Source, run_time: datetime
) -> DataFrame:
    """Fetch and insert the missing days of pending range requests, and return each request's result."""
    job = RangeRun(warehouse, source, run_time)
    job.run()
    return job.results


def quarantine_invalid_requests(warehouse: Warehouse, requests: DataFrame) -> None:
    """Overwrite the quarantine table with the invalid range requests and their rejection reasons."""
    warehouse.quarantine("range_requests").replace(
        ranges.filter_invalid_requests(requests)
    )


def plan_backfill(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Create a range request for each missing date range of a configured pair, and return the missing ranges."""
    missing_ranges = materialize(_find_missing_ranges(warehouse, run_time))
    requests_table = warehouse.table("range_requests")
    requests_table.upsert(
        find_rows_to_insert(
            gaps.build_backfill_requests(missing_ranges),
            requests_table.read(),
            ["request_id"],
        ),
        ["request_id"],
    )
    return missing_ranges


def run_backfill(warehouse: Warehouse, source: Source, run_time: datetime) -> DataFrame:
    """Fetch and insert the missing days of every configured pair, and return the inserted rates.

    Days that are still missing are written to ``missing_days``, with the reason.
    """
    run = warehouse.run("backfill", run_time)
    missing_ranges = run.keep("gaps", lambda: _find_missing_ranges(warehouse, run_time))
    days = explode_date_range(
        missing_ranges, "rate_date", "start_date", "end_date"
    ).select(*RATE_KEY)
    responses = run.keep("replies", lambda: _fetch(source, days))
    outcomes = run.keep("outcomes", lambda: tracking.with_fetched_rate(days, responses))
    rates = tracking.extract_fetched_rates(outcomes, run_time)

    def write_outputs() -> None:
        run_concurrently(
            warehouse.spark,
            lambda: _insert_rates(warehouse, rates, run_time),
            lambda: warehouse.table("missing_days").replace(
                outcomes.filter("rate IS NULL").drop("rate")
            ),
            lambda: _store_payloads(warehouse, responses, run_time),
        )

    run.once("rates", write_outputs)
    return rates


def _find_missing_ranges(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    yesterday = to_utc(run_time).date() - timedelta(days=1)
    return gaps.find_missing_ranges(
        warehouse.read("feeds"), warehouse.read("rates"), yesterday
    )


def _fetch(source: Source, days: DataFrame) -> DataFrame:
    return classify_responses_with_quotes(source.fetch(tracking.build_calls(days)))


def _insert_rates(warehouse: Warehouse, rates: DataFrame, run_time: datetime) -> None:
    warehouse.table("rates").insert_missing(rates, RATE_KEY)
    propagate_to_weekly(warehouse, rates, run_time)


def _store_payloads(
    warehouse: Warehouse, responses: DataFrame, run_time: datetime
) -> None:
    """Store successful payloads for auditing.

    They bypass the landing folder, since a load would ingest every currency pair they contain.
    """
    successful = responses.filter(col("status") == COMPLETED)
    payloads = successful.select(
        *CALL_KEY, timestamp_literal(run_time).alias("fetched_at"), "body"
    )
    warehouse.table("fetched_payloads").insert_missing(
        payloads, [*CALL_KEY, "fetched_at"]
    )
