"""Sources of daily rate documents: fetched live over HTTP or replayed from recorded responses."""

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from http import HTTPStatus
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    row_number,
    sort_array,
    struct,
    unix_micros,
)

from ratemill.functions.dates import MICROS_PER_SECOND, to_utc
from ratemill.functions.locations import request_url
from ratemill.operators.merge import semi_join_batch
from ratemill.schemas import CALL_KEY
from ratemill.scratch import materialize
from ratemill.sources.pacing import (
    Caller,
    RateLimitPolicy,
    Reply,
    make_calls,
    wait_until,
)

REPLY_COLUMNS = ["response_id", "http_status", "body", "error"]

# Sends a GET request, given a URL and a timeout in seconds; returns the status code and body.
Transport = Callable[[str, float], tuple[int, str]]


class Source(Protocol):
    def fetch(self, calls_df: DataFrame, attempt: int = 1) -> DataFrame:
        """Fetch one document per row of ``calls_df``, which must be unique by process and date.

        Returns the input rows with ``REPLY_COLUMNS`` added, all null if there was no response.
        ``attempt`` is the caller's attempt number for these dates. Every action on the result
        repeats the API calls, so materialize it before use.
        """


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Send a GET request (the default transport). HTTP error statuses are returned rather than raised."""
    if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("The endpoint is not an HTTP address")
    try:
        response = urllib.request.urlopen(url, timeout=timeout_seconds)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class HttpClient:
    """Makes individual API calls with per-provider access keys, masking the key in response bodies and errors.

    Providers missing from ``access_keys`` fall back to ``default_key``, if set.
    """

    access_keys: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Transport = http_get
    timeout_seconds: float = 30.0
    default_key: str = field(default="", repr=False)

    def __call__(self, call: dict, attempt: int) -> Reply:
        if call["url"] is None:
            return Reply(error="The process is not a configured feed")
        key = self.access_keys.get(call["provider"], self.default_key)
        url = (
            f"{call['url']}&access_key={urllib.parse.quote_plus(key)}"
            if key
            else call["url"]
        )
        try:
            status, body = self.transport(url, self.timeout_seconds)
        except Exception as error:
            return Reply(error=_mask_key(f"{type(error).__name__}: {error}", key))
        return Reply(status, _mask_key(body, key))


def _mask_key(text: str, key: str) -> str:
    return (
        text.replace(urllib.parse.quote_plus(key), "***").replace(key, "***")
        if key
        else text
    )


@dataclass(frozen=True)
class HttpSource:
    """Calls each feed's endpoint from the executors, within the feed's rate limit, and also adds a ``url`` column.

    Each date gets a single attempt. A throttled response makes the feed back off, but retries are left to the caller.
    """

    feeds: DataFrame
    client: Caller = field(default_factory=HttpClient)
    pacing: RateLimitPolicy = field(default_factory=RateLimitPolicy)
    wait: Callable[[int], int] = wait_until

    def fetch(self, calls_df: DataFrame, attempt: int = 1) -> DataFrame:
        requests_df = calls_df.join(
            self.feeds.select("process_name", "provider", "endpoint"),
            "process_name",
            "left",
        )
        requests_df = requests_df.withColumn(
            "url", request_url("endpoint", "extract_date")
        ).drop("endpoint")
        call_log_df = make_calls(
            requests_df,
            self.feeds,
            self.client,
            replace(self.pacing, attempts=1),
            self.wait,
        )
        responses_df = call_log_df.withColumn("response_id", unix_micros("called_at"))
        return calls_df.join(
            responses_df.select(*CALL_KEY, "url", *REPLY_COLUMNS), CALL_KEY, "left"
        )


@dataclass(frozen=True)
class RecordedSource:
    """Replays a table of recorded responses, for dry runs and reprocessing.

    The n-th call for a process and date gets its n-th recorded response. Responses consumed by previous runs are
    skipped: ``used`` for every date, plus one for each matching row in ``earlier_calls``.
    """

    responses: DataFrame
    used: int = 0
    earlier_calls: DataFrame | None = None

    def fetch(self, calls_df: DataFrame, attempt: int = 1) -> DataFrame:
        calls_df = materialize(calls_df)
        responses_df = self._numbered(calls_df).filter(
            col("turn") == self.used + attempt
        )
        return calls_df.join(
            responses_df.select(*CALL_KEY, *REPLY_COLUMNS), CALL_KEY, "left"
        )

    def rehearse(
        self,
        calls_df: DataFrame,
        feeds_df: DataFrame,
        start: datetime,
        policy: RateLimitPolicy,
    ) -> DataFrame:
        """Simulate a rate-limited run beginning at ``start`` and return its call log, without sleeping."""
        calls_df = materialize(calls_df.select(*CALL_KEY))
        recorded_df = (
            self._numbered(calls_df)
            .filter(col("turn").between(self.used + 1, self.used + policy.attempts))
            .groupBy(*CALL_KEY)
            .agg(sort_array(collect_list(struct(*REPLY_COLUMNS))).alias("recorded"))
        )
        return make_calls(
            calls_df.join(recorded_df, CALL_KEY, "left"),
            feeds_df,
            _replay_call,
            policy,
            _make_simulated_clock(start),
        )

    def _numbered(self, calls_df: DataFrame) -> DataFrame:
        response_window = Window.partitionBy(*CALL_KEY).orderBy("response_id")
        candidates_df = semi_join_batch(self.responses, calls_df, CALL_KEY, exact=False)
        responses_df = candidates_df.withColumn(
            "turn", row_number().over(response_window)
        )
        if self.earlier_calls is None:
            return responses_df
        with_counts_df = responses_df.join(
            self.earlier_calls.groupBy(*CALL_KEY).count(), CALL_KEY, "left"
        )
        return with_counts_df.withColumn(
            "turn", col("turn") - coalesce("count", lit(0))
        )


@dataclass(frozen=True)
class ReplayedHttpSource:
    """Runs :class:`HttpSource` and its client with a simulated clock and a stub transport serving recorded responses.

    Like a real API, the stub rejects calls without an access key.
    """

    feeds: DataFrame
    client: HttpClient
    recorded: RecordedSource
    start: datetime

    def fetch(self, calls_df: DataFrame, attempt: int = 1) -> DataFrame:
        client = self.client

        def call_with_stub_transport(call: dict, attempt: int) -> Reply:
            return replace(client, transport=_make_stub_transport(**call["recorded"]))(
                call, attempt
            )

        recorded_col = struct("http_status", "body").alias("recorded")
        stubbed_calls_df = materialize(
            self.recorded.fetch(calls_df, attempt).select(
                *calls_df.columns, recorded_col
            )
        )
        http_source = HttpSource(
            self.feeds, call_with_stub_transport, wait=_make_simulated_clock(self.start)
        )
        return http_source.fetch(stubbed_calls_df, attempt).drop("recorded")


def _make_stub_transport(http_status: int | None, body: str | None) -> Transport:
    def transport(url: str, timeout_seconds: float) -> tuple[int, str]:
        if "&access_key=" not in url:
            return HTTPStatus.UNAUTHORIZED.value, ""
        if http_status is None:
            raise ConnectionError(f"No answer from {url}")
        return http_status, body or ""

    return transport


def _make_simulated_clock(start: datetime) -> Callable[[int], int]:
    start_micros = round(to_utc(start).timestamp() * MICROS_PER_SECOND)
    return lambda due: max(due, start_micros)


def _replay_call(call: dict, attempt: int) -> Reply:
    responses = call["recorded"] or []
    if attempt > len(responses):
        return Reply(error="No reply was recorded")
    return Reply(*(responses[attempt - 1][name] for name in Reply._fields))
