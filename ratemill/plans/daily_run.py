"""End-to-end daily pipeline, from pending requests to the weekly comparison."""

from datetime import datetime

from pyspark.sql import DataFrame

from ratemill.functions.dates import timestamp_literal
from ratemill.operators.quotes import get_accepted_quotes, explode_quotes
from ratemill.operators.replies import build_payload_files
from ratemill.operators.versions import build_override_versions
from ratemill.plans.extract import ExtractRun
from ratemill.plans.load import run_load
from ratemill.plans.publishing import publish
from ratemill.plans.rates import merge_versions
from ratemill.plans.refresh import propagate_to_weekly, refresh_weekly
from ratemill.scratch import materialize
from ratemill.sources.api import Source
from ratemill.sources.warehouse import Warehouse

STATUS_COLUMNS = ["request_id", "process_name", "status", "ts_completed"]


def requests_to_report(
    warehouse: Warehouse, source: Source, run_time: datetime, target: str | None = None
) -> None:
    """Extract, load, and refresh the weekly comparison. A restart resumes from the interrupted stage.

    Rates fetched by this run are authoritative for their date, so they override even a stored version with a later
    timestamp. Other landed files are ordered by their own timestamps. Finally, the statuses of all requests are
    published to ``target``, if given.
    """
    run = warehouse.run("requests_to_report", run_time)
    extract = ExtractRun(warehouse, source, run_time)

    def apply_fetched_overrides() -> None:
        rates_table = warehouse.table("rates")
        overrides = run.keep(
            "overruling",
            lambda: build_override_versions(
                _parse_fetched_quotes(extract), rates_table.read()
            ),
        )
        if not overrides.isEmpty():
            merge_versions(rates_table, overrides)
            propagate_to_weekly(warehouse, overrides, run_time)

    run.once("extract", extract.run)
    run.once("load", lambda: run_load(warehouse, run_time=run_time))
    if extract.has_started():
        run.once("overrule", apply_fetched_overrides)
    run.once("models", lambda: refresh_weekly(warehouse, run_time))
    if target:
        run.once(
            "publish",
            lambda: publish(warehouse.read("requests").select(*STATUS_COLUMNS), target),
        )


def _parse_fetched_quotes(extract: ExtractRun) -> DataFrame:
    documents = build_payload_files(extract.replies).withColumnRenamed(
        "file_text", "data"
    )
    return materialize(
        get_accepted_quotes(
            explode_quotes(
                documents.withColumn(
                    "last_modified", timestamp_literal(extract.run_time)
                )
            )
        )
    )
