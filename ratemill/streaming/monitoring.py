"""Streaming jobs that monitor request progress and failed API calls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from ratemill.operators.merge import semi_join_batch
from ratemill.operators.monitoring import aggregate_failure_bursts, merge_incidents
from ratemill.operators.replies import classify
from ratemill.operators.tracking import compute_request_progress
from ratemill.schemas import CALL_KEY, FAILED
from ratemill.sources.warehouse import Warehouse
from ratemill.streaming.runner import for_each_batch


def request_progress(warehouse: Warehouse, tracking: DataFrame) -> DataStreamWriter:
    """Maintain ``request_progress``: day counts by outcome for each range request.

    A request is settled once all of its days have an outcome.
    """
    table = warehouse.table("request_progress")
    progress_df = compute_request_progress(tracking, warehouse.read("range_requests"))
    writer = for_each_batch(
        warehouse,
        "request_progress",
        progress_df,
        lambda df, _: table.upsert(df, ["request_id"]),
    )
    return writer.outputMode("update")


def failure_alerts(warehouse: Warehouse, replies: DataFrame) -> DataStreamWriter:
    """Maintain ``failure_incidents``: one row per burst of failed calls in a feed, for the caller to alert on.

    An incident is created on its first failure and extended by later ones; a late-arriving failure can merge two
    incidents. Only feeds with failures in the current batch are written.
    """
    table = warehouse.table("failure_incidents")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch{batch_id}"
        if table.last_tag() == tag:
            return
        bursts_df = aggregate_failure_bursts(batch_df)
        if table.exists():
            bursts_df = semi_join_batch(
                table.read(), batch_df, ["process_name"]
            ).unionByName(bursts_df)
        table.upsert(merge_incidents(bursts_df), ["process_name"], tag)

    failures_df = (
        classify(replies).filter(col("status") == FAILED).select(*CALL_KEY, "called_at")
    )
    return for_each_batch(warehouse, "failure_alerts", failures_df, process_batch)
