"""Tests for input tables, stored tables and scratch space."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from ratemill.schemas import TABLES, TRACKING_KEY
from ratemill.scratch import materialize, get_shared_folder, staged
from ratemill.sources import stored
from ratemill.sources.stored import ConcurrentWriteError, StoredTable
from ratemill.sources.tables import (
    SchemaMismatchError,
    conform_to_schema,
    has_table,
    read_table,
)
from ratemill.storage import Folder
from tests.builders import (
    Stopped,
    read_files,
    make_df,
    rows_of,
    count_written_rows,
    write_tables,
)

JANUARY = "2025-01-31"
FEBRUARY = "2025-02-01"
MARCH = "2025-03-15"
INITIAL_ROWS = [
    ("a", None, "old"),
    ("a", JANUARY, "old"),
    ("a", FEBRUARY, "old"),
    ("b", FEBRUARY, "old"),
]


@pytest.fixture
def table(spark, tmp_path):
    origin_df = read_table(
        spark,
        write_tables(tmp_path / "inputs", date_tracking=INITIAL_ROWS),
        "date_tracking",
    )
    return StoredTable(spark, str(tmp_path / "table"), origin=origin_df)


def batch(table, *rows):
    return make_df(table.spark, "date_tracking", rows)


def content(table):
    return rows_of(table.read(), *TRACKING_KEY, "status")


@pytest.mark.usefixtures("either_join")
def test_mixed_write_operations_apply_in_order(table, tmp_path):
    inputs_before = read_files(tmp_path / "inputs")
    table.upsert(
        batch(table, ("a", FEBRUARY, "one"), ("a", MARCH, "one")), TRACKING_KEY
    )
    table.append(batch(table, ("c", JANUARY, "two"), ("c", FEBRUARY, "two")))
    table.upsert(batch(table, ("c", FEBRUARY, "three")), TRACKING_KEY)
    table.insert_missing(
        batch(table, ("a", JANUARY, "four"), ("d", MARCH, "four")), TRACKING_KEY
    )
    assert content(table) == [
        ("a", None, "old"),
        ("a", JANUARY, "old"),
        ("a", FEBRUARY, "one"),
        ("a", MARCH, "one"),
        ("b", FEBRUARY, "old"),
        ("c", JANUARY, "two"),
        ("c", FEBRUARY, "three"),
        ("d", MARCH, "four"),
    ]
    assert not table.superseded_folders()

    table.replace(batch(table, ("z", JANUARY, "five")))
    assert content(table) == [("z", JANUARY, "five")]
    superseded = table.superseded_folders()
    assert len(superseded) == 4
    assert not [
        file
        for file in table.read().inputFiles()
        for folder in superseded
        if f"{folder}/" in file
    ]
    assert read_files(tmp_path / "inputs") == inputs_before


def test_interrupted_write_leaves_table_unchanged(table, stop_before_commit):
    updates_df = batch(table, ("a", JANUARY, "new"), ("a", FEBRUARY, "new"))
    stop_before_commit(table)
    with pytest.raises(Stopped):
        table.upsert(updates_df, TRACKING_KEY)
    assert content(table) == INITIAL_ROWS

    snapshot_df = table.read()
    table.upsert(updates_df, TRACKING_KEY)
    assert [status for *_, status in content(table)] == ["old", "new", "new", "old"]
    assert rows_of(snapshot_df, *TRACKING_KEY, "status") == INITIAL_ROWS


def test_write_is_rejected_after_concurrent_commit(table, monkeypatch):
    original_parquet = DataFrameWriter.parquet

    def write_after_concurrent_append(writer, path):
        monkeypatch.setattr(DataFrameWriter, "parquet", original_parquet)
        table.append(batch(table, ("c", JANUARY, "faster")))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.upsert(batch(table, ("a", JANUARY, "slower")), TRACKING_KEY)
    assert content(table) == [*INITIAL_ROWS, ("c", JANUARY, "faster")]


def test_read_requires_origin_until_table_is_replaced(spark, table):
    table.append(batch(table, ("c", MARCH, "new")))
    table_without_origin = StoredTable(spark, table.path)
    with pytest.raises(FileNotFoundError, match="same inputs"):
        table_without_origin.read()
    table.replace(table.read())
    assert content(table_without_origin) == [*INITIAL_ROWS, ("c", MARCH, "new")]


def test_schema_evolution_appends_and_retains_new_columns(table):
    table.upsert(
        batch(table, ("a", JANUARY, "new")).selectExpr("7 AS tries", "*"), TRACKING_KEY
    )
    table.append(batch(table, ("c", MARCH, "new")))
    assert table.read().columns == [*TABLES["date_tracking"].names, "tries"]
    assert [tries for *_, tries in rows_of(table.read())] == [None, 7, None, None, None]


def test_upsert_writes_only_changed_rows_and_matches_keys_across_dates(table):
    table.upsert(batch(table, ("b", MARCH, "moved")), ["request_id"])
    assert content(table) == [*INITIAL_ROWS[:3], ("b", MARCH, "moved")]
    assert count_written_rows(table.path) == 1


def test_upserts_are_compacted_and_read_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "COMBINE_EVERY", 2)
    table = StoredTable(spark, str(tmp_path))
    for number in range(1, 10):
        table.upsert(
            batch(table, (f"r{number % 3}", JANUARY, f"write {number}")), TRACKING_KEY
        )

    monkeypatch.delattr(Folder, "glob")
    reopened_table = StoredTable(spark, str(tmp_path))
    assert [status for *_, status in content(reopened_table)] == [
        "write 9",
        "write 7",
        "write 8",
    ]
    assert len({Path(file).parent for file in reopened_table.read().inputFiles()}) == 3


def test_writer_deletes_only_its_own_superseded_folders(spark, table):
    table.replace(batch(table, ("a", JANUARY, "earlier run")))
    second_writer = StoredTable(spark, table.path)
    for status in ("outdated", "current"):
        second_writer.replace(batch(table, ("a", JANUARY, status)))
    second_writer.free_own_superseded()
    assert [Path(folder).name[:6] for folder in second_writer.superseded_folders()] == [
        "000001"
    ]
    assert content(second_writer) == [("a", JANUARY, "current")]


@pytest.mark.usefixtures("either_join")
def test_timestamp_keys_match_across_session_time_zones(spark, tmp_path):
    events = list(enumerate(["2025-01-01", "2025-01-31 23:59:59.999999", "2025-02-01"]))
    for n_events, time_zone in enumerate(
        ["UTC", "America/Mexico_City", "Asia/Tokyo"], start=1
    ):
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", time_zone)
        table = StoredTable(session, str(tmp_path))
        table.insert_missing(
            make_df(session, "events", events[:n_events]), ["event_id", "ts"]
        )
    assert rows_of(table.read(), "event_id", "ts") == events


def test_unwritten_table_reads_as_empty_only_with_declared_schema(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path), schema=TABLES["feeds"]).read().isEmpty()
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_conform_to_schema_reorders_upcasts_and_drops_extra_columns(spark):
    df = spark.sql(
        "SELECT 'x' AS extra, 1.5BD AS VALUE, TIMESTAMP_NTZ '2025-01-06 01:00' AS TS, 4 AS EVENT_ID"
    )
    conformed_df = conform_to_schema(df, TABLES["events"], "events")
    assert conformed_df.dtypes == [
        ("event_id", "bigint"),
        ("ts", "timestamp"),
        ("value", "double"),
    ]
    assert rows_of(conformed_df) == [(4, "2025-01-06 01:00:00", 1.5)]


def test_conform_to_schema_reports_all_mismatches(spark):
    with pytest.raises(SchemaMismatchError, match="ts is missing, value is string"):
        conform_to_schema(
            spark.sql("SELECT 1 AS event_id, 'x' AS value"), TABLES["events"], "events"
        )


def test_reads_tables_from_catalog(spark):
    make_df(spark, "currencies", [("MXN", "usdmxn")]).createOrReplaceGlobalTempView(
        "currencies"
    )
    assert rows_of(read_table(spark, "catalog:global_temp", "currencies")) == [
        ("MXN", "usdmxn")
    ]
    assert not has_table(spark, "catalog:global_temp", "feeds")


def test_has_table_raises_for_missing_input_folder(spark, tmp_path):
    assert not has_table(spark, str(tmp_path), "rates")
    with pytest.raises(FileNotFoundError, match="does not exist"):
        has_table(spark, str(tmp_path / "mistyped"), "rates")


def test_intermediate_results_are_written_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())
    with staged(spark.range(3)) as staged_df:
        files = [Path(file.removeprefix("file://")) for file in staged_df.inputFiles()]
        assert staged_df.count() == 3
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
