from pathlib import Path

import pytest
from pyspark.errors import PythonException

from ratemill.plans import load, rates
from ratemill.schemas import FILE_KEY
from tests.builders import Stopped, read_files, make_df, payload, put_file, rows_of

ALREADY_LOADED_FILE = "feed/2025-01-06.json"

# Synthetic malformed files.
MALFORMED_FILES = {
    "feed/empty.json": b"",
    "feed/cut.json": b'{"success": tr',
    "feed/latin.json": b'"a\xf1o"',
}
IGNORED_FILES = [
    "feed/2025-01-09.json.tmp",
    "feed/2025-01-09.JSON",
    "feed/backup/2025-01-09.json",
    "2025-01-09.json",
]
DOCUMENTS = {
    "feed/2025-01-07.json": payload(USDMXN=21, USDEUR=None, USDJPY="150", usdgbp=1),
    "feed/2025-02-03.json": payload(USDMXN=5),
    "_año 1+%41=[x]/2025-01-07.json": payload(EURMXN=23),
    "feed/notes.json": '\n["two",\r\n"lines"]\n',
}


@pytest.fixture
def warehouse(warehouse_with):
    warehouse = warehouse_with(
        raw_rates=[
            (ALREADY_LOADED_FILE, "2025-07-15", "{}"),
            ("feed/2025-02-03.json", "2025-07-20", "{}"),
        ],
        rates=[
            ("feed", "USD", "MXN", "2025-01-07", 20.0, "2025-01-08"),
            ("feed", "USD", "MXN", "2025-02-03", 22.0, "2025-07-20"),
        ],
    )
    skipped_files = dict.fromkeys(
        [ALREADY_LOADED_FILE, *IGNORED_FILES], payload(USDMXN=1)
    )
    for filename, content in {**MALFORMED_FILES, **DOCUMENTS, **skipped_files}.items():
        put_file(warehouse.landing.path, filename, content, "2025-07-15")
    return warehouse


def assert_load_is_complete(warehouse):
    assert rows_of(warehouse.read("raw_rates").filter("data != '{}'")) == sorted(
        (filename, "2025-07-15", text) for filename, text in DOCUMENTS.items()
    )
    assert rows_of(warehouse.quarantine("files").read(), "filename", "reason") == [
        ("feed/cut.json", "bad_json"),
        ("feed/empty.json", "empty"),
        ("feed/latin.json", "bad_json"),
    ]
    assert rows_of(
        warehouse.quarantine("quotes").read(), "reason", "pair_key", "data"
    ) == [
        ("bad_filename", None, DOCUMENTS["feed/notes.json"]),
        ("bad_pair", "usdgbp", DOCUMENTS["feed/2025-01-07.json"]),
        ("bad_value", "USDJPY", DOCUMENTS["feed/2025-01-07.json"]),
    ]
    assert rows_of(
        warehouse.read("rates"),
        "process_name",
        "quote",
        "rate_date",
        "rate",
        "filename",
    ) == [
        ("_año 1+%41=[x]", "MXN", "2025-01-07", 23.0, "_año 1+%41=[x]/2025-01-07.json"),
        ("feed", "EUR", "2025-01-07", None, "feed/2025-01-07.json"),
        ("feed", "MXN", "2025-01-07", 20.0, None),
        ("feed", "MXN", "2025-01-07", 21.0, "feed/2025-01-07.json"),
        ("feed", "MXN", "2025-02-03", 5.0, "feed/2025-02-03.json"),
        ("feed", "MXN", "2025-02-03", 22.0, None),
    ]


def test_load_ingests_new_files_and_is_idempotent(warehouse):
    load.run_load(warehouse)
    assert_load_is_complete(warehouse)
    files_before = read_files(warehouse.root)
    load.run_load(warehouse)
    load.load_raw(warehouse)
    assert read_files(warehouse.root) == files_before


@pytest.mark.parametrize("table", ["rates", "raw_rates"])
def test_interrupted_load_reruns_without_duplicates(
    warehouse, stop_before_commit, table
):
    rows_before = rows_of(warehouse.read(table))
    stop_before_commit(warehouse.table(table))
    with pytest.raises(Stopped):
        load.run_load(warehouse)
    assert rows_of(warehouse.read(table)) == rows_before
    load.run_load(warehouse)
    assert_load_is_complete(warehouse)


def test_load_is_noop_for_missing_or_empty_landing_folder(warehouse_with):
    warehouse = warehouse_with()
    load.load_raw(warehouse)
    Path(warehouse.landing.path, "feed").mkdir(parents=True)
    load.run_load(warehouse)
    assert read_files(warehouse.root) == {}


def test_archives_only_loaded_files_without_data_loss(warehouse):
    landed_files = read_files(warehouse.landing.path)
    load.archive_loaded(warehouse)
    assert set(landed_files) - set(read_files(warehouse.landing.path)) == {
        ALREADY_LOADED_FILE
    }

    load.load_raw(warehouse)
    put_file(warehouse.landing.path, ALREADY_LOADED_FILE, "[2]", "2025-07-16")
    load.archive_loaded(warehouse)
    assert set(read_files(warehouse.landing.path)) == {
        *MALFORMED_FILES,
        *IGNORED_FILES,
        ALREADY_LOADED_FILE,
    }

    load.load_raw(warehouse)
    load.archive_loaded(warehouse)
    all_contents = [
        *read_files(warehouse.landing.path).values(),
        *read_files(warehouse.backup.path).values(),
    ]
    assert sorted(all_contents) == sorted([*landed_files.values(), b"[2]"])
    assert (
        warehouse.read("raw_rates")
        .groupBy(*FILE_KEY)
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    assert rows_of(
        load.build_file_inventory(warehouse), "filename", "outcome"
    ) == sorted(
        [
            (name, "archived")
            for name in [*DOCUMENTS, ALREADY_LOADED_FILE, ALREADY_LOADED_FILE]
        ]
        + [(name, "ignored") for name in IGNORED_FILES]
        + [(name, "unreadable") for name in MALFORMED_FILES]
    )


def test_file_overwritten_after_listing_is_not_archived(warehouse, monkeypatch):
    original_move_to = warehouse.landing.move_to

    def overwrite_then_move(target, files):
        put_file(warehouse.landing.path, ALREADY_LOADED_FILE, "[2]", "2025-07-16")
        original_move_to(target, files)

    monkeypatch.setattr(warehouse.landing, "move_to", overwrite_then_move)
    load.archive_loaded(warehouse)
    assert read_files(warehouse.landing.path)[ALREADY_LOADED_FILE] == b"[2]"


def test_landing_write_overwrites_only_changed_files(spark, warehouse):
    files = [
        (ALREADY_LOADED_FILE, "[1]"),
        ("feed/notes.json", DOCUMENTS["feed/notes.json"]),
    ]
    files_before = read_files(warehouse.landing.path)
    warehouse.landing.write(
        spark.createDataFrame(files, "filename string, file_text string")
    )
    assert read_files(warehouse.landing.path) == {
        **files_before,
        ALREADY_LOADED_FILE: b"[1]",
    }
    modified_df = warehouse.landing.list_files().filter("last_modified != '2025-07-15'")
    assert rows_of(modified_df, "filename") == [(ALREADY_LOADED_FILE,)]


def test_landing_write_rejects_path_traversal(spark, warehouse):
    with pytest.raises(PythonException, match="inside the folder"):
        warehouse.landing.write(
            spark.sql("SELECT '../2025-01-06.json' AS filename, '{}' AS file_text")
        )


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (rates.merge_versions, [None, 1.0, 2.0, 3.0, 4.0]),
        (rates.merge_newest, [None, 1.0, 4.0]),
        (rates.replace_rates, [None, 3.0, 4.0]),
        (rates.consolidate_and_upsert, [None, 3.0, 4.0]),
        (rates.insert_new_rates, [None, 1.0, 2.0]),
    ],
)
@pytest.mark.usefixtures("either_join")
def test_merge_strategies_are_idempotent(spark, warehouse_with, merge, expected):
    stored_rows = [
        ("feed", "USD", quote, "2025-01-06", rate, "2025-02-01")
        for quote, rate in (("EUR", 1.0), ("MXN", 2.0))
    ]
    older_row = ("feed", "USD", "EUR", "2025-01-06", 3.0, "2025-01-07")
    newer_row = (*stored_rows[1][:4], 4.0, "2025-03-01")
    new_key_row = ("feed", "USD", "MXN", "2025-02-03", None, "2025-03-01")
    null_key_row = ("feed", None, "MXN", None, 5.0, "2025-03-01")
    warehouse = warehouse_with(rates=stored_rows)
    updates_df = make_df(
        spark,
        "rate_updates",
        [older_row, newer_row, new_key_row, null_key_row, null_key_row],
    )
    for _ in range(2):
        merge(
            warehouse.table("rates"), rates.quarantine_null_keys(warehouse, updates_df)
        )
        assert [
            rate for (rate,) in rows_of(warehouse.read("rates"), "rate")
        ] == expected
        assert (
            rows_of(warehouse.quarantine("rate_updates").read(), "rate", "reason")
            == [(5.0, "null_key")] * 2
        )
