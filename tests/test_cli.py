import pytest

from ratemill.cli import EXIT_CHECKS_FAILED, main
from ratemill.plans.publishing import read_published
from ratemill.queries.statements import build_statement
from ratemill.sources.warehouse import Warehouse
from tests.builders import (
    payload,
    put_file,
    rows_of,
    make_additional_info,
    write_tables,
)
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    ("command", "name"),
    [("query", "weekly_report"), ("job", "extract"), ("stream", "weekly")],
)
def test_help_lists_available_queries_jobs_and_streams(capsys, command, name):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"\n  {name} " in capsys.readouterr().out


def test_query_writes_parquet_output(spark, hostile, tmp_path):
    output = str(tmp_path / "report")
    assert (
        main(["query", "weekly_report", "--inputs", hostile, "--output", output]) == 0
    )
    assert_matches_sql(
        spark.read.parquet(output), hostile, build_statement("weekly_report")
    )


def test_job_runs_on_recorded_responses(spark, hostile, tmp_path):
    path_args = ["--inputs", hostile, "--warehouse", str(tmp_path)]
    assert (
        main(["job", "extract", *path_args, "--recorded", "--run-time", "2025-07-16"])
        == 0
    )
    assert_matches_sql(
        Warehouse(spark, str(tmp_path), hostile).read("requests"),
        hostile,
        build_statement("run_extract"),
    )


def test_failed_checks_set_exit_code(spark, hostile, tmp_path):
    assert (
        main(["job", "models", "--inputs", hostile, "--warehouse", str(tmp_path)])
        == EXIT_CHECKS_FAILED
    )


def test_stream_processes_available_files_and_exits(spark, tmp_path):
    landing = str(tmp_path / "drop")
    root = str(tmp_path / "warehouse")
    put_file(landing, "feed/2025-01-06.json", payload(USDMXN=21))
    assert (
        main(["stream", "load-rates", "--warehouse", root, "--landing", landing]) == 0
    )
    assert rows_of(Warehouse(spark, root).read("rates"), "quote", "rate") == [
        ("MXN", 21.0)
    ]


def test_request_updates_report_and_models_end_to_end(spark, tmp_path):
    inputs = write_tables(
        tmp_path / "inputs",
        feeds=[("feed", "seller", "USD", ["MXN"], None, "https://rates.example", None)],
        requests=[(1, "feed", make_additional_info("2025-01-13"), "Requested")],
        api_responses=[
            (1, "feed", "2025-01-13", "2025-01-14", 200, payload(USDMXN=22))
        ],
        rates=[("feed", "USD", "MXN", "2025-01-06", 20.0, "2025-01-07")],
    )
    root, report_path, statuses_path = (
        str(tmp_path / name) for name in ("warehouse", "report", "statuses")
    )
    path_args = ["--inputs", inputs, "--warehouse", root]
    assert main(["query", "weekly_report", *path_args, "--publish", report_path]) == 0
    assert read_published(spark, report_path).isEmpty()

    assert (
        main(
            [
                "job",
                "daily",
                *path_args,
                "--recorded",
                "--max-calls",
                "2",
                "--target",
                statuses_path,
            ]
        )
        == 0
    )
    assert main(["query", "weekly_report", *path_args, "--publish", report_path]) == 0
    assert rows_of(read_published(spark, statuses_path), "request_id", "status") == [
        (1, "Completed")
    ]
    assert rows_of(
        read_published(spark, report_path), "prev_last_val", "curr_last_val"
    ) == [(20.0, 22.0)]

    assert main(["job", "load-to-models", *path_args]) == 0
    weekly_df = (
        Warehouse(spark, root).read("wide_weekly_comparison").filter("quote = 'MXN'")
    )
    assert rows_of(weekly_df, "prev_last_val", "curr_last_val") == [(20.0, 22.0)]


@pytest.mark.parametrize("job", ["models", "publish-models"])
def test_job_fails_on_freshness_error_but_not_on_warning(spark, tmp_path, job):
    row = {
        "id": 1,
        "process_name": "feed",
        "date_val": "2025-07-01",
        "updated_at": "2025-07-01",
    }
    path_args = [
        "--inputs",
        write_tables(tmp_path / "inputs", rates_wide=[row]),
        "--warehouse",
        str(tmp_path / "out"),
    ]
    assert main(["job", job, *path_args, "--run-time", "2025-07-08"]) == 0
    assert (
        main(["job", job, *path_args, "--run-time", "2025-07-08 00:00:01"])
        == EXIT_CHECKS_FAILED
    )
