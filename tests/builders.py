"""Helpers for building and inspecting small test tables."""

import json
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ratemill.schemas import TABLES

Rows = Iterable[Sequence | Mapping]


class Stopped(Exception):
    """Raised to simulate a crash in the middle of a job."""


def day(text: str) -> date:
    return date.fromisoformat(text)


def moment(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def payload(**quotes: object) -> str:
    """Build the JSON body of a successful API response."""
    return json.dumps({"success": True, "quotes": quotes})


def make_additional_info(*dates: str) -> str:
    """Build the ``additional_info`` JSON of a request for the given dates."""
    return json.dumps({"dates": dates})


def make_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the declared schema of table ``name`` from tuples or dicts.

    Omitted columns are null. Dates and timestamps may be ISO strings.
    """
    schema = to_arrow_schema(TABLES[name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]

    def coerce(field: pa.Field, value: object) -> object:
        if isinstance(value, str) and pa.types.is_temporal(field.type):
            return day(value) if pa.types.is_date(field.type) else moment(value)
        return value

    return pa.table(
        {
            field.name: [coerce(field, row.get(field.name)) for row in records]
            for field in schema
        },
        schema,
    )


def make_df(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write input tables as Parquet files and return their location."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def put_file(
    folder: str, filename: str, content: str | bytes, modified: str = "2025-07-15"
) -> None:
    path = Path(folder, filename)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (moment(modified).timestamp(),) * 2)


def read_files(folder: str | Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def count_written_rows(folder: str) -> int:
    """Count the rows in all Parquet files under a folder, including files outside the current table version."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count_records(plan) -> int:
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_records(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_records(plan.plan())
        n_written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return n_written + sum(
            count_records(plan.children().apply(index))
            for index in range(plan.children().size())
        )

    df.collect()
    return count_records(df._jdf.queryExecution().executedPlan())


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with dates and UTC timestamps as ISO strings."""
    table = (df.select(*columns) if columns else df).toArrow()
    tuples = [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same rows in any order, within floating-point tolerance."""

    def to_multiset(df: DataFrame) -> Counter:
        return Counter(
            tuple(
                (
                    float(f"{round(value, 9):.9g}")
                    if isinstance(value, float)
                    else str(value)
                )
                for value in row
            )
            for row in rows_of(df, *expected.columns)
        )

    assert to_multiset(actual) == to_multiset(expected)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return (
            value.astimezone(UTC)
            .replace(tzinfo=None)
            .isoformat(" ")
            .removesuffix(" 00:00:00")
        )
    return value.isoformat() if isinstance(value, date) else value
