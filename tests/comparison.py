"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same Parquet files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for file in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, folder: str | Path, sql: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order. Floats are compared with tolerance."""
    actual, expected = df.toArrow(), run_sql(folder, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(expected)

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns + float_columns:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if actual_col.equals(expected_col):
            continue
        if name in float_columns:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has nulls in other rows"
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            is_equal = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                    )
                ]
            )
        mismatches = np.flatnonzero(~is_equal)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\ninstead of\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
