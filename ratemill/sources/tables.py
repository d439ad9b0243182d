"""Read input tables using their declared schemas.

A *location* is a folder containing ``<name>.parquet`` for each table, or ``catalog:<namespace>`` for
tables in a Spark catalog, including any SQL warehouse registered as a JDBC catalog. A ratemill
warehouse is also a valid location, which is how reports read job output.
"""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ratemill.schemas import TABLES
from ratemill.storage import Folder

_CATALOG_PREFIX = "catalog:"

# Groups of compatible types, since warehouses differ in how they store numbers and timestamps.
_TYPE_FAMILIES = (NumericType, (TimestampType, TimestampNTZType))


class TableSet(Protocol):
    def has(self, name: str) -> bool: ...

    def read(self, name: str) -> DataFrame: ...


Location = str | TableSet


class SchemaMismatchError(ValueError):
    """A declared column is missing from a table or has an incompatible type."""


def has_table(spark: SparkSession, location: Location, name: str) -> bool:
    """Whether a table is at the location. A folder that does not exist is an error, not an empty one."""
    if not isinstance(location, str):
        return location.has(name)
    if location.startswith(_CATALOG_PREFIX):
        return spark.catalog.tableExists(_catalog_name(location, name))
    folder = Folder(spark, location)
    if not folder.has("."):
        raise FileNotFoundError(f"The input folder {location} does not exist")
    return folder.has(f"{name}.parquet")


def read_table(spark: SparkSession, location: Location, name: str) -> DataFrame:
    """Read an input table with its declared schema. No Parquet file is opened before the query runs."""
    if not isinstance(location, str) or location.startswith(_CATALOG_PREFIX):
        return read_validated_table(spark, location, name)
    return spark.read.schema(TABLES[name]).parquet(f"{location}/{name}.parquet")


def read_validated_table(
    spark: SparkSession, location: Location, name: str
) -> DataFrame:
    """Read an input table, failing fast if it does not match its declared schema."""
    if not isinstance(location, str):
        df = location.read(name)
    elif location.startswith(_CATALOG_PREFIX):
        df = spark.read.table(_catalog_name(location, name))
    else:
        df = spark.read.parquet(f"{location}/{name}.parquet")
    return conform_to_schema(df, TABLES[name], name)


def save_table(df: DataFrame, target: str) -> None:
    """Export a DataFrame for other tools, to a new Parquet folder or a new ``catalog:<name>`` table."""
    if target.startswith(_CATALOG_PREFIX):
        df.writeTo(target.removeprefix(_CATALOG_PREFIX)).create()
    else:
        df.write.parquet(target)


def conform_to_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Validate, reorder and cast columns to match ``schema``. Extra columns are dropped."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    mismatches = []
    for field in schema:
        if field.name not in actual_types:
            mismatches.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            mismatches.append(
                f"{field.name} is {actual_types[field.name].simpleString()}"
            )
    if mismatches:
        raise SchemaMismatchError(
            f"{name} does not match its declared columns: {', '.join(mismatches)}"
        )
    return df.to(schema)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    is_same_family = any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in _TYPE_FAMILIES
    )
    return is_same_family or actual.simpleString() == expected.simpleString()


def _catalog_name(location: str, name: str) -> str:
    return f"{location.removeprefix(_CATALOG_PREFIX)}.{name}"
