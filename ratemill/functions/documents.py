"""Parse and query strict JSON (RFC 8259, with no duplicate object keys) as ``VARIANT`` values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    expr,
    lit,
    schema_of_variant,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from ratemill.functions import ColumnOrName, as_column
from ratemill.sizing import ensure_parallelism

# Maps the first three letters of a Spark type name to the corresponding JSON type.
_JSON_TYPES = """map(
    'DEC', 'number', 'DOU', 'number', 'BIG', 'number', 'STR', 'string',
    'BOO', 'boolean', 'OBJ', 'object', 'ARR', 'array', 'VOI', 'null'
)"""


def with_column_evaluated_once(
    df: DataFrame, col_name: str, value: Column
) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it, but does not inline
    the output of a generator.
    """
    return df.withColumn(col_name, explode(array(value)))


def with_parsed_json(df: DataFrame, text: ColumnOrName) -> DataFrame:
    """Parse ``text`` into a ``document`` column, which is null unless the entire text is one strict JSON value.

    Spark's parser stops after the first value and ignores trailing content. The text is therefore parsed as
    ``[text, checksum]``, and accepted only if its checksum directly follows the first value.
    """
    text = as_column(text)
    checksum = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    )
    checksum_matches = try_variant_get("document", "$[1]", "bigint") == checksum
    value = when(checksum_matches, try_variant_get("document", "$[0]", "variant"))
    return with_column_evaluated_once(
        with_column_evaluated_once(ensure_parallelism(df), "document", wrapped),
        "document",
        value,
    )


def json_field(document: ColumnOrName, name: str) -> Column:
    """Return a top-level field, or null if it is missing or the document is not an object."""
    return try_variant_get(document, f"$.{name}", "variant")


def json_entries(value: ColumnOrName, path: str = "$") -> Column:
    """Return the object at ``path`` as a map, or null if it is not an object."""
    return try_variant_get(value, path, "map<string,variant>")


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type name: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    return try_element_at(expr(_JSON_TYPES), substring(schema_of_variant(value), 1, 3))


def json_number(value: ColumnOrName) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings."""
    return when(json_type(value) == "number", try_variant_get(value, "$", "double"))


def is_success_response(document: ColumnOrName) -> Column:
    """Return whether the document is an object whose top-level ``success`` is boolean true. Never null."""
    flag = json_field(document, "success")
    return when(
        schema_of_variant(flag) == "BOOLEAN", flag.try_cast("boolean")
    ).otherwise(False)


def quote_entries(document: ColumnOrName) -> Column:
    """Return the document's top-level ``quotes`` object as a map, or null if there is none."""
    return json_entries(document, "$.quotes")
