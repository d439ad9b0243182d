"""Request URLs and landing file names for daily documents."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, substring_index, when

from ratemill.functions import ColumnOrName, as_column
from ratemill.functions.dates import iso_date, parse_date

# Matches a JSON file directly inside a feed directory and captures its name without the extension.
_DOCUMENT_NAME_PATTERN = r"\A[^/]*/([^/]*)\.json\z"


def request_url(endpoint: ColumnOrName, date: ColumnOrName) -> Column:
    """Build the request URL for a date. The access key is only added when the request is sent."""
    return concat(endpoint, lit("?date="), iso_date(date))


def landing_name(process_name: ColumnOrName, date: ColumnOrName) -> Column:
    """Build the landing file name ``<process_name>/<yyyy-MM-dd>.json``."""
    return concat(process_name, lit("/"), iso_date(date), lit(".json"))


def is_document_name(filename: ColumnOrName) -> Column:
    """Return whether a file is eligible for loading: a ``.json`` file directly inside a feed directory."""
    return as_column(filename).rlike(_DOCUMENT_NAME_PATTERN)


def extract_process_name(filename: ColumnOrName) -> Column:
    """Extract the feed's process name from a landing file name."""
    return substring_index(filename, "/", 1)


def extract_file_date(filename: ColumnOrName) -> Column:
    """Extract the date from a landing file name, or return null if the name is invalid."""
    return when(
        extract_process_name(filename) != "",
        parse_date(regexp_extract(filename, _DOCUMENT_NAME_PATTERN, 1)),
    )
