"""A content-addressed archive of WARC records (ISO 28500).

A *record* is a row with a ``header`` (the raw bytes of its WARC and HTTP headers) and a ``payload``. An archive is
a directory with two Parquet tables: ``payloads`` stores each distinct payload once, keyed by its SHA-256, and
``headers`` stores every header with the address of its payload. Reads join the tables and verify each checksum.

Each crawl appends a *part* to both tables, writing only the payloads that are not already in an earlier part.
"""

import re
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    first,
    length,
    lit,
    lpad,
    make_valid_utf8,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    trim,
    unhex,
    when,
)

from ratemill.functions.dates import to_utc
from ratemill.llm.frames import (
    releasing_shuffles,
    materialize,
    to_utf8_bytes,
    with_group_aggregates,
)
from ratemill.llm.lots import assign_random_keys
from ratemill.storage import Folder

END_OF_RECORD = b"\r\n\r\n"
PAGE_ID_FIELD = "Page-ID"

# The standard WARC profile for a revisit record whose payload is identical to the original's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_PART_COMPLETE_MARKER = "complete"

# The base-32 alphabets used by Spark and by RFC 4648, respectively.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def header_field(name: str, header_col: str = "header") -> Column:
    """Extract a WARC header field's value, or null if absent. The HTTP header that follows is not searched."""
    warc_header = substring_index(
        make_valid_utf8(col(header_col).cast("string")), "\r\n\r\n", 1
    )
    return nullif(
        trim(
            regexp_extract(
                warc_header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
            )
        ),
        lit(""),
    )


def sha1_base32(sha1_hex: str) -> Column:
    """Convert a column of hexadecimal SHA-1 digests to the base-32 encoding used in WARC headers."""
    groups = [
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return translate(concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)


class Archive:
    """A WARC archive at ``path``. Supports one writer at a time; an interrupted write leaves the archive unchanged."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def store_records(self, records: DataFrame) -> None:
        """Store records unmodified. Null payloads are treated as empty, and duplicate records are preserved."""
        records = records.select(
            "header", coalesce("payload", lit(b"")).alias("payload")
        )
        self._store(
            records.select("header", _content_address()), records.select("payload")
        )

    def store_pages(
        self, pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
    ) -> None:
        """Store a record for each row of ``page_id``, ``url`` and ``html``, with the UTF-8 HTML as its payload.

        Among pages that share a payload of at least ``min_revisit_bytes``, the one with the largest ID is stored as a
        response and the rest as revisits that refer to it. Null IDs sort first and ties go to the largest URL;
        duplicate rows also produce a single response. Records never refer to an earlier crawl. Null HTML is treated
        as empty, and a null URL becomes ``about:blank``. Spaces, tabs and line breaks in URLs are percent-encoded.
        Other columns are ignored.
        """
        rows = pages.select(
            col("page_id").cast("long").alias("page_id"),
            "url",
            to_utf8_bytes("html").alias("payload"),
        )
        digests = [
            _content_address(),
            sha1("payload").alias("sha1"),
            length("payload").alias("n_bytes"),
        ]
        page_metadata = materialize(
            rows.select(struct("page_id", "url", *digests).alias("row"))
        )
        # The random key (``lot``) distinguishes duplicate rows.
        captures = assign_random_keys(page_metadata, "capture").rows.select(
            "row.*", "lot"
        )
        date = f"{to_utc(captured_at):%Y-%m-%dT%H:%M:%SZ}"
        record_key = to_json(
            struct("page_id", "url", "lot", "sha1", lit(date).alias("date"))
        )
        captures = materialize(captures.withColumn("record_id", _record_id(record_key)))

        original = F.max(struct("page_id", "url", "record_id")).alias("original")
        captures = with_group_aggregates(
            captures, ["address"], original, spread_by=["record_id"]
        )
        is_revisit = (col("record_id") != col("original.record_id")) & (
            col("n_bytes") >= min_revisit_bytes
        )
        payload_address = when(~is_revisit, col("address")).otherwise(
            _content_address(lit(b""))
        )
        headers = captures.select(
            _build_page_header(is_revisit, date).alias("header"),
            payload_address.alias("address"),
        )
        self._store(headers, rows.select("payload"))

    def payloads(self) -> DataFrame:
        """Return each distinct ``payload`` with its ``address``, without verifying checksums."""
        return self._table("payloads")

    def records(self) -> DataFrame:
        """Every record exactly as it was stored. Reading fails if a payload is missing or damaged."""
        return self._with_payloads(self._table("headers"))

    def captures(self) -> DataFrame:
        """Return every record, resolving each revisit to the ``payload`` and ``original_header`` of its original.

        Both are null if the original is not in the archive. ``original_header`` is null for non-revisit records.
        """
        headers = self._table("headers").withColumn(
            "is_revisit", header_field("WARC-Type").eqNullSafe("revisit")
        )
        originals = headers.filter("NOT is_revisit").drop("is_revisit")
        revisits = headers.filter("is_revisit").select(
            "header", header_field("WARC-Refers-To").alias("record_id")
        )
        originals_with_id = originals.withColumn(
            "record_id", header_field("WARC-Record-ID")
        )
        referenced = originals_with_id.join(
            revisits.select("record_id").distinct(), "record_id"
        ).groupBy("record_id")
        # Materialize so that Spark can split the skewed join for a record with many revisits.
        referenced = materialize(
            referenced.agg(F.max(struct("header", "address")).alias("original"))
        )
        resolved = revisits.join(referenced, "record_id", "left").select(
            "header",
            "original.address",
            col("original.header").alias("original_header"),
        )
        return self._with_payloads(
            resolved.unionByName(originals, allowMissingColumns=True)
        )

    def _store(self, headers: DataFrame, payloads: DataFrame) -> None:
        new_payloads = payloads.groupBy(_content_address()).agg(
            first("payload").alias("payload")
        )
        if self._parts():
            new_payloads = new_payloads.join(
                self.payloads().select("address").hint("merge"), "address", "left_anti"
            )
        part = f"part-{uuid.uuid4().hex}"
        with releasing_shuffles(self._spark):
            new_payloads.write.parquet(
                f"{self._folder.path}/{part}/payloads", compression="zstd"
            )
            headers.write.parquet(
                f"{self._folder.path}/{part}/headers", compression="zstd"
            )
        self._folder.publish_text(f"{part}/{_PART_COMPLETE_MARKER}")

    def _parts(self) -> list[str]:
        return [
            marker.partition("/")[0]
            for marker in self._folder.glob(f"part-*/{_PART_COMPLETE_MARKER}")
        ]

    def _table(self, name: str) -> DataFrame:
        if not (parts := self._parts()):
            raise FileNotFoundError(f"Nothing has been archived in {self._folder.path}")
        return self._spark.read.parquet(
            *[f"{self._folder.path}/{part}/{name}" for part in parts]
        )

    def _with_payloads(self, headers: DataFrame) -> DataFrame:
        joined = headers.join(self.payloads(), "address", "left")
        # The empty payload needs no stored row, since its address alone identifies it.
        payload = when(col("address").isNotNull(), coalesce("payload", lit(b"")))
        error_message = concat(
            lit("The payload is missing or damaged: "), F.hex("address")
        )
        verified = when(
            _content_address(payload).eqNullSafe(col("address")), payload
        ).otherwise(raise_error(error_message))
        return joined.withColumn("payload", verified).drop("address")


def _content_address(payload: Column | str = "payload") -> Column:
    return unhex(sha2(payload, 256)).alias("address")


def _record_id(record_key: Column) -> Column:
    """Derive a deterministic version 8 UUID from a hash, so that retried tasks produce the same record IDs."""
    pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(sha2(record_key, 256), pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _target_uri(url_col: str) -> Column:
    uri = coalesce(nullif(col(url_col), lit("")), lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def _build_page_header(is_revisit: Column, date: str) -> Column:
    def format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
        """Format a header block, omitting fields with null values."""
        field_lines = [
            concat(lit(f"{name}: "), lit(value).cast("string"))
            for name, value in fields.items()
        ]
        return concat_ws("\r\n", lit(start_line), *field_lines, lit("\r\n"))

    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("n_bytes")},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_base32("sha1")),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, _target_uri("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("n_bytes")),
    }
    return concat(format_header("WARC/1.1", fields), http_header).cast("binary")
