import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime, timedelta

import pytest

from ratemill.llm import queries
from ratemill.llm.warc import END_OF_RECORD, Archive, header_field
from ratemill.llm.warc_files import (
    MalformedRecord,
    parse_records,
    read_warc_files,
    write_warc_files,
)
from ratemill.storage import Folder
from tests.builders import Stopped
from tests.llm.corpora import to_multiset, table

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 1, 6, 12, tzinfo=UTC)

# Synthetic pages, including values that mimic WARC syntax.
EDGE_CASE_PAGES = [
    (1, "http://a.example/", "<p>é</p>"),
    (7, None, "<p>é</p>"),
    (
        3,
        "http://a.example/x y\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nPage-ID: 9\r\n\r\n",
    ),
    (4, "http://b.example/", None),
    (2, "", ""),
    (5, "http://c.example/", "twice"),
    (5, "http://c.example/", "twice"),
    (None, "http://d.example/", "twice"),
    (6, "http://ü.example/", "long " * 500_000),
]


def record(fields: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%s\r\ncontent-length:  %d\r\n\r\n%s%s" % (
        fields,
        len(block),
        block,
        END_OF_RECORD,
    )


def build_expected_records(pages: list[tuple]) -> list[tuple]:
    rows, response_ids = [], {}
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is not None, page[0]), reverse=True
    ):
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", response_ids[payload])
            if payload in response_ids
            else ("response", None)
        )
        response_ids.setdefault(payload, page_id)
        rows.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
            )
        )
    return rows


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, pages):
    table(spark, pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert to_multiset(
        queries.archived_pages(spark, str(tmp_path)).collect()
    ) == to_multiset(build_expected_records(pages))


def test_archived_pages_query_matches_reference(spark, sample):
    pages = (
        queries.read_corpus_table(spark, sample, "pages")
        .select("page_id", "url", "html")
        .collect()
    )
    assert to_multiset(queries.archived_pages(spark, sample).collect()) == to_multiset(
        build_expected_records(pages)
    )


def test_small_payloads_get_no_revisit_records_and_export_round_trips(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.store_pages(
        table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), NOON, min_revisit_bytes=6
    )
    fields = (
        archive.records()
        .select(header_field("WARC-Type"), header_field("warc-record-id"))
        .collect()
    )
    assert [warc_type for warc_type, _ in fields].count("revisit") == 1 and len(
        {record_id for _, record_id in fields}
    ) == len(EDGE_CASE_PAGES)
    assert archive.payloads().count() == 5

    write_warc_files(archive.records(), str(tmp_path / "the export"))
    assert to_multiset(
        read_warc_files(spark, str(tmp_path / "the export")).collect()
    ) == to_multiset(archive.records().collect())


def test_external_records_are_reconstructed_byte_for_byte(spark, tmp_path):
    # Synthetic records with formatting and bytes that would be lost if the header were re-serialized.
    http_header = b"WARC-Type:response\r\nContent-Type: application/http\r\nWARC-Record-ID: <urn:x:%d>"
    originals = [
        record(b"WARC-Type: warcinfo\r\nX-Note: caf\xe9", b"software: none"),
        record(http_header % 1, b"HTTP/1.0 200 OK\nA: 1\n\n\x00\xff"),
        record(http_header % 2, b"HTTP/1.1 200 OK\r\nA: 2\r\n\r\n\x00\xff"),
        record(b"WARC-Type: revisit\r\nWARC-Refers-To: <urn:x:2>", b""),
        record(b"WARC-Type: revisit\r\nWARC-Refers-To: <urn:x:elsewhere>", b""),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(originals[:2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, originals[2:])))
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.store_records(read_warc_files(spark, str(tmp_path)))

    assert sorted(
        row.header + row.payload + END_OF_RECORD for row in archive.records().collect()
    ) == sorted(originals)
    assert archive.payloads().count() == 3
    revisits = (
        archive.captures()
        .select(header_field("WARC-Refers-To").alias("to"), "payload")
        .dropna(subset="to")
    )
    assert dict(revisits.collect()) == {
        "<urn:x:2>": b"\x00\xff",
        "<urn:x:elsewhere>": None,
    }


def test_incremental_crawl_stores_only_new_payloads_and_commits_atomically(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise Stopped(tmp_path)

    def collect_captures() -> list:
        return sorted(
            archive.captures().select(header_field("Page-ID"), "payload").collect()
        )

    archive = Archive(spark, str(tmp_path / "the archive"))
    archive.store_pages(
        table(spark, [(1, None, "old"), (2, None, "kept")], PAGES_SCHEMA), NOON
    )
    second_crawl = table(
        spark, [(3, None, "kept"), (4, None, "new"), (5, None, "new")], PAGES_SCHEMA
    ), NOON + timedelta(days=1)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "publish_text", simulate_crash)
        archive.store_pages(*second_crawl)
    assert collect_captures() == [("1", b"old"), ("2", b"kept")]

    archive.store_pages(*second_crawl)
    assert collect_captures() == [
        ("1", b"old"),
        ("2", b"kept"),
        ("3", b"kept"),
        ("4", b"new"),
        ("5", b"new"),
    ]
    assert sorted(row.payload for row in archive.payloads().collect()) == [
        b"kept",
        b"new",
        b"old",
    ]


def test_reading_missing_archive_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Archive(spark, str(tmp_path / "archive")).records()


def test_reading_corrupt_payload_raises(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.store_pages(table(spark, EDGE_CASE_PAGES[:1], PAGES_SCHEMA), NOON)
    # Simulate corruption by overwriting the stored payload.
    corrupt_df = spark.createDataFrame(
        [(archive.payloads().first().address, b"?")], archive.payloads().schema
    )
    corrupt_df.write.parquet(str(next(tmp_path.glob("*/payloads"))), mode="overwrite")
    with pytest.raises(Exception, match="missing or damaged"):
        archive.records().collect()


@pytest.mark.parametrize(
    "data",
    [b"<html>", b"WARC/1.1\r\nWARC-Type: response", record(b"A: b", b"cut short")[:-7]],
)
def test_rejects_malformed_files(data):
    with pytest.raises(MalformedRecord):
        list(parse_records(io.BytesIO(data)))
