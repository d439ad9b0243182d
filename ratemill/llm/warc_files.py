"""Read and write WARC files as rows of ``header`` and ``payload``.

Executors stream the files through Arrow's file systems, so a file is never fully loaded into memory.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratemill.llm.frames import materialize
from ratemill.llm.warc import END_OF_RECORD
from ratemill.sizing import MEGABYTE
from ratemill.storage import Folder, resolve_filesystem

_BATCH_BYTES = 8 * MEGABYTE
_RECORD_SCHEMA = pa.schema([("header", pa.binary()), ("payload", pa.binary())])

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\r\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


class MalformedRecord(ValueError):
    """Raised when a file is truncated or does not contain valid WARC records."""


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and payload. Joined with ``END_OF_RECORD``, they reproduce its exact bytes."""
    while version_line := stream.readline():
        if not version_line.startswith(b"WARC/"):
            raise MalformedRecord(f"A record starts with {version_line[:40]!r}")
        header_lines = [version_line]
        while header_lines[-1] not in (b"\r\n", b""):
            header_lines.append(stream.readline())
        header = b"".join(header_lines)
        if not (length_match := _CONTENT_LENGTH_PATTERN.search(header)):
            raise MalformedRecord("A record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(END_OF_RECORD)) != END_OF_RECORD:
            raise MalformedRecord("A record does not end where its Content-Length says")
        blank_line = (
            _BLANK_LINE_PATTERN.search(block)
            if _HTTP_CONTENT_TYPE_PATTERN.search(header)
            else None
        )
        payload_start = blank_line.end() if blank_line else 0
        yield header + block[:payload_start], block[payload_start:]


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all ``.warc`` and ``.warc.gz`` files under ``path``. A malformed file fails the read."""
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            filesystem, file_path = resolve_filesystem(uri)
            with filesystem.open_input_stream(
                file_path, compression="detect"
            ) as stream:
                yield from _iter_record_batches(
                    parse_records(io.BufferedReader(stream))
                )

    paths = files.select(col("_metadata.file_path").alias("path"))
    return paths.mapInArrow(read_partition, "header binary, payload binary")


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write one ``.warc.gz`` file per partition to a new directory, with each record as a separate gzip member.

    Each task writes a hidden staging file. Only files from task attempts that Spark accepted get their final names.
    """
    folder = Folder(records.sparkSession, path)
    if folder.has("."):
        raise FileExistsError(f"{path} exists already")
    folder.create()
    uri = folder.uri()

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["header"].to_pylist(), batch["payload"].to_pylist())
        )
        members = (
            gzip.compress(header + (payload or b"") + END_OF_RECORD, 6, mtime=0)
            for header, payload in rows
        )
        if first_member := next(members, None):
            (filesystem, root), name = resolve_filesystem(uri), uuid.uuid4().hex
            with filesystem.open_output_stream(f"{root}/.{name}.draft") as file:
                file.write(first_member)
                file.writelines(members)
            yield pa.record_batch({"name": [name]})

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        for batch in batches:
            for name in batch["name"].to_pylist():
                if not filesystem.get_file_info(f"{root}/{name}.warc.gz").is_file:
                    filesystem.move(f"{root}/.{name}.draft", f"{root}/{name}.warc.gz")
            yield batch

    staged_files = materialize(
        records.select("header", "payload").mapInArrow(stage_partition, "name string")
    )
    staged_files.mapInArrow(commit_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def _iter_record_batches(
    records: Iterable[tuple[bytes, bytes]],
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for header, payload in records:
        buffer.append({"header": header, "payload": payload})
        n_bytes += len(header) + len(payload)
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
