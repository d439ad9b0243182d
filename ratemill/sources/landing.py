"""The landing folder: one subfolder per feed, one JSON file per day.

All listing, reading, writing and moving runs on the executors, through PyArrow filesystems (local, HDFS, S3,
GCS, Azure). Spark's built-in file source cannot control output filenames or move files, skips empty files,
and would have to open every file before a join could identify the new ones.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    encode,
    lit,
    raise_error,
    timestamp_millis,
    unix_millis,
    when,
)

from ratemill.functions.locations import is_document_name
from ratemill.storage import Folder, resolve_filesystem

Batches = Iterable[pa.RecordBatch]

_ENTRY_SCHEMA = (
    "filename string, is_folder boolean, modified_millis long, size_bytes long"
)
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_BATCH = 256


class LandingFolder:
    """Distributed operations on the files under ``path``, identified by relative path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.uri = Folder(spark, path).uri()

    def list_files(
        self, *, recursive: bool = True, ticks: DataFrame | None = None
    ) -> DataFrame:
        """List each file's ``filename``, ``last_modified`` and ``size_bytes``.

        If ``recursive`` is false, only the root and the feed subfolders are listed.
        If ``ticks`` is a streaming DataFrame, the result is also streaming, with a full listing per batch.
        """
        uri = self.uri
        ticks = self.spark.range(1, numPartitions=1) if ticks is None else ticks
        top_level_df = _repartition_files(
            ticks.mapInArrow(
                lambda batches: _list_top_level(uri, batches), _ENTRY_SCHEMA
            )
        )
        entries_df = top_level_df.mapInArrow(
            lambda batches: _list_subfolders(uri, batches, recursive), _ENTRY_SCHEMA
        )
        return entries_df.filter(~col("is_folder")).select(
            "filename",
            timestamp_millis("modified_millis").alias("last_modified"),
            "size_bytes",
        )

    def with_content(self, files_df: DataFrame) -> DataFrame:
        """Read each row's ``filename`` into a binary ``content`` column."""
        uri = self.uri
        schema = files_df.withColumn("content", lit(None).cast("binary")).schema
        return _repartition_files(files_df).mapInArrow(
            lambda batches: _read_files(uri, batches), schema
        )

    def write(self, files_df: DataFrame) -> None:
        """Write each ``file_text`` to its ``filename``. Each file is written atomically.

        Raises an error for filenames that the load job would never pick up.
        """
        invalid_name_error = raise_error(
            concat("filename", lit(" is not a JSON file in a feed's folder"))
        )
        filename = when(is_document_name("filename"), col("filename")).otherwise(
            invalid_name_error
        )
        self._for_each(
            files_df.select(filename.alias("filename"), encode("file_text", "UTF-8")),
            _write_file,
        )

    def move_to(self, target: "LandingFolder", files_df: DataFrame) -> None:
        """Move each ``filename`` to its ``new_name`` in ``target``, which must be on the same filesystem.

        Files whose modification time no longer matches ``last_modified`` have been overwritten and are skipped.
        """
        (storage, _), (target_storage, target_root) = resolve_filesystem(
            self.uri
        ), resolve_filesystem(target.uri)
        if not storage.equals(target_storage):
            raise ValueError(f"{target.path} is not on the same storage as {self.path}")
        new_path = concat(lit(f"{target_root}/"), "new_name")
        self._for_each(
            files_df.select("filename", new_path, unix_millis("last_modified")),
            _move_file,
        )

    def _for_each(self, files_df: DataFrame, action: Callable[..., None]) -> None:
        """Call ``action`` per row with the filesystem, the path from the first column, and the remaining values."""
        uri = self.uri

        def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            storage, root = resolve_filesystem(uri)
            for batch in batches:
                for filename, *values in zip(
                    *(column.to_pylist() for column in batch.columns), strict=True
                ):
                    action(storage, _join_path(root, filename), *values)
                yield batch.select(["filename"])

        _repartition_files(files_df).mapInArrow(
            process_partition, "filename string"
        ).write.format("noop").mode("append").save()


def _repartition_files(files_df: DataFrame) -> DataFrame:
    """Distribute files evenly across all cores. Cost scales with file count, which Spark does not account for."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "filename"
    )


def _join_path(root: str, filename: str) -> str:
    if {"", ".", ".."} & set(filename.split("/")):
        raise ValueError(f"{filename!r} does not name a file inside the folder")
    return f"{root}/{filename}"


def _list_folders(
    storage: fs.FileSystem, root: str, folders: Iterable[str], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Lazily list the folders one at a time, returning their entries as record batches."""
    selectors = (
        fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
        for folder in folders
    )
    entries = (
        entry for selector in selectors for entry in storage.get_file_info(selector)
    )
    return (_describe(root, chunk) for chunk in batched(entries, _ENTRIES_PER_BATCH))


def _describe(root: str, entries: Sequence[fs.FileInfo]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "filename": pa.array(
                [entry.path[len(root) + 1 :] for entry in entries], pa.string()
            ),
            "is_folder": pa.array([not entry.is_file for entry in entries], pa.bool_()),
            "modified_millis": pa.array(
                [(entry.mtime_ns or 0) // 1_000_000 for entry in entries], pa.int64()
            ),
            "size_bytes": pa.array([entry.size for entry in entries], pa.int64()),
        }
    )


def _list_top_level(uri: str, ticks: Batches) -> Iterator[pa.RecordBatch]:
    storage, root = resolve_filesystem(uri)
    return _list_folders(storage, root, (root for _ in ticks), recursive=False)


def _list_subfolders(
    uri: str, batches: Batches, recursive: bool
) -> Iterator[pa.RecordBatch]:
    storage, root = resolve_filesystem(uri)
    for batch in batches:
        yield batch
        folders = batch.filter(batch["is_folder"])["filename"].to_pylist()
        yield from _list_folders(
            storage, root, [f"{root}/{folder}" for folder in folders], recursive
        )


def _read_files(uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    storage, root = resolve_filesystem(uri)
    for batch in _slice_batches(batches):
        contents = [
            _read_file(storage, _join_path(root, name))
            for name in batch["filename"].to_pylist()
        ]
        yield batch.append_column("content", pa.array(contents, pa.binary()))


def _slice_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            yield batch.slice(start, _FILES_PER_BATCH)


def _read_file(storage: fs.FileSystem, path: str) -> bytes:
    with storage.open_input_file(path) as file:
        return file.read()


def _write_file(storage: fs.FileSystem, path: str, content: bytes) -> None:
    # Skip unchanged files to preserve their modification time, so the load job does not treat them as new versions.
    if storage.get_file_info(path).is_file and _read_file(storage, path) == content:
        return
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    storage.create_dir(folder)
    with storage.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    storage.move(temp_path, path)


def _move_file(
    storage: fs.FileSystem, path: str, new_path: str, modified_millis: int
) -> None:
    # If the task is retried, a previous attempt may already have moved the file.
    file_info = storage.get_file_info(path)
    if file_info.is_file and file_info.mtime_ns // 1_000_000 == modified_millis:
        storage.create_dir(posixpath.dirname(new_path))
        storage.move(path, new_path)
