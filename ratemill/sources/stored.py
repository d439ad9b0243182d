"""Versioned Parquet tables with atomic appends, upserts and overwrites.

Parquet files are immutable, and overwriting a folder loses data if the job fails. Instead, each write puts only its
own rows in a new folder, then commits a manifest that lists the current folders::

    rates/000001-3f2a/          base snapshot, unless the table starts from an input table
    rates/000002-9c41/          appended or upserted rows
    rates/current/000002.json   manifest of current folders; only the latest manifest is read

Readers never see a partial write. A table supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from ratemill.operators.merge import find_rows_to_insert, anti_join_batch
from ratemill.sizing import PARQUET_OPTIONS
from ratemill.sources.tables import empty_table
from ratemill.storage import Folder

# Tiered compaction factor: this many changes are merged into one folder at each tier, keeping the folder count low.
COMBINE_EVERY = 8

logger = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Another job wrote to the table concurrently. Detection is best-effort and is not a lock."""


class _Change(NamedTuple):
    number: int
    folder: str
    key: list[str]


class _Manifest(NamedTuple):
    number: int
    schema: dict | None
    needs_origin: bool = False
    base: str | None = None
    changes: Sequence[_Change] = ()
    tag: str = ""


class StoredTable:
    """A versioned Parquet table at ``path``.

    ``origin`` is an existing table to use as the base. It is read in place, with changes merged on read, until
    the table is overwritten. ``schema`` makes a table without an origin readable before its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        origin: DataFrame | None = None,
        schema: StructType | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self.origin = origin
        schema = schema if origin is None else origin.schema
        self._known = _Manifest(
            0, schema and schema.jsonValue(), needs_origin=origin is not None
        )
        self._last_read: tuple[int, DataFrame] | None = None
        self._own_folders: set[str] = set()

    def exists(self) -> bool:
        return self.origin is not None or self.is_written()

    def is_written(self) -> bool:
        return self._contents().number > 0

    def last_tag(self) -> str:
        """Return the latest write tag, which a restarted job uses to skip writes it has already applied."""
        return self._contents().tag

    def read(self) -> DataFrame:
        """Return a snapshot of the current table. Later writes do not affect the returned DataFrame."""
        manifest = self._contents()
        cached = self._last_read
        if not cached or cached[0] != manifest.number:
            cached = self._last_read = manifest.number, self._assemble(manifest)
        return cached[1]

    def upserted_rows(self, key: Sequence[str]) -> DataFrame | None:
        """Return the latest upserted rows if the table is just its origin plus upserts on ``key``, otherwise None."""
        manifest = self._contents()
        groups = _group_consecutive_changes(manifest.changes)
        if not manifest.needs_origin or [group_key for group_key, _ in groups] != [
            list(key)
        ]:
            return None
        return self._net_rows(manifest, groups[0][1])

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        previous = self._contents()
        version = previous.number + 1
        self._publish(
            _Manifest(
                version,
                rows.schema.jsonValue(),
                base=self._write(rows, version),
                tag=tag or previous.tag,
            )
        )

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append rows. New columns are added to the end of the table schema."""
        self._change(rows, [], tag)

    def upsert(self, rows: DataFrame, key: Sequence[str], tag: str = "") -> None:
        """Like :meth:`append`, but replace all existing rows that match on ``key``."""
        self._change(rows, list(key), tag)

    def insert_missing(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert only the rows whose key is not in the table yet, so repeated calls are idempotent."""
        if not self.exists():
            self.append(rows)
        elif not rows.isEmpty():
            self.append(find_rows_to_insert(rows, self.read(), key))

    def superseded_folders(self) -> list[str]:
        """Return folders the latest manifest does not reference, for cleanup by the storage retention policy."""
        manifest = self._contents()
        referenced = {manifest.base, *(change.folder for change in manifest.changes)}
        candidates = [
            name
            for name in self._folder.glob("[0-9]*-*")
            if int(name.partition("-")[0]) <= manifest.number
        ]
        return [f"{self.path}/{name}" for name in candidates if name not in referenced]

    def free_own_superseded(self) -> None:
        """Delete the superseded folders written by this instance. DataFrames backed by them become unreadable."""
        superseded = self.superseded_folders()
        for name in [
            name for name in self._own_folders if f"{self.path}/{name}" in superseded
        ]:
            self._folder.delete(name)
            self._own_folders.remove(name)

    def _contents(self) -> _Manifest:
        """Find the latest manifest by exponential search, which avoids listing the directory."""
        manifest = self._known
        version, step = manifest.number, 1
        while step:
            if self._folder.has(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > manifest.number:
            loaded = _Manifest(
                **json.loads(self._folder.read_text(_manifest_name(version)))
            )
            manifest = self._known = loaded._replace(
                changes=[_Change(*change) for change in loaded.changes]
            )
        return manifest

    def _assemble(self, manifest: _Manifest) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        if manifest.needs_origin and self.origin is None:
            raise FileNotFoundError(
                f"{self.path} continues an input table, so it needs the same inputs"
            )
        if manifest.base:
            df = self._scan(manifest, manifest.base)
        else:
            df = self.origin if manifest.needs_origin else self._scan(manifest)
        for index, (key, changes) in enumerate(
            _group_consecutive_changes(manifest.changes)
        ):
            changes_df = self._scan(manifest, *[change.folder for change in changes])
            unchanged_df = (
                anti_join_batch(df, changes_df, key, reread=index == 0) if key else df
            )
            df = unchanged_df.unionByName(
                self._net_rows(manifest, changes), allowMissingColumns=True
            )
        return df

    def _net_rows(self, manifest: _Manifest, changes: list[_Change]) -> DataFrame:
        """Merge a group of changes: keep all rows for appends, or each key's rows from the latest change for upserts.

        The oldest change never overrides the others and is usually the largest, so it is excluded from their shuffle.
        """
        key = changes[0].key
        folders = [change.folder for change in changes]
        if not key or len(folders) == 1:
            return self._scan(manifest, *folders)
        newer_df = self._scan(manifest, *folders[1:])
        oldest_df = anti_join_batch(
            self._scan(manifest, folders[0]), newer_df, key, reread=True
        )
        if len(folders) == 2:
            return oldest_df.unionByName(newer_df)
        version_col = regexp_extract(
            "_metadata.file_path", r"/(\d+)-[^/]*/[^/]*$", 1
        ).cast("long")
        versioned_df = newer_df.withColumn("_write", version_col)
        latest_versions_df = versioned_df.groupBy(*key).agg(
            F.max("_write").alias("_write")
        )
        return oldest_df.unionByName(
            versioned_df.join(latest_versions_df, [*key, "_write"], "left_semi").to(
                newer_df.schema
            )
        )

    def _scan(self, manifest: _Manifest, *folders: str) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def _change(self, rows: DataFrame, key: list[str], tag: str) -> None:
        previous = self._contents()
        if previous.schema:
            rows = self._scan(previous).unionByName(rows, allowMissingColumns=True)
        if not self.exists():
            self.replace(rows, tag)
            return
        version, compaction_span = previous.number + 1, 1
        manifest = previous._replace(
            number=version, schema=rows.schema.jsonValue(), tag=tag or previous.tag
        )
        while version % (compaction_span * COMBINE_EVERY) == 0:
            compaction_span *= COMBINE_EVERY
        changes = [
            change
            for change in previous.changes
            if change.number <= version - compaction_span
        ]
        for _, group in _group_consecutive_changes(
            [
                *previous.changes[len(changes) :],
                _Change(version, self._write(rows, version), key),
            ]
        ):
            folder = (
                self._write(self._net_rows(manifest, group), version)
                if len(group) > 1
                else group[0].folder
            )
            changes.append(group[-1]._replace(folder=folder))
        self._publish(manifest._replace(changes=changes))

    def _write(self, rows: DataFrame, number: int) -> str:
        folder = f"{number:06d}-{uuid.uuid4().hex[:8]}"
        rows.write.options(**PARQUET_OPTIONS).parquet(f"{self.path}/{folder}")
        self._own_folders.add(folder)
        return folder

    def _publish(self, manifest: _Manifest) -> None:
        if self._folder.has(_manifest_name(manifest.number)):
            raise ConcurrentWriteError(
                f"Another job wrote to {self.path} meanwhile; this write was not applied"
            )
        self._folder.publish_text(
            _manifest_name(manifest.number), json.dumps(manifest._asdict())
        )
        logger.info("Published write %d of %s", manifest.number, self.path)


def _manifest_name(number: int) -> str:
    return f"current/{number:06d}.json"


def _group_consecutive_changes(
    changes: Sequence[_Change],
) -> list[tuple[list[str], list[_Change]]]:
    """Group consecutive changes by upsert key. Appends have an empty key."""
    return [
        (key, list(group)) for key, group in groupby(changes, lambda change: change.key)
    ]
