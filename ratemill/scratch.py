"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ratemill.sizing import PARQUET_OPTIONS
from ratemill.storage import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class _ScratchFolder(Folder):
    """A per-process temporary folder that is deleted on exit."""

    def __init__(self, spark: SparkSession, shared_folder: str) -> None:
        super().__init__(
            spark, f"{shared_folder.rstrip('/')}/ratemill-{uuid.uuid4().hex}"
        )
        self.create()
        self._fs.deleteOnExit(self._root)

    def new_path(self) -> str:
        return f"{self.path}/{uuid.uuid4().hex}"

    @contextmanager
    def borrowed_path(self) -> Iterator[str]:
        name = uuid.uuid4().hex
        try:
            yield f"{self.path}/{name}"
        finally:
            self.delete(name)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_folder()


@cache
def _get_local_folder() -> str:
    return tempfile.mkdtemp(prefix="ratemill-")


_scratch_by_folder: dict[str, _ScratchFolder] = {}


def _get_scratch_folder(spark: SparkSession) -> _ScratchFolder:
    folder = get_shared_folder(spark)
    if folder not in _scratch_by_folder:
        _scratch_by_folder[folder] = _ScratchFolder(spark, folder)
    return _scratch_by_folder[folder]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage that is cleaned up when the process exits."""
    return _get_scratch_folder(spark).new_path()


def materialize(
    rows: DataFrame, options: Mapping[str, str] = PARQUET_OPTIONS
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so they are computed only once.

    This truncates the lineage and gives Spark accurate size statistics, so it only broadcasts small results.
    """
    return _write_and_read(
        rows, new_scratch_path(rows.sparkSession), rows.sparkSession, options
    )


@contextmanager
def staged(
    rows: DataFrame,
    reader: SparkSession | None = None,
    options: Mapping[str, str] = PARQUET_OPTIONS,
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the block exits, so long-running jobs don't accumulate them.

    ``reader`` is the session used to read the data back. It defaults to the DataFrame's own session.
    """
    spark = reader or rows.sparkSession
    with _get_scratch_folder(spark).borrowed_path() as path:
        yield _write_and_read(rows, path, spark, options)


def _write_and_read(
    rows: DataFrame, path: str, spark: SparkSession, options: Mapping[str, str]
) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
