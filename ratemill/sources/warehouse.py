"""Storage used by jobs: tables, the landing folder, and per-run checkpoints."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ratemill.functions.dates import to_utc
from ratemill.schemas import TABLES
from ratemill.scratch import new_scratch_path
from ratemill.sources.landing import LandingFolder
from ratemill.sources.stored import StoredTable
from ratemill.sources.tables import Location, has_table, read_validated_table
from ratemill.storage import Folder

logger = logging.getLogger(__name__)


class Warehouse:
    """Access to all job output, stored under a single ``root``.

    If a table also exists at the ``inputs`` location, that input is the base and job changes are overlaid on it.
    Inputs are read in place and never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inputs: Location | None = None,
        *,
        landing_path: str | None = None,
        backup_path: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.inputs = inputs
        self._landing_path = landing_path or f"{self.root}/landing"
        self._backup_path = backup_path or f"{self.root}/backup"
        self._tables: dict[str, StoredTable] = {}

    @classmethod
    def temporary(
        cls, spark: SparkSession, inputs: Location | None = None
    ) -> "Warehouse":
        """Create a temporary warehouse for a dry run. It lasts until the process exits."""
        return cls(spark, new_scratch_path(spark), inputs)

    @cached_property
    def landing(self) -> LandingFolder:
        return LandingFolder(self.spark, self._landing_path)

    @cached_property
    def backup(self) -> LandingFolder:
        return LandingFolder(self.spark, self._backup_path)

    def table(self, name: str) -> StoredTable:
        if name not in self._tables:
            input_df = self.read_input(name)
            self._tables[name] = StoredTable(
                self.spark,
                f"{self.root}/{name}",
                origin=input_df,
                schema=TABLES.get(name),
            )
        return self._tables[name]

    def reopen(self, name: str) -> StoredTable:
        """Invalidate the cached table and return it with its input reloaded."""
        self._tables.pop(name, None)
        return self.table(name)

    def has(self, name: str) -> bool:
        return self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_input(self, name: str) -> DataFrame | None:
        """Read a table's current contents from the ``inputs`` location, or return None if it is missing."""
        if self.inputs and name in TABLES and has_table(self.spark, self.inputs, name):
            return read_validated_table(self.spark, self.inputs, name)
        return None

    def quarantine(self, name: str) -> StoredTable:
        """Return a quarantine table, which holds rejected rows for manual review."""
        return self.table(f"quarantine/{name}")

    def checkpoint_path(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

    def run(self, job_name: str, run_time: datetime) -> "Run":
        """Return the checkpoint state of a job run. Starting a job with the same ``run_time`` resumes that run."""
        return Run(
            self.spark, f"{self.root}/runs/{job_name}/{to_utc(run_time):%Y%m%dT%H%M%S}"
        )


class Run:
    """Checkpoint state for a single job run, so that a restart resumes where it stopped."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def has_kept(self, name: str) -> bool:
        return self._table(name).exists()

    def keep(self, name: str, compute_fn: Callable[[], DataFrame]) -> DataFrame:
        """Compute and checkpoint a DataFrame on the first call; read the checkpoint on later calls."""
        table = self._table(name)
        if not table.exists():
            table.replace(compute_fn())
        return table.read()

    def once(self, name: str, step_fn: Callable[[], object]) -> None:
        """Run a step unless it has already completed. An interrupted step is rerun, so it must be idempotent."""
        marker = f"{name}.done"
        if self._folder.has(marker):
            logger.info("Step %s of %s is done already", name, self._folder.path)
            return
        step_fn()
        self._folder.publish_text(marker)

    def _table(self, name: str) -> StoredTable:
        return StoredTable(self._spark, f"{self._folder.path}/{name}")
