import os
from pathlib import Path

import pytest

from ratemill import sizing
from ratemill.session import build_session
from ratemill.sources.stored import StoredTable
from ratemill.sources.warehouse import Warehouse
from ratemill.storage import Folder
from tests.builders import Stopped, write_tables
from tests.hostile import AdversarialTables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "2m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the location of the realistic sample input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def hostile(tmp_path_factory) -> str:
    """Write adversarial input tables full of edge cases and return their location."""
    return write_tables(tmp_path_factory.mktemp("hostile"), **AdversarialTables().all())


@pytest.fixture(params=["sample", "hostile"])
def inputs(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=[sizing.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"])
def either_join(request, monkeypatch) -> None:
    """Run a test twice: once with batches broadcast, and once with batches treated as too large to broadcast."""
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", request.param)
    monkeypatch.setattr(sizing, "ONE_TASK_BYTES", 0)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Return a session with small-table optimizations and key broadcasting disabled."""
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(sizing, "ONE_TASK_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def warehouse_with(spark, tmp_path):
    """Return a factory that creates a warehouse seeded with the given input tables."""

    def make_warehouse(**tables) -> Warehouse:
        location = write_tables(tmp_path / "inputs", **tables)
        return Warehouse(spark, str(tmp_path / "the warehouse"), location)

    return make_warehouse


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes a table's next write fail after its files are written but before the commit."""
    original_publish = Folder.publish_text

    def inject_failure(table: StoredTable) -> None:
        def publish_or_fail(folder, name, text=""):
            if folder.path == table.path:
                monkeypatch.setattr(Folder, "publish_text", original_publish)
                raise Stopped(table.path)
            original_publish(folder, name, text)

        monkeypatch.setattr(Folder, "publish_text", publish_or_fail)

    return inject_failure
