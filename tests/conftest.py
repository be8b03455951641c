import os
from pathlib import Path

import pytest

from stallbook.plans.build import get_or_build_store, warehouse_of
from stallbook.session import settings, start_session
from stallbook.sources.store import Store
from tests.markets import TINY, make_dirty_market, write_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with daylight saving time exposes unintended timestamp conversions.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("dirty"), make_dirty_market(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory):
    return write_market(tmp_path_factory.mktemp("tiny"), TINY)


@pytest.fixture(scope="session")
def tiny(spark, tiny_dir):
    return warehouse_of(spark, tiny_dir)


@pytest.fixture
def tiny_store(spark, tiny_dir, tmp_path):
    """Return a branch of the tiny warehouse's store that the test can safely modify."""
    return get_or_build_store(spark, tiny_dir).branch(str(tmp_path / "warehouse"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def as_if_many(spark, monkeypatch):
    """Simulate large tables: lower the broadcast limit to 100 rows and disable auto-broadcast."""
    monkeypatch.setattr("stallbook.operators.joins._BROADCAST_ROWS", 100)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
