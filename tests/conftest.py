import os
from pathlib import Path

import pytest

from arbolake.session import build_session
from arbolake.sources import catalog
from arbolake.sources.lake import Lake
from arbolake.sources.snapshot import RUN_TIME_SETTING
from tests.hostile import write_adversarial_snapshot
from tests.support import LARGE_DATA_SETTINGS, NOW, session_settings, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    repo_root = str(Path(__file__).parent.parent)
    # Test tables are too small to benefit from the JVM's optimizing JIT compiler.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[*]",
        {
            RUN_TIME_SETTING: NOW.isoformat(),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.executorEnv.PYTHONPATH": repo_root,
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.extraJavaOptions": jvm_options,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def huge_data_paths(spark):
    """Force small tables through the large-data code paths (shuffling, salting and slicing)."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def lasting_catalog(monkeypatch):
    """Treat the session's in-memory catalog as a persistent metastore."""
    monkeypatch.setattr(catalog, "catalog_lasts", lambda spark: True)


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_snapshot(data_folder):
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def hostile_snapshot(tmp_path_factory):
    return write_adversarial_snapshot(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))
