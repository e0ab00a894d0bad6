"""Fixtures for a shared Spark session and per-test warehouses in temporary directories."""

import os
from pathlib import Path

import pytest

from strata.operators.skew import HOT_KEY_ROWS_SETTING
from strata.session import start_session
from strata.sources.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("databases")),
        # Tests run many small plans once each, so the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
        ),
        # Without its native library, Hadoop spawns a process for every checksum file and link.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.driver.memory": "3g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
    }
    session = start_session("strata-tests", "local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample snapshots."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample snapshots")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshots(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the paths of the smallest sample snapshot, an edge-case one, and an empty one."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    made_up.write_snapshot(edge_case_dir, **made_up.generate_edge_case_tables(seed=1))
    made_up.write_snapshot(empty_dir)
    return {
        "sample": str(data_root / "sf0.001"),
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def hot_keys(spark):
    """Exercise the skew-handling code paths by lowering the hot key threshold to five rows."""
    settings = {
        HOT_KEY_ROWS_SETTING: "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["ordinary keys", "hot keys"])
def either_route(request):
    """Run a test once with the default hot key threshold and once with the lowered one."""
    if request.param == "hot keys":
        request.getfixturevalue("hot_keys")
