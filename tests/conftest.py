import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cabflow.session import build_session


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of the input tables at one scale, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        # New York time proves that wall-clock parts ignore the session zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "8g",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    probe = SparkSession.getActiveSession()
    if probe is None:
        base = SparkSession.builder.getOrCreate().sparkContext.getConf().get("spark.checkpoint.dir", None)
    else:
        base = probe.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="cabflow-ckpt-")
    session = build_session("cabflow-tests", master="local[8]", shuffle_partitions=8, conf=conf)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(conf.get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="cabflow-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
