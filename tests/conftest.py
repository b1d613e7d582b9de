import os
import shutil

import pytest

from tests import small_port
from tests.support import open_duckdb, write_inputs
from voyagemart import build_session
from voyagemart.jobs.refresh import refresh_mart
from voyagemart.sources.inputs import InputFolder
from voyagemart.sources.store import open_mart


def get_sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    # Disable the JVM's optimising JIT compiler: its overhead outweighs the benefit for thousands of tiny jobs.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.log.level": "ERROR"}
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def sql(data_dir):
    return open_duckdb(data_dir)


@pytest.fixture(scope="session")
def larger_sql(larger_data_dir):
    return open_duckdb(larger_data_dir)


@pytest.fixture(scope="session")
def port_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("small-port"), small_port.TABLES)


@pytest.fixture(scope="session")
def port(spark, port_dir):
    return InputFolder(spark, port_dir)


@pytest.fixture(scope="session")
def port_mart(spark, port, tmp_path_factory):
    """A mart built by a full refresh of the ``small_port`` dataset. Tests must treat it as read-only."""
    return refresh_mart(open_mart(spark, str(tmp_path_factory.mktemp("mart"))), port)


@pytest.fixture
def mart(spark, tmp_path):
    """An empty mart."""
    return open_mart(spark, str(tmp_path / "mart"))


@pytest.fixture
def loaded_mart(mart, port_mart):
    """A writable, per-test copy of ``port_mart``."""
    shutil.copytree(port_mart.store.root, mart.root)
    return mart
