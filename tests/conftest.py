import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from trustgraph.session import DEFAULT_CONF, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("trustgraph-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.default.parallelism", "4")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="trustgraph-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def workdir():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="trustgraph-test-")
