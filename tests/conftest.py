import os
from pathlib import Path

import pytest

from riskloom.runtime import get_session
from riskloom.sources.store import Store
from tests.awkward import write_edge_case_copy


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Xms4g -XX:+UseParallelGC",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    """Dataset with 250 historical applications, small enough for the significance tests to apply."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    """Dataset with 2,500 historical applications, large enough for drift distance metrics and model training."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tiny, tmp_path_factory) -> str:
    """The ``tiny`` dataset with nulls, NaN, infinities, edge-case strings, duplicates and a skewed applicant key."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_copy(Path(tiny), data_dir)
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs exercise the same code paths as large ones."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)
