import os

import pytest

from shelfloom.session import build_session
from shelfloom.sources.warehouse import Warehouse
from tests.brute_force.shop import Shop
from tests.builders import make_arrow_table, write_data_folder
from tests.comparing import paths_of_large_data
from tests.odd_shop import generate_edge_case_tables

# The tests run thousands of tiny jobs, which do not benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
            "spark.log.level": "OFF",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame with the schema of the named input table."""
    return lambda name, *rows: spark.createDataFrame(make_arrow_table(name, rows))


@pytest.fixture
def as_if_large(spark):
    with paths_of_large_data(spark):
        yield


@pytest.fixture(scope="session")
def test_data_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_shop(test_data_dir):
    return Shop(os.path.join(test_data_dir, "sf0.01"))


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return Shop(
        write_data_folder(
            tmp_path_factory.mktemp("odd-shop"), **generate_edge_case_tables(seed=1)
        )
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return Shop(write_data_folder(tmp_path_factory.mktemp("empty-shop")))
