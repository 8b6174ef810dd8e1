import os

import pytest

from tests.awkward import write_tables
from tests.compare import create_duckdb_connection
from tickloom.session import create_session


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in an unusual time zone, since results must not depend on the zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
    }
    session = create_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize tests over the sample dataset and the small edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sql(data_dir):
    """Return a function that runs a DuckDB query against the tables in ``data_dir``."""
    connection = create_duckdb_connection(data_dir)
    return lambda query: connection.sql(query).to_arrow_table()
