import os

import pytest

from tallygrid.session import create_local_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with daylight saving exposes accidental conversions of the ledgers' timezone-naive timestamps.
    # An ASCII default charset, as on hosts without a locale, exposes text decoded without an explicit encoding.
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.defaultJavaOptions": "-Dfile.encoding=US-ASCII",
    }
    session = create_local_session(4, overrides=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=2)


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
