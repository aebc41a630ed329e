import os

import pytest

from lendmart.session import local_session
from tests.odd_feeds import write_feeds


def generated_feeds_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the generated tables in sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
    }
    session = local_session(cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Directory of generated feeds with about 25,000 ledger rows."""
    return generated_feeds_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    """Directory of feeds ten times the size of ``data_dir``, large enough to evaluate sketches and fitted models."""
    return generated_feeds_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("odd_feeds"))


@pytest.fixture(scope="session")
def empty_data_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty_feeds"), empty=True)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
