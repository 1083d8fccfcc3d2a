import os
from pathlib import Path

import pytest

from tests import samples
from threadlake.session import create_local_session


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Create a session in a DST time zone, since results must not depend on the session time zone."""
    session = create_local_session(cores=4)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(setting):
    """Disable automatic broadcast joins so that joins are planned as they are for large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
