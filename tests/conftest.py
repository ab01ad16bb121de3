import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from playstats.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="playstats-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
