import os

import pytest

from fleetlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark-scratch")
    session = build_session("local[8]", "fleetlens-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": str(scratch),
                                   "spark.sql.streaming.stateStore.providerClass":
                                       "org.apache.spark.sql.execution.streaming.state."
                                       "HDFSBackedStateStoreProvider"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
