import os
import tempfile

import pytest

from halfstar.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    # A non-UTC session zone checks that results do not depend on it.
    ck = tempfile.mkdtemp(prefix="halfstar-test-ck-")
    s = local_session("halfstar-tests", shuffle_partitions=8, extra={
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": ck,
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
