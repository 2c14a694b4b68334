import os
import signal

import pytest

from lobbycard.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import NO_BROADCAST, session_with, write_data_dir

# The tests run many tiny jobs, so query planning and memory allocation dominate the runtime.
FAST_START_JVM_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_START_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session that treats every table as too large to broadcast or fit in a single partition."""
    return session_with(spark, NO_BROADCAST)


@pytest.fixture(params=["spark", "shuffling_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), files=3, **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(autouse=True)
def time_limit():
    """Time out a hanging test with a traceback so it does not block the rest of the suite."""
    signal.signal(
        signal.SIGALRM, lambda *_: pytest.fail("no result after four minutes")
    )
    signal.alarm(240)
    yield
    signal.alarm(0)
