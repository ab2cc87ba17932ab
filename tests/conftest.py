import os
from pathlib import Path

import pytest

from innkeep.session import build_session
from tests.support.compare import settings
from tests.support.hotels import make_dirty_hotel, write_hotel


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone, so use one with DST changes at midnight.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def at_scale(spark):
    """Force the large-input code paths: no broadcast joins, and skewed keys sampled and split."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large"])
def either_scale(request):
    if request.param == "large":
        request.getfixturevalue("at_scale")


@pytest.fixture(scope="session")
def data_sets():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_sets):
    return data_sets / "sf0.001"


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_hotel(tmp_path_factory.mktemp("messy"), **make_dirty_hotel(seed=1))


@pytest.fixture
def hotel(tmp_path):
    """Return a factory that writes the given rows to a source directory, with other tables empty."""
    return lambda **tables: write_hotel(tmp_path / "source", **tables)


@pytest.fixture
def target(tmp_path):
    return tmp_path / "target"
