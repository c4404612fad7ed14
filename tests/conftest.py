import pytest

from earshot.session import build_session
from tests.made_up import make_edge_case_tables, make_clustered_tables
from tests.support import sample_folder, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "earshot-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:MetaspaceSize=512m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def planted(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("planted"), **make_clustered_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable auto-broadcast joins to simulate large tables, and use a time zone far from UTC."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request) -> str:
    """Parametrize over the datasets. The edge-case dataset also exercises large-data code paths."""
    if request.param == "odd":
        request.getfixturevalue("no_broadcasts")
    return request.getfixturevalue(request.param)
