"""Shared fixtures: the Spark session and the dataset directories for end-to-end query tests."""

import os
from pathlib import Path

import pytest

from crowdside.session import build_session
from crowdside.sources.store import Store
from tests import awkward_tables

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"sf0.01,{EDGE_CASE_DATASET}",
        help=f"folders of TEST_DATA_DIR to test whole queries on; {EDGE_CASE_DATASET} is built by the tests",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption(
            "--tables", f"sf0.01,{EDGE_CASE_DATASET}"
        ).split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "crowdside-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 "
            "-XX:ReservedCodeCacheSize=256m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so use one that is neither UTC
            # nor market time and that observes daylight saving.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp(EDGE_CASE_DATASET)
    awkward_tables.write_input_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def supplied():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tables(request):
    if request.param == EDGE_CASE_DATASET:
        return request.getfixturevalue(EDGE_CASE_DATASET)
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session configs for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
