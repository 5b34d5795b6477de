import os
from pathlib import Path

import pytest

from fundwatch.session import build_session
from tests.support.builders import write_inputs
from tests.support.odd_market import generate_edge_case_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # The suite runs many short tests, so the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


class _LazyFolders(dict):
    """Resolves the paths of the shared sample datasets only when a test requests one."""

    def __missing__(self, name):
        return str(
            Path(
                os.environ["TEST_DATA_DIR"],
                {"sample": "sf0.01", "large": "sf0.1"}[name],
            )
        )


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return input directories by name: two shared samples, a small edge-case market dataset, and empty tables."""
    return _LazyFolders(
        odd=write_inputs(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_market(seed=1)
        ),
        empty=write_inputs(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def configured(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def configure(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield configure
    for name, value in original_settings.items():
        spark.conf.set(name, value)
