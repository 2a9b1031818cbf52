import os
from pathlib import Path

import pytest

from termcast.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_conf = {}

    def set_options(options):
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_large_data(configure):
    """Disable automatic broadcast joins and partition coalescing so small test tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data():
    """A dataset large enough for accuracy assertions."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(small_data, tmp_path_factory):
    """The small dataset plus the edge-case rows from `samples`."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.EDGE_CASE_ROWS, on_top_of=small_data
    )


@pytest.fixture(scope="session")
def worked_example(tmp_path_factory):
    """Four students and a two-tree model, small enough to compute every expected result by hand."""
    return samples.write_tables(
        tmp_path_factory.mktemp("example"), samples.WORKED_EXAMPLE
    )
