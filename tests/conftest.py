from __future__ import annotations

import os

import pytest

from tests.support.awkward_tables import write_edge_case_tables
from tests.support.toy_corpus import write_toy_tables
from tonebridge.plans.sizing import BROADCAST_SETTING
from tonebridge.queries.dataset import Dataset
from tonebridge.session import build_session

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry failed tasks once to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("tonebridge-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table_folder(tmp_path_factory):
    """Resolve a dataset name to its directory. ``awkward`` is generated here; the rest are in ``TEST_DATA_DIR``."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(edge_case_dir)
    return lambda name: (
        str(edge_case_dir)
        if name == "awkward"
        else os.path.join(os.environ["TEST_DATA_DIR"], name)
    )


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_TABLES", "awkward,sf0.001").split(",")
)
def data_dir(request, table_folder):
    return table_folder(request.param)


@pytest.fixture
def awkward(spark, table_folder):
    return Dataset(spark, table_folder("awkward"))


@pytest.fixture(scope="session")
def toy(spark, tmp_path_factory):
    toy_dir = tmp_path_factory.mktemp("toy")
    write_toy_tables(toy_dir)
    return Dataset(spark, toy_dir)


@pytest.fixture
def setting(spark):
    """Override Spark session settings for the duration of one test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def nothing_fits_broadcast(setting):
    setting(BROADCAST_SETTING, "-1")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["broadcast", "partitioned"])
def either_lookup(request):
    """Run a test twice: once with broadcast lookups and once with broadcasting disabled."""
    if request.param == "partitioned":
        request.getfixturevalue("nothing_fits_broadcast")
