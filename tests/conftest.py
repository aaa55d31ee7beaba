"""Shared fixtures: a local Spark session, datasets, and config that forces large-scale code paths on small data."""

import os
from pathlib import Path

import pytest

from tests import datasets
from tests.support import LARGE_SCALE_CONF, get_query_plan
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import build_session, configured


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC so that code relying on the session time zone fails.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("tillhouse-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request, spark):
    with configured(spark, LARGE_SCALE_CONF if request.param == "as_if_large" else {}):
        yield


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the query plan of every DataFrame that a job checkpoints or writes."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def record_plan(df):
        plans.append(get_query_plan(df))
        return df

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_plan(df)))
    )
    return plans


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory):
    return datasets.write(tmp_path_factory.mktemp("empty"), {})
