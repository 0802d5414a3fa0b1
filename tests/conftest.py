import os
from uuid import uuid4

import hypothesis
import pytest
from pyspark.sql import DataFrameWriter

from tests import tiny_chain
from tests.helpers import (
    get_executed_plan,
    make_retail_data,
    session_settings,
    write_snapshot,
)
from tests.odd_chain import make_edge_case_tables
from tillcast.operators import joins
from tillcast.session import build_session
from tillcast.sources.database import Database

# Each example runs a Spark job, which is too slow for Hypothesis deadlines and shrinking.
hypothesis.settings.register_profile(
    "spark", deadline=None, derandomize=True, phases=[hypothesis.Phase.generate]
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins and partition coalescing, so stages run multiple tasks as they would on a cluster."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    monkeypatch.setattr(joins, "TINY_TABLE_BYTES", -1)
    with session_settings(spark, settings):
        yield


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def tiny(spark):
    return make_retail_data(spark, **tiny_chain.TABLES)


@pytest.fixture
def database(spark, tmp_path):
    """An empty database whose path requires escaping."""
    return Database(spark, f"test_{uuid4().hex}", f"{tmp_path}/the chain's data")


@pytest.fixture(scope="session")
def small_snapshot():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def training_snapshot():
    """Path to a sample retail snapshot with enough sales to train the neural networks."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))
