"""Shared pytest fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrameWriter

from tablewright import scratch
from tablewright.operators.partitioning import MAX_GROUP_ROWS_CONF
from tablewright.session import build_session, configured
from tablewright.sources.files import Folder
from tests.sample_tables import make_edge_case_rows, write_tables

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tablewright tests", "local[4]", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_dir(sample_root, tmp_path_factory):
    """Return a directory containing the smallest sample tables plus edge-case rows."""
    folder = tmp_path_factory.mktemp("mixed")
    return write_tables(
        folder, sample_root / "sf0.001", make_edge_case_rows(), keep_given=True
    )


@pytest.fixture(scope="session")
def empty_dir(sample_root, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), sample_root / "sf0.001", {})


@pytest.fixture
def own_scratch(spark, monkeypatch):
    """Give the test an isolated scratch folder, since other applications use the shared one."""
    path = scratch.scratch_folder(spark, "test")
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: path)
    return Folder(spark, path)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture
def divided(spark):
    """Simulate large tables: keep multiple partitions and treat groups over 5 rows as skewed."""
    large_table_conf = {
        MAX_GROUP_ROWS_CONF: "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, large_table_conf):
        yield


@pytest.fixture(params=["whole", "divided"])
def either_size(request):
    """Run a test both with and without the `divided` fixture."""
    if request.param == "divided":
        request.getfixturevalue("divided")
