import os
import sys

import pytest

from fleetgauge.session import build_session
from fleetgauge.sources.export import ParquetExport
from fleetgauge.storage import CHECKPOINT_DIR_SETTING, Store
from tests.awkward_fleet import generate_edge_case_tables
from tests.builders import write_export
from tests.conditions import SMALL_INPUT_CONF, large_input_paths


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        **SMALL_INPUT_CONF,
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # The tests run thousands of tiny jobs; these two settings reduce the per-job overhead.
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": (
            "-Djdk.lang.Process.launchMechanism=vfork"
            if sys.platform == "linux"
            else ""
        ),
        # A half-hour UTC offset and a DST transition in March expose results that depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_export(spark) -> ParquetExport:
    return ParquetExport(spark, get_sample_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def large_sample_export(spark) -> ParquetExport:
    return ParquetExport(spark, get_sample_data_dir("sf0.1"))


@pytest.fixture(scope="session")
def awkward_export(spark, tmp_path_factory) -> ParquetExport:
    return write_export(
        spark, tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_export(spark, tmp_path_factory) -> ParquetExport:
    return write_export(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_export", "awkward_export"])
def any_export(request) -> ParquetExport:
    return request.getfixturevalue(request.param)


@pytest.fixture
def export_of(spark, tmp_path_factory):
    """Return a factory that builds an export from lists of rows."""
    return lambda **tables: write_export(
        spark, tmp_path_factory.mktemp("export"), **tables
    )


@pytest.fixture
def run(spark, export_of):
    """Return a function that runs a predefined query on an export built from lists of rows."""
    return lambda query, **tables: query(spark, export_of(**tables).folder)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark):
    with large_input_paths(spark):
        yield
