import os
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables, write_data_folder
from tests.helpers import as_if_huge
from viewmart.operators.keyed_table import KeyedTable
from viewmart.session import local_session
from viewmart.sources.table import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.hadoop.fs.viewfs.mounttable.tests.link./lake": tmp_path_factory.mktemp(
            "lake"
        ).as_uri(),
        "spark.sql.ui.explainMode": "simple",
    }
    session = local_session(memory="4g", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> Path:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture
def new_table(spark, tmp_path):
    return lambda name: Table(spark, str(tmp_path / name))


@pytest.fixture
def new_keyed_table(spark, tmp_path):
    return lambda name: KeyedTable(spark, str(tmp_path / name))


@pytest.fixture
def at_scale(spark):
    with as_if_huge(spark):
        yield
