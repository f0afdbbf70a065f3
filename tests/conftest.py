import os
from pathlib import Path

import pytest

from farelane.models.published import get_or_build_models
from farelane.schemas import INPUT_SCHEMAS
from farelane.session import build_session
from farelane.workspace import Workspace
from tests import odd_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("farelane tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the medium-sized sample dataset (scale factor 0.01)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to small edge-case tables with boundary values, nulls, ties, duplicates and hot keys."""
    input_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.build().items():
        write_table(input_dir, name, rows)
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset in which all tables are empty except the two lookup tables."""
    input_dir = tmp_path_factory.mktemp("empty")
    lookup_tables = {
        "locations": odd_tables.LOCATIONS,
        "car_classes": odd_tables.CAR_CLASSES,
    }
    for name in INPUT_SCHEMAS:
        write_table(input_dir, name, lookup_tables.get(name, []))
    return str(input_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture(scope="session")
def trained(spark, sample_dir):
    """Zones, price rules and fare model, trained on the sample dataset once per test session."""
    return get_or_build_models(
        Workspace(spark, sample_dir), price_rules=True, fare_model=True
    )
