import os
from pathlib import Path

import pytest

from closebook.session import create_session
from closebook.storage.warehouse import Warehouse
from tests.awkward import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = create_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root of the sample landing directories."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), "month")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    landing_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(landing_dir)
    return landing_dir


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    landing_dir = tmp_path_factory.mktemp("empty")
    write_tables(landing_dir, {})
    return landing_dir


@pytest.fixture(scope="session")
def sample(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request) -> Path:
    """Parametrise a test over the sample, edge-case and empty landing directories."""
    return request.getfixturevalue(request.param)
