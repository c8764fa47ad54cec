import os

import pytest

from benefold.operators import skew
from benefold.plans.uploads import records
from benefold.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.benefold.table.buckets": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale}/"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the smallest sample tables (scale factor 0.001)."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Directory of the medium sample tables (scale factor 0.01)."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with nulls, ties, duplicates and extreme values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def low_limits(request, monkeypatch):
    """Lower size thresholds so small tables exercise the code paths for large and skewed data."""
    if request.node.get_closest_marker("default_limits"):
        return
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 5)
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 40)
    monkeypatch.setattr(records, "LARGE_FILE_BYTES", 500)
