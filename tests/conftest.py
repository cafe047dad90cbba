import os
from pathlib import Path

import pytest

from chatlens import Archive, build_session
from tests.awkward_data import write_edge_case_folder


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with a large UTC offset and DST to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, tmp_path / "archive")
