import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return Path(root)


@pytest.fixture(scope="session")
def tables_root() -> Path:
    return data_root()


@pytest.fixture(scope="session")
def sf001(tables_root) -> str:
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(tables_root) -> str:
    return str(tables_root / "sf0.001")


@pytest.fixture(scope="session")
def spark():
    from assay.session import build_session
    session = build_session("assay-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="assay-test-ckpt-"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
