import os
import tempfile

import pytest

from newsloom.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    """Folder of one scale factor, or of the small odd-rows copy for ``"odd"``."""
    return os.path.join(data_root(), "odd" if sf == "odd" else f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="newsloom-tests-")
    s = build_session("local[4]", "newsloom-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "newsloom.output.dir": os.path.join(scratch, "out"),
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
