import os
from pathlib import Path

import pytest

from gardien.session import build_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("scratch")
    session = build_session(
        "local[*]", 8,
        **{"spark.checkpoint.dir": str(scratch / "checkpoints"), "spark.sql.warehouse.dir": str(scratch / "warehouse")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
