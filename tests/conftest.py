import os
import tempfile

import pytest

from textmod.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{scale}")


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "textmod-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "8g"})
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="textmod-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return sf_dir("0.01")


def shuffles(df) -> int:
    """How often the plan of ``df`` moves rows between tasks; broadcasts don't count."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
