from __future__ import annotations

import os
from pathlib import Path

import pytest

from fieldsieve.operators.analysis import Analyzer
from fieldsieve.operators.scale import BROADCAST_SETTING
from fieldsieve.plans.analysis import GradingSetup
from fieldsieve.session import build_session
from tests.support import EXAMPLES


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Shanghai",
        "spark.sql.debug.maxToStringFields": "200",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
    }
    # Allow one retry per task to mimic a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    """Return the dataset directory for query tests. TEST_DATA_SET selects a sibling directory."""
    return str(data_root / os.environ.get("TEST_DATA_SET", "sf0.01"))


@pytest.fixture(scope="session")
def example_setup(spark, tmp_path_factory) -> GradingSetup:
    """Return a grading config that uses the example sheets and example training data."""
    return GradingSetup(
        model_dir=str(tmp_path_factory.mktemp("model")),
        label_catalog=EXAMPLES / "labels.csv",
        risk_rules=EXAMPLES / "rules.csv",
        examples=EXAMPLES / "labelled_fields.csv",
    )


@pytest.fixture(scope="session")
def analyzer(spark, example_setup) -> Analyzer:
    return example_setup.load(spark)


@pytest.fixture
def limit_broadcasts(spark):
    """Yield a broadcast limit setter, used to force small tables onto the large-table code path."""
    yield lambda max_bytes: spark.conf.set(BROADCAST_SETTING, str(max_bytes))
    spark.conf.unset(BROADCAST_SETTING)
