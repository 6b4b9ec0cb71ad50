import os
import time
from dataclasses import replace
from pathlib import Path

import pytest

from tests.helpers import create_dataframe
from tests.rows import make_customer, store
from tillstar.contract import RETAIL
from tillstar.plans.models.catalog import Models
from tillstar.session import build_session
from tillstar.settings import DEFAULTS, Settings
from tillstar.sources.tables import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use the system time zone. The session time zone is deliberately unusual, because
    # results must not depend on it.
    os.environ["TZ"] = "UTC"
    time.tzset()
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def settings(lake) -> Settings:
    """Return the default settings with ``lake_dir`` set to the test's temporary lake."""
    return replace(DEFAULTS, lake_dir=lake.path)


@pytest.fixture
def spark_conf(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(spark_conf):
    """Disable AQE partition coalescing so that small shuffles run across multiple tasks, as large ones do."""
    spark_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def models_of(spark):
    """Return a factory that builds models from staging rows. Stores and customers default to store 1 and customer 1."""

    def build_models(
        stores=(store(1),), customers=(make_customer(1),), transactions=(), events=()
    ) -> Models:
        table_names = [dataset.table("staging") for dataset in RETAIL]
        staging_rows = dict(
            zip(table_names, (stores, customers, transactions, events), strict=True)
        )
        return Models(
            spark, lambda name: create_dataframe(spark, staging_rows[name], name)
        )

    return build_models
