import os
from pathlib import Path

import pytest
from basketlens.session import build_session
from basketlens.sources.store import Store
from tests.odd_shop import generate_edge_case_tables
from tests.skew import LARGE_TABLE_SETTINGS
from tests.support import write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "basketlens tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test queries are too small to benefit from the optimising JIT, but often reuse codegen.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Results must not depend on the session time zone or daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def market(data_root) -> str:
    """Return the path to a dataset with enough customers to evaluate estimates and models."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_shop(
        tmp_path_factory.mktemp("odd shop"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def large_tables(set_conf):
    """Configure Spark to plan and split joins as if the tables were too large to broadcast."""
    for name, value in LARGE_TABLE_SETTINGS.items():
        set_conf(name, value)
