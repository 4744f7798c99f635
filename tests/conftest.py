import os
from pathlib import Path

import pytest

from tests import samples
from wardlens import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run many short queries, for which the optimising JIT costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to expose jobs that shift timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure, monkeypatch):
    """Simulate large joins by disabling auto-broadcast and lowering the key skew threshold."""
    monkeypatch.setattr("wardlens.operators.joins.ROWS_PER_LANE", 5)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def realistic(data_dir):
    """Path to a dataset with about 500 ICU stays."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir):
    """Path to a dataset with about 5,000 ICU stays, enough for model evaluation."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def write_tables(tmp_path_factory):
    """Write rows, given as lists of dicts per table, to a new folder of Parquet tables."""
    return lambda **rows: samples.write_tables(tmp_path_factory.mktemp("tables"), rows)


@pytest.fixture(scope="session")
def awkward(write_tables):
    return write_tables(**samples.generate_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def cohort(write_tables):
    return write_tables(**samples.small_cohort())
