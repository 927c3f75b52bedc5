import os
from itertools import count
from pathlib import Path

import pytest

from custometry.session import build_session
from custometry.sources.schemas import TABLES
from tests.rows import write_rows
from tests.variants import make_empty_copy, make_adversarial_copy

# Force small tables through the large-table code paths, in a time zone with daylight saving time.
STRESS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.custometry.maxBroadcastRows": "0",
    "spark.custometry.maxGroupRows": "50",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def strained(spark):
    session = spark.newSession()
    for key, value in STRESS_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def tiny():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def hostile(sample, tmp_path_factory):
    return str(make_adversarial_copy(sample, tmp_path_factory.mktemp("hostile")))


@pytest.fixture(scope="session")
def empty(tiny, tmp_path_factory):
    return str(make_empty_copy(tiny, tmp_path_factory.mktemp("empty")))


@pytest.fixture
def extract(spark, tmp_path):
    """Return a factory that writes input tables from lists of dicts. Omitted columns are null; omitted tables are empty."""
    counter = count()

    def make_extract(**tables) -> str:
        data_dir = tmp_path / f"extract-{next(counter)}"
        for table in TABLES:
            write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
        return str(data_dir)

    return make_extract
