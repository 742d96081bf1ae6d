import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from studyflow.session import STARTUP_SETTINGS, apply_defaults
from studyflow.sinks.target import Target


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        **STARTUP_SETTINGS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # A time zone with DST exposes timezone-naive timestamps being treated as instants.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    with SparkSession.builder.master("local[*]").config(
        map=settings
    ).getOrCreate() as session:
        session.sparkContext.setLogLevel("OFF")
        session._jvm.System.setProperty(
            "derby.stream.error.file", str(tmp_dir / "derby.log")
        )
        yield apply_defaults(session)


@pytest.fixture
def target(spark):
    return Target.scratch(spark)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_folder():
    """Return the directory of generated feeds used for result comparison tests."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
