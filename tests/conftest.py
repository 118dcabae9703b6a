from __future__ import annotations

import os
from pathlib import Path

import pytest

from starhouse import Warehouse, build_session
from tests.extracts import generate_edge_case_extracts, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    # Tests are short, so limit the time the JVM spends on JIT compilation.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.extraJavaOptions": f"{jvm_options} -Dderby.system.home={base_dir}",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast and partition coalescing to plan small inputs like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_extracts()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"), {})
