from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.messy_tables import write_messy_tables
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def many_partitions(spark):
    """Simulate large-table query plans by disabling partition coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def short_parts(monkeypatch):
    """Lower the thresholds so that any user history with more than ten events is split."""
    monkeypatch.setattr("ebbtide.operators.features._MAX_PART_EVENTS", 10)
    monkeypatch.setattr("ebbtide.operators.features._MIN_SPLIT_PARTS", 3)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset, with edge-case rows added to every table that scales."""
    output_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(data_dir("sf0.001"), output_dir)
    return str(output_dir)
