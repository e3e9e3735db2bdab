"""A shared Spark session, and fixtures that force large-graph plans on small test graphs."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skerry.operators import contraction
from skerry.plans import joins
from tests.odd_crawl import write_odd_crawl

# Force multiple partitions with multiple blocks each, and disable automatic broadcast joins.
_LARGE_GRAPH_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Far from UTC, so that any reliance on the session time zone produces wrong dates.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower every size threshold to trigger salting, hub splitting and deep contraction."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 6)
    monkeypatch.setattr(contraction, "BLOCK_BYTES", 1)
    monkeypatch.setattr(contraction, "MIN_ROWS_PER_TASK", 50)
    original_conf = {name: spark.conf.get(name) for name in _LARGE_GRAPH_SETTINGS}
    for name, value in _LARGE_GRAPH_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(params=["small", "as_if_large"])
def at_both_scales(request):
    """Run a test with the plans for small graphs, and again with those for large ones."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def small_crawl() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_crawl() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_crawl(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-crawl")
    write_odd_crawl(data_dir)
    return str(data_dir)
