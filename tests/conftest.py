from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quotewright.functions.calendar import TradingCalendar
from quotewright.runtime import session_builder
from quotewright.sources.lake import Lake
from quotewright.sources.schemas import INPUT_TABLES
from tests.awkward_market import generate_edge_case_tables
from tests.frames import write_table

# Test inputs are too small to benefit from the optimizing JIT compiler or a large young generation. Hadoop spawns a
# process for each local file it writes, so process launches must be cheap.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Xmn768m",
    "-Djdk.lang.Process.launchMechanism=VFORK",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("quotewright-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", " ".join(JVM_OPTIONS))
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables().items():
        write_table(data_dir, name, rows, n_files=3)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"), symbol_buckets=2)


@pytest.fixture(params=["caches kept", "caches lost"])
def executors_may_be_lost(
    request: pytest.FixtureRequest, spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Rerun a test with ``persist`` disabled to simulate lost cached blocks, forcing recomputation from lineage."""
    if request.param == "caches lost":
        monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)


@pytest.fixture(scope="session")
def calendar() -> TradingCalendar:
    """Return a trading calendar for January 2024, with holidays on Monday the 1st and Monday the 15th."""
    return TradingCalendar([date(2024, 1, 1), date(2024, 1, 15)])
