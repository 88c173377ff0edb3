from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pitchside.core.session import build_session
from pitchside.plans.data_folder import DataFolder
from tests.builders import make_single_match_tables, write_tables
from tests.landing import LandingZone
from tests.settings import MANY_PARTITIONS, changed_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": (
                "-Xms4g -XX:+UseParallelGC -XX:+UseTransparentHugePages "
                "-XX:ReservedCodeCacheSize=1g"
            ),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use an unusual UTC offset.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def make_data(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFolder]:
    """Return a DataFolder factory. Tables passed to it override the single-match defaults."""

    def make_data_folder(**tables: list) -> DataFolder:
        data_dir = tmp_path_factory.mktemp("data")
        return DataFolder(
            spark, write_tables(data_dir, **make_single_match_tables() | tables)
        )

    return make_data_folder


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> Iterator[LandingZone]:
    """Yield an empty landing zone, using two shuffle partitions to limit state store overhead."""
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def many_partitions(settings: Callable[[dict[str, str]], None]) -> None:
    settings(MANY_PARTITIONS)
