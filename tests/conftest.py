import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session
from tests.support.awkward_data import generate_edge_case_tables
from tests.support.extreme_data import build_null_tables, build_extreme_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs run faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session


class Datasets(dict):
    """Dataset paths by name. Scale-factor datasets are resolved lazily from ``TEST_DATA_DIR``."""

    def __missing__(self, name: str) -> str:
        scale_factors = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}
        return os.path.join(os.environ["TEST_DATA_DIR"], scale_factors[name])


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Return retail dataset folders by name: three scale factors and four synthetic datasets."""
    return Datasets(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        extreme=write_tables(
            tmp_path_factory.mktemp("extreme"), **build_extreme_tables()
        ),
        blank=write_tables(tmp_path_factory.mktemp("blank"), **build_null_tables()),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def tables(tmp_path_factory) -> Callable[..., str]:
    """Write the given rows as retail tables in a new folder; other tables stay empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test."""
    originals = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            originals.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in originals.items():
        spark.conf.set(key, value)
