"""Fixtures shared by all tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from secondcart.config import TRAIN, VALIDATION
from secondcart.modeling.training_set import TrainingSet, filter_splits
from secondcart.session import build_session
from secondcart.sources.scratch import materialize
from secondcart.sources.stored import Store
from tests import made_up

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A Spark session in a time zone with daylight saving time, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """An empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    """A small marketplace dataset covering edge cases."""
    return made_up.make_edge_case_marketplace()


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory) -> str:
    """A data folder containing the ``odd_rows`` tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture(scope="session")
def planted(spark) -> DataFrame:
    """A synthetic panel whose label depends on known features."""
    return materialize(
        spark.createDataFrame(made_up.make_synthetic_panel()).repartition(3), "planted"
    )


@pytest.fixture(scope="session")
def training(planted) -> TrainingSet:
    """The train split of ``planted``, with all its features."""
    return TrainingSet.learn(filter_splits(planted, TRAIN), made_up.SYNTHETIC_FEATURES)


@pytest.fixture(scope="session")
def validation(planted) -> DataFrame:
    """The validation split of ``planted``."""
    return filter_splits(planted, VALIDATION)
