from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from plumbline.session import get_session
from plumbline.sources.outputs import Outputs
from tests import odd_tables
from tests.support import as_if_large, sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = get_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def dirty(tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("dirty"), odd_tables.dirty())


@pytest.fixture(scope="session")
def degenerate(tmp_path_factory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("degenerate"), odd_tables.degenerate()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), odd_tables.empty())


@pytest.fixture(params=["sample", "dirty", "degenerate"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def large(spark) -> Iterator[None]:
    with as_if_large(spark):
        yield


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "outputs"))
