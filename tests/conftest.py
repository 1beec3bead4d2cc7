import pytest
from pyspark.sql import SparkSession

from somasift.session import build_session
from tests.awkward_cohort import write_edge_case_cohort
from tests.support import sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with a non-UTC time zone to expose hidden time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_cohort(folder)
    return str(folder)


@pytest.fixture(scope="session")
def small() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark: SparkSession):
    """Yield a function that overrides session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings) -> None:
    """Disable partition coalescing and auto-broadcast so small tables behave like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
