import os

import pytest
from pyspark.sql import DataFrameWriter

from ratecast.session import build_session
from ratecast.sources.tables import CommitLog
from tests import made_up
from tests.support import with_plan_capture, with_commit_failpoints

# Disable the optimising JIT compiler, whose overhead outweighs its benefit for short queries on small inputs.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def instrumented_writes():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "commit", with_commit_failpoints(CommitLog.commit))
        for method in ("parquet", "saveAsTable"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_capture(getattr(DataFrameWriter, method)),
            )
        yield


@pytest.fixture(scope="session")
def dataset():
    """A dataset with enough ratings for the accuracy bounds to hold."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dataset(spark, tmp_path_factory):
    """A small synthetic dataset with a known signal and edge-case rows in every table."""
    return made_up.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def configure(spark):
    """Override the session's configuration for the duration of one test."""
    original_conf = {}

    def override_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
