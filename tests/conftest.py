import os
from pathlib import Path

import pytest

from eventweir.operators.skew import ROWS_PER_TASK_SETTING
from eventweir.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Skip the optimizing JIT compiler: the suite runs thousands of queries too short to benefit from it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session with a low hot-key threshold, tiny Arrow batches and a fractional-offset time zone."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "8")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(params=["whole keys", "split keys"])
def either_spark(request, spark, cramped_spark):
    """Run a test against both the default plan and the skew-handling plan for hot keys."""
    return spark if request.param == "whole keys" else cramped_spark
