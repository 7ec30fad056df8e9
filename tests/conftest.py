import os
from pathlib import Path

import pytest

from skyledger.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    overrides = {
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Marquesas",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("OFF")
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
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for one test, restoring it on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def rows_read(spark):
    """Return a function that runs an action and counts the input records read by its tasks."""
    jvm_context = spark.sparkContext._jsc.sc()

    def count_input_records(action) -> int:
        first_stage_id = jvm_context.dagScheduler().nextStageId()
        action()
        jvm_context.listenerBus().waitUntilEmpty()
        stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
        tracked_stage_ids = filter(
            spark.sparkContext.statusTracker().getStageInfo, stage_ids
        )
        return sum(
            jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in tracked_stage_ids
        )

    return count_input_records


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing and auto-broadcast joins so small inputs span multiple tasks like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
