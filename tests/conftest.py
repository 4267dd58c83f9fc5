from __future__ import annotations

import os
import uuid
from functools import partial

import pytest

from ebbroute.session import build_session
from ebbroute.workspace import BLOCK_ROWS_CONF, BROADCAST_ROWS_CONF, session_settings
from tests.worlds import (
    make_node,
    generate_edge_case_dataset,
    make_elevation_update,
    sample,
    write_dataset,
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny plans, for which the JVM's optimising compiler never pays off.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("ebbroute-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager factory that temporarily overrides session settings."""
    return partial(session_settings, spark)


@pytest.fixture
def in_small_blocks(configured):
    """Lower the size thresholds so that small inputs exercise the large-scale code paths."""
    settings = {
        BROADCAST_ROWS_CONF: 2,
        BLOCK_ROWS_CONF: 60,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(settings):
        yield


@pytest.fixture(params=["default_limits", "in_small_blocks"])
def either_strategy(request):
    if request.param != "default_limits":
        request.getfixturevalue(request.param)


@pytest.fixture
def stages_of(spark):
    """Provide a function that runs a job and returns its result and stage metrics."""

    def measure(job):
        sc = spark.sparkContext
        group_id = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", group_id)
        try:
            result = job()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
        stage_ids = filter(
            tracker.getStageInfo,
            {stage_id for info in jobs for stage_id in info.stageIds},
        )
        return result, [store.lastStageAttempt(stage_id) for stage_id in stage_ids]

    return measure


@pytest.fixture
def largest_shuffle(stages_of):
    """Provide a function that runs a job and returns its result and max rows shuffled by a stage."""

    def measure(job):
        result, stages = stages_of(job)
        return result, max(stage.shuffleWriteRecords() for stage in stages)

    return measure


@pytest.fixture
def crowded_tables(configured, tmp_path):
    """Write towns and updates over the broadcast limit, and 4,000 samples in the first town's cell."""
    samples = [sample(i / 2**20, 0.0, 13) for i in range(4000)]
    towns = [make_node(i, i / 8, 0.0, place="town", population="8") for i in range(40)]
    updates = [make_elevation_update(i, i / 8, 0.0, -500, at=0) for i in range(40)]
    with configured(
        {BROADCAST_ROWS_CONF: 20, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield write_dataset(
            tmp_path,
            map_elements=towns,
            elevation_samples=samples,
            elevation_updates=updates,
        )


@pytest.fixture(scope="session")
def data_root() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_tables(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_dataset(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_tables", "odd_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)
