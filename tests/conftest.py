"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession

from stowline.sources.catalog import temporary_database
from stowline.sources.stored_table import StoredTable
from tests.awkward_tables import write_tables
from tests.crashes import with_crash_injection
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local Spark session that retries a failed task once.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def crashable_tables():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_write", with_crash_injection(StoredTable._write))
        yield


@pytest.fixture
def large_table_plans(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def failures(spark, monkeypatch, tmp_path):
    """Fail the first attempt of every write task after it emits its rows.

    Returns a directory containing one marker file per failed attempt.
    """
    df_class = type(spark.range(0))
    get_original_writer = df_class.write.fget

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (tmp_path / str(task_context.taskAttemptId())).touch()
            raise RuntimeError("lost on purpose")

    def get_failing_writer(df):
        return get_original_writer(df.mapInArrow(fail_first_attempt, df.schema))

    monkeypatch.setattr(df_class, "write", property(get_failing_writer))
    return tmp_path


@pytest.fixture
def database(spark):
    with temporary_database(spark, "test") as temp_db:
        yield temp_db


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_tables(data_dir, Path(sample_dir), size=360)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_tables(data_dir, Path(sample_dir), size=0)
    return str(data_dir)
