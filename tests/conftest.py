"""Shared fixtures. Set the TEST_DATA_DIR environment variable to the directory containing the sample tables."""

import os
import threading
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from refundry.session import SPARK_CONF
from tests.comparison import ReferenceResults
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.stage.maxConsecutiveAttempts", "50")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Results must not depend on the time zone, so run the tests in one with daylight saving gaps.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_data_dir(scale):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_tables():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def stated(small_tables):
    return ReferenceResults(small_tables)


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows as input tables in a temporary directory and returns its path."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(settings):
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def shuffle_output_keeps_vanishing(spark):
    """Simulate shuffle data loss by unregistering map outputs every half second for up to six seconds."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def unregister_map_outputs():
        for _ in range(12):
            if not stop_event.wait(0.5):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=unregister_map_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
