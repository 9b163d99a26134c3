"""Spark session setup and concurrent execution of independent actions."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

SPARK_CONF = {
    # The plans rely on adaptive query execution for join strategies, partition counts and skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One audit compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Every sort and aggregate first zeroes a whole memory page, up to 64 MB by default regardless of row count.
    "spark.buffer.pageSize": "4m",
    # Spark regenerates the plan description after every stage, and the verbose format is slow for these wide plans.
    "spark.sql.ui.explainMode": "simple",
    # No job adds classes to its session, so avoid a driver round trip for each class lookup in generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(app_name: str = "refundry") -> SparkSession:
    """Get or create a session with the config that the jobs require. Master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in one JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def register_pickle_by_value(module_name: str) -> None:
    """Serialise a module's functions by value, so that executors do not need this library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently, so that their stages can overlap.

    All actions finish before the first failure is raised. They inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in futures.items()}
