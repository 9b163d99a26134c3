"""Materialise intermediate tables in the cluster's shared checkpoint folder, so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from refundry.session import is_local
from refundry.sources import files

# Scratch root on the default file system, used when the session has no checkpoint folder configured.
_DEFAULT_ROOT = "/tmp/checkpoints"

Store = Callable[[DataFrame], DataFrame]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing has used yet."""
    return (
        f"{_get_scratch_root(spark).rstrip('/')}/refundry/{prefix}-{uuid.uuid4().hex}"
    )


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    default_root = files.qualify_path(spark, _DEFAULT_ROOT)
    if default_root.startswith("file:") and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return default_root


def materialise(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage and giving the planner its size.

    The scratch folder is deleted when the application exits.
    """
    path = new_scratch_path(frame.sparkSession, "table")
    materialised_df = _store(frame, path, partition_by)
    _remove_at_exit(frame.sparkSession, path)
    return materialised_df


def materialise_bucketed(
    frame: DataFrame, keys: Sequence[str], num_buckets: int | None = None
) -> DataFrame:
    """Like ``materialise``, but bucketed so joins on ``keys`` avoid a shuffle (default: one bucket per shuffle partition).

    Spark only tracks bucketing in its catalog. The catalog entry is dropped as soon as the table is resolved.
    """
    spark = frame.sparkSession
    path = files.qualify_path(spark, new_scratch_path(spark, "table"))
    table_name = f"refundry_{uuid.uuid4().hex}"
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    _build_scratch_writer(frame).bucketBy(num_buckets, *keys).saveAsTable(
        table_name, "parquet", path=path
    )
    _remove_at_exit(spark, path)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _remove_at_exit(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = files.resolve_path(spark, scratch_path)
    file_system.deleteOnExit(hadoop_path)


@contextmanager
def materialised(
    frame: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like ``materialise``, but delete the scratch folder on context exit. Intended for long-running streams."""
    path = new_scratch_path(frame.sparkSession, "table")
    materialised_df = _store(frame, path, partition_by)
    file_system, hadoop_path = files.resolve_path(frame.sparkSession, path)
    try:
        yield materialised_df
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def workspace() -> Iterator[Store]:
    """Yield a function like ``materialise`` whose tables are all deleted on context exit."""
    with ExitStack() as stack:
        yield lambda frame: stack.enter_context(materialised(frame))


def _build_scratch_writer(frame: DataFrame) -> DataFrameWriter:
    """Build a writer that skips the ``_SUCCESS`` marker, since scratch tables have no external readers."""
    return frame.write.mode("errorifexists").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


def _store(frame: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    _build_scratch_writer(frame).parquet(path, partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
