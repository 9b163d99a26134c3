"""Read and process export files with Structured Streaming."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from refundry.sources import files
from refundry.sources.schemas import SCHEMAS
from refundry.streaming.backlog import Backlog

BATCH_BYTES = 16 * 2**30

# Split even a small backfill into several batches, so a restart reprocesses only part of it.
_MIN_BATCHES = 3
# Keep staged files small enough to give every batch several tasks.
_FILES_PER_BATCH = 4
_MAX_STAGED_LINES = 1_000_000


def read_export_stream(
    spark: SparkSession, input_dir: str, **options: object
) -> DataFrame:
    """Stream ticket export Parquet files from ``input_dir`` and its subdirectories, using the declared schema.

    ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``.
    """
    # By default, Spark ignores files more than a week older than the newest file.
    read_options = {
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": BATCH_BYTES,
    } | options
    return (
        spark.readStream.schema(SCHEMAS["ticket_export"])
        .options(**read_options)
        .parquet(input_dir)
    )


def replay_backlog(
    backlog: Backlog,
    columns: Sequence[str],
    staging_dir: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay an export backlog as a stream, in micro-batches of up to roughly ``batch_bytes``.

    The selected ``columns`` are staged once as small files in ``staging_dir`` and reused on restart.
    """
    lines_df = backlog.lines
    backlog_dir = f"{staging_dir}/{backlog.name}"
    spark = lines_df.sparkSession
    marker_path = f"{staging_dir}/.{backlog.name}.staged"
    if not files.exists(spark, marker_path):
        lines_per_file = min(
            math.ceil(lines_df.count() / (_MIN_BATCHES * _FILES_PER_BATCH)),
            _MAX_STAGED_LINES,
        )
        lines_df.selectExpr(*columns).write.option(
            "maxRecordsPerFile", lines_per_file
        ).parquet(backlog_dir, mode="append")
        files.write_text(spark, marker_path, "")
    # Allow half a file of headroom so uneven file sizes do not cause an extra batch.
    target_bytes = math.ceil(
        files.size(spark, backlog_dir) / _MIN_BATCHES * (1 + 0.5 / _FILES_PER_BATCH)
    )
    return read_export_stream(
        spark, staging_dir, maxBytesPerTrigger=max(min(target_bytes, batch_bytes), 1)
    )


def start(
    stream_df: DataFrame,
    state_dir: str,
    process_batch: Callable[[DataFrame, str], None],
    *,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID, resuming from the checkpoint in ``state_dir``.

    On restart, an interrupted batch is replayed with the same ID. With a trigger ``interval`` such as
    ``"5 minutes"`` the query keeps running; without one it stops after processing all available files.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{state_dir}/checkpoint"
    )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, str(batch_id))
    ).start()
