"""Jobs that incrementally update results under ``state_dir`` instead of recomputing the full history.

Rerun a job with the same ``state_dir`` to process new data or to resume after an interruption.
Streaming jobs read the Parquet files in ``arrivals_dir``, or backfill from the stored export if it is omitted.
In both cases, each micro-batch is limited to approximately ``batch_bytes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refundry.desk import Desk
from refundry.policy import DEFAULT_POLICY, Policy
from refundry.sources import scratch
from refundry.sources.tables import TableReader
from refundry.streaming import arrivals, upsert
from refundry.streaming.backlog import Backlog
from refundry.streaming.health import LiveExportHealth
from refundry.streaming.live import (
    LiveExceptions,
    LiveRefundTotals,
    LiveResult,
    LiveTickets,
)


def _resolve_state_dir(spark: SparkSession, state_dir: str | None) -> str:
    return str(state_dir) if state_dir else scratch.new_scratch_path(spark, "state")


def _process_pending_batches(
    result: LiveResult | LiveExportHealth,
    tables: TableReader,
    arrivals_dir: str | None,
    batch_bytes: int,
) -> DataFrame:
    if arrivals_dir:
        stream = arrivals.read_export_stream(
            tables.spark, arrivals_dir, maxBytesPerTrigger=batch_bytes
        )
        result.follow(stream).awaitTermination()
    elif not (backlog := Backlog(tables, result.state_dir)).is_empty:
        stream = arrivals.replay_backlog(
            backlog, result.inputs, f"{result.state_dir}/backfill", batch_bytes
        )
        result.follow(stream).awaitTermination()
        backlog.mark_taken()
    return result.read()


def canonical_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    state_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert the export into the stored ticket table, one export quarter at a time, and return the table."""
    state_path = _resolve_state_dir(spark, state_dir)
    table = upsert.open_ticket_table(spark, state_path)
    upsert.merge_by_quarter(
        table, Backlog(TableReader(spark, data_dir), state_path), policy
    )
    return table.read()


def stream_canonical_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    arrivals_dir: str | None = None,
    state_dir: str | None = None,
    batch_bytes: int = arrivals.BATCH_BYTES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Update the ticket table, including order and roster lookups, as export rows arrive."""
    desk = Desk(spark, data_dir, policy)
    return _process_pending_batches(
        LiveTickets(desk, _resolve_state_dir(spark, state_dir)),
        desk.tables,
        arrivals_dir,
        batch_bytes,
    )


def stream_monthly_refunds(
    spark: SparkSession,
    data_dir: str,
    *,
    arrivals_dir: str | None = None,
    state_dir: str | None = None,
    batch_bytes: int = arrivals.BATCH_BYTES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally update refund totals by month and reason, correcting them when a ticket record is superseded."""
    desk = Desk(spark, data_dir, policy)
    return _process_pending_batches(
        LiveRefundTotals(desk, _resolve_state_dir(spark, state_dir)),
        desk.tables,
        arrivals_dir,
        batch_bytes,
    )


def stream_exception_grades(
    spark: SparkSession,
    data_dir: str,
    *,
    arrivals_dir: str | None = None,
    state_dir: str | None = None,
    batch_bytes: int = arrivals.BATCH_BYTES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally update the exception queue, regrading refunds when a replacement for their order arrives later."""
    desk = Desk(spark, data_dir, policy)
    return _process_pending_batches(
        LiveExceptions(desk, _resolve_state_dir(spark, state_dir)),
        desk.tables,
        arrivals_dir,
        batch_bytes,
    )


def stream_export_health(
    spark: SparkSession,
    data_dir: str,
    *,
    arrivals_dir: str | None = None,
    state_dir: str | None = None,
    batch_bytes: int = arrivals.BATCH_BYTES,
) -> DataFrame:
    """Monitor each daily export as it arrives: volume, parse failures and lateness by source."""
    health = LiveExportHealth(spark, _resolve_state_dir(spark, state_dir))
    return _process_pending_batches(
        health, TableReader(spark, data_dir), arrivals_dir, batch_bytes
    )
