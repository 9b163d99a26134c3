"""Maintain the deduplicated ticket table by upserting export batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from refundry.functions.parsing import quarter_label
from refundry.functions.sql import literal
from refundry.operators.dedupe import keep_first
from refundry.operators.frames import with_columns
from refundry.plans import tickets
from refundry.policy import Policy
from refundry.sources.scratch import materialised
from refundry.sources.stored_table import StoredTable
from refundry.streaming.backlog import Backlog

_SCHEMA = """ticket_id STRING, source_system STRING, export_seq BIGINT, created_at TIMESTAMP_NTZ, month STRING,
             refund_reason_code STRING, refund_amount_norm DECIMAL(18,2), in_reimport_pair BOOLEAN,
             first_batch STRING, kept_batch STRING"""


def open_ticket_table(spark: SparkSession, state_dir: str) -> StoredTable:
    """Open the ticket table under ``state_dir``. It is empty until the first batch is merged."""
    return StoredTable(spark, f"{state_dir}/tickets", _SCHEMA, key=["ticket_id"])


def build_upsert_rows(
    table: StoredTable, lines_df: DataFrame, label: str, policy: Policy
) -> DataFrame:
    """Return the rows to upsert for the tickets in one batch of raw export lines.

    Existing and incoming rows are deduplicated together, so the merge is idempotent and independent of
    batch order.
    """
    metadata_cols = {
        "in_reimport_pair": "false",
        "first_batch": literal(label),
        "kept_batch": literal(label),
    }
    incoming_df = with_columns(
        tickets.clean_lines(lines_df, policy), **metadata_cols
    ).selectExpr(*table.columns)
    deduplicated_df = keep_first(
        incoming_df.unionByName(table.matching(lines_df.select("ticket_id"))),
        "ticket_id",
        tickets.dedupe_order(policy),
        reimported=f"max(in_reimport_pair) OR {tickets.IS_REIMPORTED}",
        earliest="min(first_batch)",
    )
    return with_columns(
        deduplicated_df, in_reimport_pair="reimported", first_batch="earliest"
    )


def merge_by_quarter(table: StoredTable, backlog: Backlog, policy: Policy) -> None:
    """Partition a backlog by calendar quarter in a single pass, then merge each quarter, oldest first.

    Batch IDs combine the quarter and backlog name, so late-arriving files for the same quarter are still merged.
    """
    if backlog.is_empty:
        return
    lines_df = get_pending_lines(table, backlog).selectExpr(
        *tickets.CORE_COLUMNS, f"{quarter_label('exported_at')} AS batch"
    )
    with materialised(lines_df, partition_by=["batch"]) as batches_df:
        for (label,) in sorted(batches_df.select("batch").distinct().collect()):
            quarter_df = batches_df.filter(f"batch = {literal(label)}")
            table.upsert(
                f"{label}-{backlog.name}",
                build_upsert_rows(table, quarter_df, label, policy),
            )
    backlog.mark_taken()


def get_pending_lines(table: StoredTable, backlog: Backlog) -> DataFrame:
    """Return backlog lines after the last merged quarter. The timestamp filter allows Parquet predicate pushdown."""
    merged_labels = [
        batch_id.partition("-")[0]
        for batch_id in table.batches
        if batch_id.endswith(f"-{backlog.name}")
    ]
    merged_quarters = [label.split("Q") for label in merged_labels if "Q" in label]
    if not merged_quarters:
        return backlog.lines
    year, quarter = map(int, merged_quarters[-1])
    resume_at = datetime(year + quarter // 4, quarter % 4 * 3 + 1, 1)
    return backlog.lines.filter(
        f"exported_at >= {literal(resume_at)} OR exported_at IS NULL"
    )
