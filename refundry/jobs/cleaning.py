"""Jobs that parse, deduplicate and enrich the raw export to build the canonical fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from refundry.audit import prepare_table_builders
from refundry.desk import Desk
from refundry.jobs.reports import write_table
from refundry.plans import lookups, tickets
from refundry.policy import DEFAULT_POLICY, Policy
from refundry.session import run_concurrently
from refundry.sources.outputs import PROCESSED, OutputWriter
from refundry.sources.schemas import DELIVERY_FILES
from refundry.sources.tables import TableReader


def parsed_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export's timestamp and numeric columns. Invalid values become null and no rows are dropped."""
    parsed = tickets.parse_lines(TableReader(spark, data_dir)["ticket_export"])
    return parsed.selectExpr(
        *tickets.IDENTITY_COLUMNS,
        *tickets.TIME_COLUMNS,
        "refund_amount_raw",
        "transfers",
        "csat_score",
    )


def kept_tickets(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Deduplicate tickets, preferring the new system's record, and add rupee amounts and reporting periods."""
    raw_tickets = TableReader(spark, data_dir)["ticket_export"].selectExpr(
        *tickets.CORE_COLUMNS
    )
    return tickets.deduplicate_tickets(
        raw_tickets, policy, in_reimport_pair=tickets.IS_REIMPORTED
    ).drop("refund_amount_inr")


def dropped_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the full export rows removed by deduplication and return their main columns."""
    tables = TableReader(spark, data_dir)
    writer = OutputWriter(tables, out_dir)
    duplicates = writer.table(
        PROCESSED,
        "dropped_duplicates",
        tickets.dropped(tables["ticket_export"], policy),
    )
    detail_columns = [
        "created_at",
        "status",
        "refund_amount_raw",
        "refund_reason_code",
        "in_reimport_pair",
    ]
    return duplicates.selectExpr(*tickets.IDENTITY_COLUMNS, *detail_columns)


def order_resolution(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Match each ticket to its referenced order, falling back to the customer's latest prior order of the product."""
    return (
        Desk(spark, data_dir, policy)
        .tickets("order_id", "order")
        .selectExpr("ticket_id", *lookups.ORDER_COLUMNS)
    )


def roster_assignment(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Look up the agent's team, tier, site and shift as of each ticket's creation date."""
    return (
        Desk(spark, data_dir, policy)
        .tickets("agent")
        .selectExpr("ticket_id", "agent_id", *lookups.ROSTER_COLUMNS)
    )


def canonical_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the fact table, partitioned by quarter, and the dropped duplicates. Fails on duplicate lookup keys."""
    desk = Desk(spark, data_dir, policy)
    desk.tables.require(DELIVERY_FILES)
    writer = OutputWriter(desk.tables, out_dir)
    builders = prepare_table_builders(desk, classified=False)

    def build_and_write(name: str) -> DataFrame:
        return write_table(writer, name, builders[name]())

    return run_concurrently(
        spark, {name: partial(build_and_write, name) for name in builders}
    )["canonical_tickets"]
