"""Reconcile the raw export's refund total with the canonical total, with evidence for each adjustment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from refundry.audit import Audit
from refundry.desk import Desk
from refundry.jobs.reports import write_report
from refundry.plans import migration, reconciliation, second_opinion
from refundry.plans.presentation import sort_report
from refundry.policy import DEFAULT_POLICY, Policy
from refundry.sources.outputs import PRIVATE, OutputWriter
from refundry.sources.tables import TableReader


def _quarter_sums(desk: Desk) -> DataFrame:
    return reconciliation.sum_by_quarter(
        reconciliation.sum_export_lines(desk.lines()), desk.refunds()
    )


def quarterly_bridge(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Break down the difference between the raw and canonical refund totals, by quarter and overall."""
    desk = Desk(spark, data_dir, policy)
    report_df = reconciliation.build_bridge(_quarter_sums(desk))
    return sort_report("quarterly_bridge", report_df)


def bridge_waterfall(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the bridge as waterfall steps in both orders, since order affects the amount attributed to each cause."""
    desk = Desk(spark, data_dir, policy)
    report_df = reconciliation.build_waterfall(_quarter_sums(desk))
    return sort_report("bridge_waterfall", report_df)


def reconciliation_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the ledger reconciling the raw and canonical totals, by source, period, reason and agent."""
    desk = Desk(spark, data_dir, policy)
    outputs = OutputWriter(desk.tables, out_dir)
    ledger_df = Audit(
        desk, canonical_tickets=desk.fact(*reconciliation.LEDGER_INPUTS)
    ).reconciliation_ledger
    return write_report(outputs, PRIVATE, "reconciliation_ledger", ledger_df, policy)


def source_split(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each source system's row count and refund total before and after cleaning."""
    desk = Desk(spark, data_dir, policy)
    return reconciliation.source_split(desk.lines(), desk.refunds())


def period_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    reported_at: datetime = datetime(2025, 10, 1),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Show how late-arriving and re-imported rows changed the monthly figures reported as of ``reported_at``."""
    report_df = reconciliation.build_restatement(
        TableReader(spark, data_dir)["ticket_export"], reported_at, policy
    )
    return sort_report("period_restatement", report_df)


def independent_totals(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Recompute the key totals directly from the raw text to cross-check the main run."""
    return second_opinion.independent_totals(
        TableReader(spark, data_dir)["ticket_export"], policy
    )


def unit_scale_evidence(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check whether legacy amounts are 100 times too large, using re-imported pairs and retail prices."""
    desk = Desk(spark, data_dir, policy)
    return migration.unit_scale_evidence(
        desk.lines("product"), desk.refunds("product"), policy
    )


def note_amount_agreement(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare the refund field with the rupee amounts quoted in agent notes."""
    return migration.compare_note_amounts(Desk(spark, data_dir, policy).refunds())


def note_amount_summary(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the refund notes that quote an amount, and how many of those match the refund field."""
    return migration.note_amount_counts(
        note_amount_agreement(spark, data_dir, policy=policy)
    )


def duplicate_field_diff(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report the fields that differ between a ticket's duplicates, so deduplication does not hide conflicts."""
    return migration.compare_duplicate_fields(
        TableReader(spark, data_dir)["ticket_export"], policy
    )


def cutover_profile(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count rows and re-imports by source system, before and after the cutover to the new help desk."""
    return migration.cutover_profile(Desk(spark, data_dir, policy).lines(), policy)
