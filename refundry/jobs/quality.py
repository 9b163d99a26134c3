"""Data profiling and quality checks for the input tables and audit results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refundry.audit import Audit
from refundry.desk import Desk
from refundry.jobs.reports import load_or_create_audit, write_report
from refundry.plans import (
    checks,
    classification,
    exceptions,
    profiling,
    tickets,
    trials,
)
from refundry.plans.classification import TextClassifier
from refundry.policy import DEFAULT_POLICY, Policy
from refundry.sources.outputs import PUBLIC, OutputWriter
from refundry.sources.tables import TableReader


def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five source tables: row counts, blank values per column and date ranges."""
    return profiling.profile_columns(TableReader(spark, data_dir))


def join_key_audit(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Profile join key uniqueness. If ``strict``, raise on duplicate order, customer or product keys."""
    tables = TableReader(spark, data_dir)
    if strict:
        profiling.require_unique_keys(tables)
    return profiling.profile_join_keys(tables)


def join_coverage(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the tickets matched by each lookup join, by match type."""
    desk = Desk(spark, data_dir, policy)
    return profiling.lookup_coverage(
        desk.tickets("order_id", "order", "agent"), desk.tables
    )


def key_checks(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check that deduplication preserved every ticket, dropped only legacy duplicates and left unique IDs."""
    desk = Desk(spark, data_dir, policy)
    canonical_df = desk.fact(*exceptions.GRADING_INPUTS)
    cases_df = exceptions.grade(canonical_df).filter("case_no > 0")
    return checks.run_key_checks(
        desk.export,
        canonical_df,
        tickets.dropped(desk.export, policy),
        cases_df,
        policy,
    )


def tie_out_checks(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Reconcile the run's totals with the independent recomputation, and the reports with the canonical total."""
    desk = Desk(spark, data_dir, policy)
    canonical_df = desk.fact(*checks.TIE_OUT_INPUTS)
    duplicates_df = tickets.dropped(desk.export, policy)
    return Audit(
        desk, canonical_tickets=canonical_df, dropped_duplicates=duplicates_df
    ).tie_out_checks


def domain_checks(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Validate amounts and reason codes against the help desk's business rules."""
    desk = Desk(spark, data_dir, policy)
    tickets_df = classification.blank_text_unless(desk.tickets("product"), "has_refund")
    return checks.domain_checks(desk.classifier.add_signals(tickets_df), policy)


def reference_checks(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check the referential integrity and consistency of each ticket's agent, order, product and customer."""
    desk = Desk(spark, data_dir, policy)
    return checks.run_lookup_checks(
        desk.tickets("order_id", "order", "agent", "product", "customer")
    )


def quality_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dir: str | None = None,
    out_dir: str | None = None,
    classifier: TextClassifier | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run all 26 quality checks on the audit stored in ``run_dir``, or on a new one, and write the results."""
    desk = Desk(spark, data_dir, policy, classifier)
    outputs = OutputWriter(desk.tables, out_dir)
    results_df = load_or_create_audit(desk, run_dir, topics=False).quality_checks
    return write_report(outputs, PUBLIC, "quality_checks", results_df, policy)


def order_inference_accuracy(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Measure inference accuracy on masked order IDs by candidate count, and how much depends on inferred IDs."""
    desk = Desk(spark, data_dir, policy)
    resolved_df = desk.fact(
        *exceptions.GRADING_INPUTS,
        "order_join",
        "customer_id",
        "product_sku",
        "created_at",
    )
    return trials.inference_accuracy(resolved_df, desk.tables["shop_orders"])
