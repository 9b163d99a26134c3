"""Jobs that detect possible refund-plus-replacement cases and duplicate refunds, and estimate their cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from refundry.desk import Desk
from refundry.explorer import RunExplorer
from refundry.functions.sql import literal
from refundry.jobs.reports import write_report
from refundry.operators.frames import with_columns
from refundry.plans import accounts, business, exceptions, exploring
from refundry.plans.classification import TEXT_COLUMNS, TextClassifier
from refundry.plans.lookups import ORDER_BASIS
from refundry.plans.presentation import sort_report
from refundry.plans.tickets import HAS_AMOUNT, HAS_REMEDY
from refundry.policy import DEFAULT_POLICY, POSITIVE_CLASSES, Policy
from refundry.sources.outputs import PRIVATE, PROCESSED, OutputWriter
from refundry.sources.scratch import materialise

_TICKET_ORDER_COLUMNS = (
    "ticket_id",
    "order_id",
    "order_inferred",
    "customer_id",
    "product_sku",
)


def _cases(desk: Desk, *extra_columns: str) -> DataFrame:
    """Return the flagged refunds. Order and agent lookups run after grading, so only these few rows are joined."""
    flagged_refunds = desk.graded(*exceptions.CASE_FACT_COLUMNS, *extra_columns).filter(
        "case_no > 0"
    )
    return desk.enrich(flagged_refunds, "order", "agent", among=HAS_REMEDY)


def build_register(desk: Desk) -> DataFrame:
    """Materialise the exception register without building the full canonical fact table."""
    cases = _cases(
        desk, "month", "quarter", "assigned_team", "source_system", *TEXT_COLUMNS
    )
    enriched_cases = desk.enrich(cases, "product", among=HAS_REMEDY)
    return materialise(
        exceptions.register(enriched_cases, desk.classifier, desk.policy)
    )


def exception_grades(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: TextClassifier | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Grade each refund on whether a replacement was also issued, based on its fields, note and order."""
    return (
        Desk(spark, data_dir, policy, classifier)
        .graded()
        .selectExpr("ticket_id", *exceptions.GRADE_COLUMNS)
    )


def exception_register(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    classifier: TextClassifier | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the private register of flagged refunds with evidence and replacement cost, highest confidence first."""
    desk = Desk(spark, data_dir, policy, classifier)
    writer = OutputWriter(desk.tables, out_dir)
    return write_report(
        writer, PRIVATE, "exception_register", build_register(desk), policy
    )


def exception_explorer(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dir: str | None = None,
    classes: Sequence[str] = POSITIVE_CLASSES,
    evidence_sources: Sequence[str] = (),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """List cases filtered by class and evidence source. An empty ``evidence_sources`` matches all sources."""
    if run_dir:
        return RunExplorer(spark, run_dir).cases(classes, evidence_sources)
    selected_cases = exceptions.select_cases(
        _cases(Desk(spark, data_dir, policy)), classes, evidence_sources
    )
    return with_columns(
        selected_cases, confidence=exceptions.CONFIDENCE, order_id_basis=ORDER_BASIS
    ).select(*exploring.CASE_LISTING_COLUMNS)


def exception_evidence(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dir: str | None = None,
    ticket_id: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the evidence source, message and note for one case, or for all cases if ``ticket_id`` is omitted."""
    if run_dir:
        return RunExplorer(spark, run_dir).evidence(ticket_id)
    desk = Desk(spark, data_dir, policy)
    cases = desk.graded("export_seq").filter("case_no > 0")
    selected_cases = (
        cases
        if ticket_id is None
        else cases.filter(f"ticket_id = {literal(ticket_id)}")
    )
    return desk.with_text(selected_cases).select(*exploring.CASE_EVIDENCE_COLUMNS)


def exception_breakdown(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count cases by class, confirmed cases by agent tier, and cross-ticket cases by order basis and reason."""
    return exceptions.build_breakdown(_cases(Desk(spark, data_dir, policy)))


def monthly_leakage(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate refund-plus-replacement cases by month and team: rate, confidence interval and replacement cost."""
    desk = Desk(spark, data_dir, policy)
    graded_refunds = desk.graded("created_at", "month", "product_sku", "agent_id")
    report = exceptions.monthly_leakage(
        desk.enrich(graded_refunds, "agent", "product", among=HAS_REMEDY), policy
    )
    return sort_report("monthly_leakage", report)


def replacement_partners(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find refunds whose order had a replacement issued on a different ticket."""
    desk = Desk(spark, data_dir, policy)
    remedy_tickets = desk.fact(
        *_TICKET_ORDER_COLUMNS, "has_refund", "replacement_issued", among=HAS_REMEDY
    )
    matched_refunds = desk.enrich(
        exceptions.find_cross_ticket_replacements(remedy_tickets),
        "order",
        among=HAS_REMEDY,
    )
    return matched_refunds.selectExpr(
        "ticket_id", "order_id", "order_join", "cross_ticket_partner", "partner_count"
    )


def repeat_refunds(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find possible duplicate refunds: different tickets with the same order and refund amount."""
    desk = Desk(spark, data_dir, policy)
    duplicates = exceptions.repeat_refunds(
        desk.fact(*_TICKET_ORDER_COLUMNS, "refund_amount_norm", among=HAS_AMOUNT)
    )
    return desk.enrich(duplicates, "order", among=HAS_AMOUNT).selectExpr(
        "ticket_id",
        "order_id",
        "order_join",
        "refund_amount_norm",
        "same_amount_tickets",
        "other_ticket_id",
    )


def linked_account_groups(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find connected components of accounts that reference each other's orders, and sum their refunds."""
    desk = Desk(spark, data_dir, policy)
    tickets = desk.tickets().selectExpr(
        "ticket_id", "customer_id", "order_id", "has_refund", "refund_amount_norm"
    )
    return accounts.find_linked_accounts(
        materialise(tickets), desk.tables["shop_orders"]
    )


def business_case(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    classifier: TextClassifier | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate the quarterly cost of confirmed double remedies and the savings at the target rate; write as JSON."""
    desk = Desk(spark, data_dir, policy, classifier)
    writer = OutputWriter(desk.tables, out_dir)
    report = business.business_case(desk.graded_alone("product"), policy)
    return write_report(writer, PROCESSED, "business_case", report, policy).drop(
        "quarters"
    )


def target_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: TextClassifier | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate the quarterly savings for each assumed residual rate of double remedies."""
    graded_refunds = Desk(spark, data_dir, policy, classifier).graded_alone("product")
    report = business.build_sensitivity_table(
        business.business_case(graded_refunds, policy), policy
    )
    return sort_report("target_sensitivity", report)


def review_workload(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the monthly hours and cost of manually reviewing every flagged case."""
    desk = Desk(spark, data_dir, policy)
    tickets = desk.fact(*exceptions.GRADING_INPUTS, "quarter")
    return business.review_workload(tickets, exceptions.grade(tickets), policy)
