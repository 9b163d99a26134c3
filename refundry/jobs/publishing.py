"""Jobs that de-identify and publish results for external use, and query the published files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refundry.audit import Audit
from refundry.desk import Desk
from refundry.jobs.exceptions import build_register
from refundry.jobs.reports import write_report, write_results
from refundry.plans import (
    agents,
    business,
    headlines,
    privacy,
    reconciliation,
    refunds,
    reviews,
)
from refundry.plans.classification import TEXT_COLUMNS
from refundry.policy import DEFAULT_POLICY, Policy
from refundry.session import run_concurrently
from refundry.sources.outputs import PRIVATE, PUBLIC, OutputWriter
from refundry.sources.published import read_published
from refundry.sources.tables import TableReader

_PUBLIC_AGGREGATES = (
    "quarterly_bridge",
    "reason_summary",
    "agent_totals",
    "target_sensitivity",
)


def pseudonymised_tickets(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return ticket-level facts with stable pseudonyms in place of ticket, customer, order, agent and product IDs."""
    tickets = Desk(spark, data_dir, policy).tickets("order_id")
    facts = tickets.selectExpr(
        *privacy.ID_PREFIXES, "month", "refund_reason_code", "refund_amount_norm"
    )
    return privacy.anonymise(facts, policy)


def pseudonym_collisions(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count hash collisions among the short pseudonyms. Collisions are expected with millions of IDs."""
    return privacy.count_pseudonym_collisions(
        Desk(spark, data_dir, policy).tickets("order_id"), policy
    )


def name_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agent names and name tokens to redact from free text, in the order they are applied."""
    return privacy.name_dictionary(TableReader(spark, data_dir)["agent_roster"])


def redacted_ticket_text(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Redact customer names, agent names, email addresses and phone numbers from every message and note."""
    desk = Desk(spark, data_dir, policy)
    texts = desk.tickets().selectExpr("ticket_id", "customer_id", *TEXT_COLUMNS)
    redacted = privacy.redact(
        texts, desk.tables["shop_customers"], desk.tables["agent_roster"], desk.export
    )
    return redacted.drop("customer_id")


def public_exception_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the exception register without names or free text. Pseudonyms remain valid join keys across files."""
    desk = Desk(spark, data_dir, policy)
    writer = OutputWriter(desk.tables, out_dir)
    return write_report(
        writer, PUBLIC, "exception_register", build_register(desk), policy
    )


def public_agent_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write both agent tables to the private tier with names and to the public tier with pseudonyms."""
    desk = Desk(spark, data_dir, policy)
    writer = OutputWriter(desk.tables, out_dir)
    report_names = ("agent_totals", "agent_monthly")
    audit = Audit(desk, canonical_tickets=desk.fact(*agents.INPUTS))
    write_results(
        writer,
        audit,
        [(tier, name) for tier in (PRIVATE, PUBLIC) for name in report_names],
    )
    return writer.written[PUBLIC, "agent_totals"]


def public_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the reconciliation ledger with pseudonymised agent IDs in its row labels."""
    desk = Desk(spark, data_dir, policy)
    writer = OutputWriter(desk.tables, out_dir)
    ledger = Audit(
        desk, canonical_tickets=desk.fact(*reconciliation.LEDGER_INPUTS)
    ).reconciliation_ledger
    return write_report(writer, PUBLIC, "reconciliation_ledger", ledger, policy)


def publish_leak_audit(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Scan reports for names, free text and raw ticket IDs before release, with two private reports as controls."""
    desk = Desk(spark, data_dir, policy)
    audit = Audit(
        desk, canonical_tickets=desk.fact(*agents.INPUTS, *reconciliation.LEDGER_INPUTS)
    )
    private_reports = run_concurrently(
        spark,
        {
            "exception_register": lambda: build_register(desk),
            "agent_totals": lambda: audit.agent_totals,
            "reconciliation_ledger": lambda: audit.reconciliation_ledger,
        },
    )
    return privacy.audit_pii_leaks(
        {
            "exception_register": private_reports["exception_register"],
            "agent_totals": private_reports["agent_totals"],
            "public_exception_export": privacy.anonymise(
                private_reports["exception_register"], policy
            ),
            "public_agent_export": privacy.anonymise(
                private_reports["agent_totals"], policy
            ),
            "public_ledger": privacy.anonymise_ledger(
                private_reports["reconciliation_ledger"], policy
            ),
            "public_review_summary": reviews.public_summary(
                reviews.sheet_counts(desk.tables["review_labels"])
            ),
        }
    )


def headlines_from_files(
    spark: SparkSession, public_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the public headline metrics from the four aggregates in ``public_dir`` without reading raw records."""
    bridge, reasons, agent_totals, scenarios = read_published(
        spark, public_dir, *_PUBLIC_AGGREGATES
    )
    return headlines.public_headlines(
        bridge=bridge,
        reasons=reasons,
        agents=agent_totals,
        scenarios=scenarios,
        policy=policy,
    )


def published_headlines(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the four public aggregates, then compute the headline metrics from those files only."""
    desk = Desk(spark, data_dir, policy)
    writer = OutputWriter(desk.tables, out_dir)
    audit = Audit(
        desk,
        canonical_tickets=desk.fact(
            *agents.INPUTS, *reconciliation.BRIDGE_INPUTS, *business.INPUTS
        ),
    )
    write_results(writer, audit, [(PUBLIC, name) for name in _PUBLIC_AGGREGATES])
    return headlines_from_files(spark, f"{writer.folder}/{PUBLIC}", policy=policy)


def published_reason_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the reason summary, then compute overall and per-reason totals from that file only."""
    desk = Desk(spark, data_dir, policy)
    writer = OutputWriter(desk.tables, out_dir)
    write_report(
        writer,
        PUBLIC,
        "reason_summary",
        refunds.summarise_by_reason(desk.refunds()),
        policy,
    )
    return headlines.reason_rollup(
        *read_published(spark, f"{writer.folder}/{PUBLIC}", "reason_summary")
    )
