"""Report writers. Reports written to the public tier through this module are anonymised first."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from refundry.audit import Audit, MetricsAudit
from refundry.desk import Desk
from refundry.plans import business, privacy
from refundry.plans.presentation import sort_report
from refundry.policy import DEFAULT_POLICY, Policy
from refundry.session import run_concurrently
from refundry.sources.outputs import (
    PRIVATE,
    PROCESSED,
    PUBLIC,
    OutputWriter,
    OutputReader,
)

# Reports with names or free text are written twice: in full to the private tier, and anonymised to the public tier.
_PERSONAL_REPORTS = ("exception_register", "agent_monthly", "agent_totals")
_NON_PERSONAL_REPORTS = (
    "reason_summary",
    "quarterly_bridge",
    "target_sensitivity",
    "catchall_review_table",
)
AUDIT_REPORTS = (
    *((PRIVATE, name) for name in _PERSONAL_REPORTS),
    *(
        (PUBLIC, name)
        for name in (
            *_PERSONAL_REPORTS,
            "reconciliation_ledger",
            *_NON_PERSONAL_REPORTS,
        )
    ),
    (PROCESSED, "business_case"),
)
AUDIT_OUTPUTS = (
    (PROCESSED, "canonical_tickets"),
    (PROCESSED, "dropped_duplicates"),
    *AUDIT_REPORTS,
)


def write_table(outputs: OutputWriter, name: str, table: DataFrame) -> DataFrame:
    """Write the canonical fact table (partitioned by quarter) or the dropped duplicates; return the stored table."""
    return outputs.table(
        PROCESSED, name, table, ["quarter"] if name == "canonical_tickets" else []
    )


def write_report(
    outputs: OutputWriter,
    tier: str,
    name: str,
    report: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write a report as sorted CSV, or the business case as JSON, and return the stored report."""
    if name == "business_case":
        return outputs.document(
            tier, name, business.with_run_rate_quarters(report, policy)
        )
    if tier == PUBLIC:
        anonymise = (
            privacy.anonymise_ledger
            if name == "reconciliation_ledger"
            else privacy.anonymise
        )
        report = anonymise(report, policy)
    return outputs.report(tier, name, sort_report(name, report))


def write_results(
    outputs: OutputWriter, audit: Audit, reports: Sequence[tuple[str, str]]
) -> None:
    """Concurrently write the audit results specified as (tier, name) pairs."""

    def write_result(tier: str, name: str) -> DataFrame:
        return write_report(outputs, tier, name, audit[name], audit.policy)

    run_concurrently(
        outputs.spark,
        {report_key: partial(write_result, *report_key) for report_key in reports},
    )


def publish(desk: Desk, outputs: OutputWriter) -> Audit:
    """Write each of ``AUDIT_OUTPUTS`` as soon as its dependencies are ready, then commit them as one run."""
    audit = Audit(desk, partial(write_table, outputs))
    write_reports = partial(write_results, outputs, audit, AUDIT_REPORTS)
    run_concurrently(
        outputs.spark,
        {
            "dropped": lambda: audit.dropped_duplicates,
            "fact and reports": write_reports,
        },
    )
    outputs.commit(desk.classifier.name)
    return audit


def read_stored_results(
    stored_outputs: Mapping[tuple[str, str], DataFrame],
) -> dict[str, DataFrame]:
    """Return a run's outputs as audit results keyed by name, excluding the anonymised ones."""
    return {
        name: df
        for (tier, name), df in stored_outputs.items()
        if tier != PUBLIC or name in _NON_PERSONAL_REPORTS
    }


def load_or_create_audit(desk: Desk, run_dir: str | None, *, topics: bool) -> Audit:
    """Load the audit from ``run_dir`` if given; otherwise create a ``MetricsAudit``, which writes no output."""
    if run_dir is None:
        desk.require_audit_inputs()
        return MetricsAudit(desk, topics=topics)
    return Audit(
        desk,
        **read_stored_results(
            OutputReader(desk.tables.spark, run_dir).read_run(AUDIT_OUTPUTS, scan=True)
        ),
    )
