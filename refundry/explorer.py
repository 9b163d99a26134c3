"""Query a saved audit run using only its outputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from refundry.functions.sql import literal
from refundry.jobs.reports import AUDIT_OUTPUTS
from refundry.operators.frames import union_by_name
from refundry.plans import exceptions, exploring
from refundry.plans.refunds import RefundFilter
from refundry.sources.outputs import PRIVATE, PROCESSED, OutputReader


class RunExplorer:
    """Read-only query interface over the output directory of one audit run.

    The constructor scans no rows. It rejects a directory that is incomplete or mixes runs, listing the invalid outputs.
    """

    def __init__(self, spark: SparkSession, run_dir: str) -> None:
        outputs = OutputReader(spark, run_dir).read_run(AUDIT_OUTPUTS, scan=False)
        self.all_refunds = outputs[PROCESSED, "canonical_tickets"].filter("has_refund")
        self.all_cases = outputs[PRIVATE, "exception_register"]

    def refunds(self, selection: RefundFilter) -> DataFrame:
        """Return the refunds that match every filter in ``selection``."""
        return selection.apply(self.all_refunds).select(
            *exploring.REFUND_LISTING_COLUMNS
        )

    def cases(
        self, classes: Sequence[str], evidence_sources: Sequence[str] = ()
    ) -> DataFrame:
        """Filter cases by class and source. Empty ``classes`` matches none; empty ``evidence_sources`` matches all."""
        return exceptions.select_cases(
            self.all_cases, classes, evidence_sources
        ).select(*exploring.CASE_LISTING_COLUMNS)

    def evidence(self, ticket_id: str | None = None) -> DataFrame:
        """Return the evidence source, message and note for one case, or for all cases by default."""
        predicate = "true" if ticket_id is None else f"ticket_id = {literal(ticket_id)}"
        return self.all_cases.filter(predicate).select(*exploring.CASE_EVIDENCE_COLUMNS)

    def totals(
        self,
        selection: RefundFilter,
        classes: Sequence[str],
        evidence_sources: Sequence[str],
    ) -> DataFrame:
        """Compute ``facet_totals`` for the ``refunds`` and ``exceptions`` pages, with one scan per page."""
        pages = {
            "refunds": (
                self.all_refunds,
                {
                    facet: allowed or None
                    for facet, allowed in asdict(selection).items()
                },
            ),
            "exceptions": (
                self.all_cases,
                {
                    "exception_class": classes,
                    "evidence_source": evidence_sources or None,
                },
            ),
        }
        totals_by_page = {
            name: exploring.facet_totals(*page) for name, page in pages.items()
        }
        return union_by_name(
            *(
                df.selectExpr(f"{literal(name)} AS page", "*")
                for name, df in totals_by_page.items()
            )
        )
