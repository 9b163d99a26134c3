"""Jobs for the end-to-end audit, its validation and verification, and the board summary."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from refundry.audit import Audit, prepare_table_builders
from refundry.desk import CANONICAL_COLUMNS, Desk
from refundry.explorer import RunExplorer
from refundry.jobs import review
from refundry.jobs.refunds import DEFAULT_REFUND_FILTER
from refundry.jobs.reports import (
    AUDIT_OUTPUTS,
    read_stored_results,
    load_or_create_audit,
    publish,
    write_report,
    write_results,
)
from refundry.operators.frames import merge_single_rows, union_by_name
from refundry.plans import headlines, reviews, trials, verification
from refundry.plans.classification import TextClassifier, classify_refund_tickets
from refundry.plans.refunds import RefundFilter
from refundry.plans.tickets import CORE_COLUMNS
from refundry.policy import DEFAULT_POLICY, POSITIVE_CLASSES, Policy
from refundry.session import run_concurrently
from refundry.sources.outputs import PRIVATE, PUBLIC, OutputWriter
from refundry.sources.scratch import materialise, new_scratch_path

# Support desk slang not covered by the rules, used by the default comparison classifier.
_COMPARISON_GLOSSARY = (("swap", "replacement"), ("cncl", "cancel"))
_COMPARISON_REPORTS = (
    (PRIVATE, "exception_register"),
    (PUBLIC, "board_pack"),
    (PUBLIC, "quality_checks"),
)


def refund_audit_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    classifier: TextClassifier | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the full audit and list its 14 outputs, with row counts read back from storage.

    Missing inputs or duplicate lookup keys fail the run before anything is written. A rerun overwrites the outputs,
    and the directory is not treated as a complete run until all of them have been replaced.
    """
    desk = Desk(spark, data_dir, policy, classifier)
    desk.require_audit_inputs()
    writer = OutputWriter(desk.tables, out_dir)
    publish(desk, writer)
    return writer.inventory()


def validation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    classifier: TextClassifier | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the audit and validate its outputs, writing metrics, the 26 checks, the review summary and disagreements."""
    desk = Desk(spark, data_dir, policy, classifier)
    desk.require_audit_inputs("review_labels", "sample_labels")
    writer = OutputWriter(desk.tables, out_dir)
    audit = publish(desk, writer)
    audit.adopt(**read_stored_results(writer.written))
    sheet_counts = reviews.sheet_counts(desk.tables["review_labels"])
    results = run_concurrently(
        spark,
        {
            "checks": lambda: write_report(
                writer, PUBLIC, "quality_checks", audit.quality_checks, policy
            ),
            "units": lambda: merge_single_rows(
                *audit.compute("unit_scale_evidence", "note_amount_summary").values()
            ),
            "summary": lambda: write_report(
                writer, PUBLIC, "review_summary", reviews.public_summary(sheet_counts)
            ),
            "disagreements": lambda: review.review_disagreements(
                spark, data_dir, out_dir=writer.folder
            ),
        },
    )
    metrics = headlines.combine_validation_metrics(
        checks=results["checks"],
        unit_evidence=results["units"],
        samples=reviews.sample_metrics(desk.tables["sample_labels"]),
        sheets=reviews.compute_agreement(sheet_counts, policy),
    )
    return write_report(writer, PUBLIC, "validation_figures", metrics, policy)


def stored_run_verification(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dir: str | None = None,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Verify the audit in ``run_dir``: reconcile its 14 outputs with the raw export and run the quality checks.

    The run's outputs are not modified. Without ``run_dir``, an audit is first written to a new scratch directory.
    """
    desk = Desk(spark, data_dir, policy)
    run_writer = OutputWriter(desk.tables, run_dir)
    report_writer = OutputWriter(desk.tables, out_dir)
    if run_dir is None:
        desk.require_audit_inputs()
        publish(desk, run_writer)
    run_outputs = run_writer.read_run(AUDIT_OUTPUTS, scan=True)
    audit = Audit(desk, **read_stored_results(run_outputs))
    checks = write_report(
        report_writer, PUBLIC, "quality_checks", audit.quality_checks, policy
    )
    report = verification.reconcile_outputs(
        run_outputs, audit.independent_totals, checks
    )
    return write_report(report_writer, PUBLIC, "run_verification", report, policy)


def stored_run_explorer(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dir: str | None = None,
    selection: RefundFilter = DEFAULT_REFUND_FILTER,
    classes: Sequence[str] = POSITIVE_CLASSES,
    evidence_sources: Sequence[str] = (),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return totals for the filtered refunds and cases in ``run_dir``, and for each alternative filter value.

    Only that directory is read. Without ``run_dir``, an audit is first written to a new scratch directory.
    """
    if run_dir is None:
        run_dir = new_scratch_path(spark, "outputs")
        refund_audit_run(spark, data_dir, out_dir=run_dir, policy=policy)
    return RunExplorer(spark, run_dir).totals(selection, classes, evidence_sources)


def board_pack(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dir: str | None = None,
    classifier: TextClassifier | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the board summary metrics: refund totals, control issues, potential savings and reconciliation status.

    Uses the run in ``run_dir`` regardless of which classifier produced it. Without ``run_dir``, runs a new audit.
    """
    return load_or_create_audit(
        Desk(spark, data_dir, policy, classifier), run_dir, topics=True
    ).board_pack


def classifier_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    classifiers: Sequence[TextClassifier] = (),
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the audit with each classifier and compare grades and financial metrics, using the first as the baseline.

    By default, compares the rulebook with and without a small glossary. Each classifier's register, board metrics
    and checks are written to a subdirectory named after it. Deduplication and lookups do not depend on the
    classifier, so they run once. Classifiers receive the refund rows with their message, note and the other
    ``trials.CLASSIFIER_INPUTS`` columns.
    """
    desk = Desk(spark, data_dir, policy, *classifiers[:1])
    desk.require_audit_inputs()
    if not classifiers:
        rulebook = desk.rulebook
        classifiers = (
            rulebook,
            replace(
                rulebook,
                name=f"{rulebook.name}-glossary",
                glossary=_COMPARISON_GLOSSARY,
            ),
        )
    names = [classifier.name for classifier in classifiers]
    if len(set(names)) < len(names) or not all(
        re.fullmatch(r"\w[\w.-]*", name) for name in names
    ):
        raise ValueError(
            f"classifiers need different names that can name a folder, not {names}"
        )
    writers = {
        name: OutputWriter(desk.tables, out_dir and f"{out_dir}/{name}")
        for name in names
    }

    builders = prepare_table_builders(desk.with_refund_texts_only(), classified=False)
    input_columns = [
        name for name in CANONICAL_COLUMNS if name in trials.CLASSIFIER_INPUTS
    ]
    dropped_row_columns = [*CORE_COLUMNS, "refund_amount_raw"]
    shared_results = run_concurrently(
        spark,
        {
            "canonical_tickets": lambda: materialise(
                builders["canonical_tickets"]().select(input_columns)
            ),
            "dropped_duplicates": lambda: materialise(
                builders["dropped_duplicates"]().select(dropped_row_columns)
            ),
            "independent_totals": lambda: Audit(desk).independent_totals,
        },
    )
    shared_results["quarterly_bridge"] = Audit(desk, **shared_results).quarterly_bridge
    refunds, non_refunds = map(
        shared_results["canonical_tickets"].where, ("has_refund", "NOT has_refund")
    )

    def run_audit(classifier: TextClassifier) -> Audit:
        fact_table = union_by_name(
            materialise(classify_refund_tickets(refunds, classifier, policy)),
            non_refunds,
        )
        audit = Audit(
            Desk(spark, data_dir, policy, classifier),
            **shared_results | {"canonical_tickets": fact_table},
        )
        write_results(writers[classifier.name], audit, _COMPARISON_REPORTS)
        writers[classifier.name].commit(classifier.name)
        return audit

    audits = run_concurrently(
        spark,
        {classifier.name: partial(run_audit, classifier) for classifier in classifiers},
    )
    metric_rows = (
        trials.compute_classifier_metrics(
            name,
            board=writers[name].written[PUBLIC, "board_pack"],
            case=audit.business_case,
            catchall=audit.catchall_metrics,
            graded=audit.exception_grades,
            baseline=audits[names[0]].exception_grades,
        )
        for name, audit in audits.items()
    )
    return union_by_name(*metric_rows)
