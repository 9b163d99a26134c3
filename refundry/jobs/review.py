"""Review workflow: sample refunds, generate blind review sheets and evaluate the rules against the returned labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from refundry.desk import Desk
from refundry.jobs.reports import write_report
from refundry.plans import exceptions, privacy, reviews, samples, signoff
from refundry.policy import DEFAULT_POLICY, Policy
from refundry.sources import files, sheet_files
from refundry.sources.outputs import PRIVATE, PUBLIC, OutputWriter
from refundry.sources.scratch import materialise
from refundry.sources.tables import TableReader

# Ticket columns required to build the evidence shown on a review sheet.
_SHEET_INPUT_COLUMNS = (
    "ticket_id",
    "export_seq",
    "order_id",
    "order_inferred",
    "has_refund",
    "replacement_issued",
    *exceptions.CASE_FACT_COLUMNS,
)


def stratified_review_sample(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Draw a reproducible sample with exact quotas per predicted class, excluding previously labelled tickets."""
    desk = Desk(spark, data_dir, policy)
    return samples.draw_review_sample(
        desk.graded(), desk.tables["sample_labels"], policy
    )


def holdout_sample_draw(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Draw a development sample for tuning the rules and a separate holdout sample for unbiased evaluation."""
    return samples.draw_rule_samples(
        Desk(spark, data_dir, policy).graded("refund_reason_code"), policy
    )


def _build_blank_sheets(desk: Desk, lines: DataFrame, tickets: DataFrame) -> DataFrame:
    """Build blank sheets, gathering evidence once per listed ticket.

    Text is fetched after filtering to avoid carrying it for all tickets.
    """
    lines = materialise(lines)
    review_df = desk.with_text(
        tickets.join(lines.select("ticket_id").distinct(), "ticket_id")
    )
    redacted_df = privacy.redact(
        review_df,
        desk.tables["shop_customers"],
        desk.tables["agent_roster"],
        lines=tickets,
    )
    return samples.build_blank_sheets(
        lines,
        samples.add_sibling_tickets(
            desk.enrich(redacted_df, "order", "product"), tickets
        ),
    )


def review_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet_id: int = 1,
    out_dir: str | None = None,
    force: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Sample tickets and write a blind review sheet with context and redacted text as a single file.

    An existing sheet is overwritten only if ``force`` is set.
    """
    desk = Desk(spark, data_dir, policy)
    outputs = OutputWriter(desk.tables, out_dir)
    tickets_df = desk.fact(*exceptions.GRADING_INPUTS, *_SHEET_INPUT_COLUMNS)
    sample_df = samples.draw_review_sample(
        exceptions.grade(tickets_df), desk.tables["sample_labels"], policy
    )
    sheet_df = _build_blank_sheets(
        desk,
        samples.shuffle_sheet_lines(sample_df, sheet_id, policy.review_seed),
        tickets_df,
    )
    target_dir = outputs.claim(PRIVATE, "review_sheets")
    return sheet_files.write_sheets(
        sheet_df, target_dir, force, always=f"sheet-{sheet_id}.csv"
    ).drop("file_name")


def issue_review_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    force: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write a blank copy of each sheet in ``review_labels`` to its own named file.

    Existing sheets are overwritten only if ``force`` is set.
    """
    desk = Desk(spark, data_dir, policy)
    outputs = OutputWriter(desk.tables, out_dir)
    lines_df = desk.tables["review_labels"].select(
        "review_line", "sheet_id", "ticket_id", "existing_prediction"
    )
    sheets_df = _build_blank_sheets(
        desk,
        samples.number_existing_sheet_lines(lines_df),
        desk.fact(*_SHEET_INPUT_COLUMNS),
    )
    return sheet_files.write_sheets(
        sheets_df, outputs.claim(PRIVATE, "review_sheets"), force
    )


def score_sheet_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Score the returned sheets in ``data_dir`` and write a copy of each under its original file name.

    Only the ``correct`` column changes. The input files are not modified, so an interrupted run loses no data.
    """
    outputs = OutputWriter(TableReader(spark, data_dir), out_dir)
    files.require_disjoint_paths(
        spark, [outputs.path(PRIVATE, "scored_sheet_files")], [data_dir]
    )
    scored_df = reviews.score(sheet_files.read_sheet_files(spark, data_dir))
    target_dir = outputs.claim(PRIVATE, "scored_sheet_files")
    sheet_files.write_sheets(scored_df, target_dir, force=True, order="record_no")
    return sheet_files.cast_sheet_columns(
        sheet_files.read_sheet_files(spark, target_dir)
    )


def _get_review_and_all_tickets(desk: Desk) -> tuple[DataFrame, DataFrame]:
    """Return a tuple of (tickets on any review sheet, all tickets)."""
    tickets_df = desk.fact("order_id", "ticket_id", "has_refund", "replacement_issued")
    return (
        tickets_df.join(
            desk.tables["review_labels"].select("ticket_id").distinct(), "ticket_id"
        ),
        tickets_df,
    )


def sibling_context(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return neutral context for each ticket under review: other tickets on the same order and their remedies."""
    context_df = samples.add_sibling_tickets(
        *_get_review_and_all_tickets(Desk(spark, data_dir, policy))
    )
    return context_df.selectExpr(
        "ticket_id", "order_id", "siblings", "other_tickets_same_order"
    )


def reviewed_order_tickets(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the ``sibling_context`` data as one row per ticket of each order under review, for orders of any size."""
    return samples.get_tickets_for_orders(
        *_get_review_and_all_tickets(Desk(spark, data_dir, policy))
    )


def _load_review_sheets(tables: TableReader, sheets_dir: str | None) -> DataFrame:
    return (
        sheet_files.read_returned_sheets(tables.spark, sheets_dir)
        if sheets_dir
        else tables["review_labels"]
    )


def review_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    sheets_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Mark each labelled row as correct or incorrect. Scored sheets are written separately to preserve the inputs."""
    tables = TableReader(spark, data_dir)
    outputs = OutputWriter(tables, out_dir, other_input=sheets_dir)
    return outputs.table(
        PRIVATE, "scored_sheets", reviews.score(_load_review_sheets(tables, sheets_dir))
    )


def review_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    sheets_dir: str | None = None,
    sheet_ids: Sequence[int] = (),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute agreement between rule predictions and labels for each sheet.

    A requested sheet that does not exist is reported as ``missing``.
    """
    return reviews.compute_agreement(
        reviews.sheet_counts(
            _load_review_sheets(TableReader(spark, data_dir), sheets_dir), sheet_ids
        ),
        policy,
    )


def review_by_class(
    spark: SparkSession, data_dir: str, *, sheets_dir: str | None = None
) -> DataFrame:
    """Count rule predictions, labels and matches between them for each sheet and class."""
    return reviews.summarise_by_class(
        reviews.sheet_counts(
            _load_review_sheets(TableReader(spark, data_dir), sheets_dir)
        )
    )


def reviewer_provenance(
    spark: SparkSession,
    data_dir: str,
    *,
    sheets_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Report who labelled each sheet and whether it qualifies as complete independent validation."""
    return reviews.summarise_provenance(
        reviews.sheet_counts(
            _load_review_sheets(TableReader(spark, data_dir), sheets_dir)
        ),
        policy,
    )


def review_disagreements(
    spark: SparkSession,
    data_dir: str,
    *,
    sheets_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the cases where label and prediction differ, with the stated reason and a recommended action."""
    tables = TableReader(spark, data_dir)
    outputs = OutputWriter(tables, out_dir, other_input=sheets_dir)
    return write_report(
        outputs,
        PRIVATE,
        "review_disagreements",
        reviews.find_disagreements(_load_review_sheets(tables, sheets_dir)),
    )


def _build_signoff_cases(desk: Desk, sheets_dir: str | None) -> DataFrame:
    graded_df = desk.graded("refund_amount_norm", "unit_cost_inr")
    return signoff.cases(
        graded_df, _load_review_sheets(desk.tables, sheets_dir), desk.policy
    )


def exception_signoff(
    spark: SparkSession,
    data_dir: str,
    *,
    sheets_dir: str | None = None,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write each case's sign-off status: upheld, cleared, unresolved, awaiting review or missed by the rules.

    Also write totals by class and sign-off status. The review sheets and exception register are not modified.
    """
    desk = Desk(spark, data_dir, policy)
    outputs = OutputWriter(desk.tables, out_dir, other_input=sheets_dir)
    signoff_df = materialise(_build_signoff_cases(desk, sheets_dir))
    write_report(
        outputs, PRIVATE, "exception_signoff_totals", signoff.totals(signoff_df)
    )
    return write_report(outputs, PRIVATE, "exception_signoff", signoff_df)


def exception_signoff_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    sheets_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate the ``exception_signoff`` case count, refund value and replacement cost by class and status."""
    return signoff.totals(
        _build_signoff_cases(Desk(spark, data_dir, policy), sheets_dir)
    )


def public_review_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    sheets_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish only aggregate results for each review. Skip the write if no rows have been reviewed."""
    tables = TableReader(spark, data_dir)
    outputs = OutputWriter(tables, out_dir, other_input=sheets_dir)
    sheets_df = _load_review_sheets(tables, sheets_dir)
    summary_df = reviews.public_summary(reviews.sheet_counts(sheets_df))
    if reviews.filter_reviewed_rows(sheets_df).isEmpty():
        return summary_df
    return write_report(outputs, PUBLIC, "review_summary", summary_df)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the frozen predictions against their labels, for the development and holdout samples separately."""
    return reviews.sample_metrics(TableReader(spark, data_dir)["sample_labels"])


def rule_backtest(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rescore the labelled samples after a rule change and count fixes and regressions."""
    desk = Desk(spark, data_dir, policy)
    labels_df = desk.tables["sample_labels"]
    labelled_tickets_df = desk.graded("export_seq").join(
        labels_df.select("ticket_id").distinct(), "ticket_id"
    )
    return reviews.backtest(
        labels_df, desk.classifier.add_topics(desk.with_text(labelled_tickets_df))
    )
