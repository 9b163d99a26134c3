"""Evaluate rule predictions against reviewer labels from review sheets and labelled samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from refundry.functions.sql import explode_rows, case_when, is_in, literal, safe_divide
from refundry.functions.stats import (
    PRECISION_AND_RECALL,
    confusion_counts,
    wilson_interval,
)
from refundry.functions.text import normalise_label
from refundry.operators.frames import (
    constant_rows,
    with_columns,
    with_columns_once,
    union_by_name,
    aggregate,
)
from refundry.operators.joins import lookup_join
from refundry.policy import POSITIVE_CLASSES, REVIEW_CLASSES, Policy
from refundry.sources.schemas import SHEET_COLUMNS

# Recommended resolution for a disagreement, keyed by (predicted class, reviewer label).
_ADVICE = {
    (
        "confirmed",
        "likely",
    ): "Ask the warehouse whether a unit really left before lowering the grade.",
    (
        "likely",
        "confirmed",
    ): "Have the replacement flag on the ticket corrected; the grade will follow.",
    (
        "likely",
        "ambiguous",
    ): "A cue may have fired on harmless wording. Collect the note for the next rule review.",
    (
        "ambiguous",
        "not_confirmed",
    ): "No figure changes, as ambiguous cases carry no cost. Close the case.",
    (
        "not_confirmed",
        "confirmed",
    ): "A double remedy slipped through. Find out where its replacement was recorded.",
    (
        "not_confirmed",
        "likely",
    ): "The rulebook lacks this wording. Propose a cue and backtest it.",
    (
        "not_confirmed",
        "ambiguous",
    ): "Look through the order's other tickets and the note for the hint that was missed.",
}
_DEFAULT_ADVICE = "No standard advice fits. Please review this case by hand."

_REVIEWER_KIND = """CASE reviewed WHEN ai_rows THEN 'ai'
                                  WHEN independent_rows + author_rows THEN 'human'
                                  ELSE 'mixed' END"""


def _is_positive(label: str) -> str:
    return is_in(label, POSITIVE_CLASSES)


def score(sheets: DataFrame) -> DataFrame:
    """Populate ``correct`` on each labelled row. Other entries are unchanged, except nulls become empty strings."""
    label = normalise_label("human_label")
    predicted = normalise_label("existing_prediction")
    correct_expr = f"CASE WHEN {label} = '' THEN '' WHEN {label} = {predicted} THEN 'Yes' ELSE 'No' END"
    return with_columns(
        sheets,
        **{name: f"coalesce({name}, '')" for name in SHEET_COLUMNS}
        | {"correct": correct_expr},
    )


def filter_reviewed_rows(sheets: DataFrame) -> DataFrame:
    """Return the rows whose normalised ``label`` is one of the four review classes."""
    return with_columns(sheets, label=normalise_label("human_label")).filter(
        is_in("label", REVIEW_CLASSES)
    )


def find_disagreements(sheets: DataFrame) -> DataFrame:
    """Return mismatched rows with the reviewer's reason and a recommended resolution, omitting customer and agent text."""
    scored = with_columns_once(
        score(sheets),
        predicted=normalise_label("existing_prediction"),
        label=normalise_label("human_label"),
    )
    advice = case_when(
        (f"predicted = '{predicted}' AND label = '{label}'", literal(text))
        for (predicted, label), text in _ADVICE.items()
    )
    return scored.filter("correct = 'No'").selectExpr(
        "review_line",
        "sheet_id",
        "ticket_id",
        "existing_prediction",
        "human_label",
        "reasoning AS reason_for_disagreement",
        "evidence_basis AS evidence",
        f"{advice} IS NOT NULL AS has_specific_advice",
        f"coalesce({advice}, {literal(_DEFAULT_ADVICE)}) AS recommended_resolution",
    )


def sheet_counts(sheets: DataFrame, sheet_ids: Sequence[int] = ()) -> DataFrame:
    """Compute all per-sheet counts used by the reports below in a single pass.

    If ``sheet_ids`` is given, exactly those sheets are returned, with zero counts for any that do not exist.
    """
    entries = sheets.selectExpr(
        "sheet_id",
        f"{normalise_label('existing_prediction')} AS predicted",
        f"{normalise_label('human_label')} AS label",
        f"{normalise_label('human_confidence')} AS sureness",
        f"{normalise_label('reviewer_type')} AS role",
    )
    if sheet_ids:
        requested_sheets = constant_rows(
            sheets.sparkSession, ["sheet_id"], [[sheet_id] for sheet_id in sheet_ids]
        )
        entries = union_by_name(
            entries.filter(is_in("sheet_id", sheet_ids)), requested_sheets
        )
    is_valid = is_in("label", REVIEW_CLASSES)
    class_counts = {}
    for name in REVIEW_CLASSES:
        class_counts |= {
            f"predicted_{name}": f"count_if({is_valid} AND predicted = '{name}')",
            f"labelled_{name}": f"count_if(label = '{name}')",
            f"agreed_{name}": f"count_if(label = '{name}' AND predicted = '{name}')",
        }
    return aggregate(
        entries,
        ["sheet_id"],
        total_rows="count(label)",
        reviewed=f"count_if({is_valid})",
        invalid_labels=f"count_if(label != '' AND NOT {is_valid})",
        correct=f"count_if({is_valid} AND label = predicted)",
        incorrect=f"count_if({is_valid} AND label != predicted)",
        **confusion_counts(
            _is_positive("predicted"), _is_positive("label"), among=is_valid
        ),
        low_confidence=f"count_if({is_valid} AND sureness = 'low')",
        independent_rows=f"count_if({is_valid} AND role = 'independent')",
        author_rows=f"count_if({is_valid} AND role = 'author')",
        ai_rows=f"count_if({is_valid} AND role = 'ai_assistant')",
        **class_counts,
    )


def compute_agreement(counts: DataFrame, policy: Policy) -> DataFrame:
    """Compute each sheet's review status and rule accuracy, with a Wilson confidence interval."""
    status = f"""CASE WHEN total_rows = 0 THEN 'missing'
                      WHEN reviewed + invalid_labels = 0 THEN 'pending'
                      WHEN reviewed >= {literal(policy.complete_review_rows)} THEN 'complete'
                      ELSE 'partial' END"""
    return counts.selectExpr(
        "sheet_id",
        f"{status} AS status",
        "total_rows",
        "reviewed",
        "invalid_labels",
        "correct",
        "incorrect",
        f"{safe_divide('correct', 'reviewed')} AS accuracy",
        f"{safe_divide('incorrect', 'reviewed')} AS error_rate",
        *(
            f"{bound} AS {name}"
            for name, bound in wilson_interval("correct", "reviewed").items()
        ),
        "tp",
        "fp",
        "fn",
        "tn",
        "low_confidence",
        "labelled_ambiguous AS human_ambiguous",
        f"{safe_divide('correct - agreed_ambiguous', 'reviewed - labelled_ambiguous')} AS accuracy_excl_ambiguous",
    )


def summarise_by_class(counts: DataFrame) -> DataFrame:
    """Return predicted, labelled and agreed counts per reviewed sheet and class."""
    rows = [
        [literal(name), f"predicted_{name}", f"labelled_{name}", f"agreed_{name}"]
        for name in REVIEW_CLASSES
    ]
    unpivot_expr = explode_rows(
        ["review_class", "predicted", "labelled", "agreed"], rows
    )
    return counts.filter("reviewed > 0").selectExpr("sheet_id", unpivot_expr)


def summarise_provenance(counts: DataFrame, policy: Policy) -> DataFrame:
    """Summarise reviewer types per reviewed sheet. Only a complete, fully independent review counts as validation."""
    return counts.filter("reviewed > 0").selectExpr(
        "sheet_id",
        "reviewed",
        "independent_rows",
        "author_rows",
        "ai_rows",
        "reviewed - independent_rows - author_rows - ai_rows AS untyped_rows",
        "independent_rows + author_rows AS human_rows",
        f"{_REVIEWER_KIND} AS reviewer_kind",
        f"reviewed >= {literal(policy.complete_review_rows)} AND independent_rows = reviewed AS independent_complete",
    )


def public_summary(counts: DataFrame) -> DataFrame:
    """Summarise each reviewed sheet using aggregate metrics only."""

    def rounded_rate(count_column: str) -> str:
        return f"double(round(CAST({count_column} AS DECIMAL(19,0)) / reviewed, 4))"

    return counts.filter("reviewed > 0").selectExpr(
        "sheet_id",
        "reviewed AS sample_size",
        "correct AS correct_count",
        "incorrect AS incorrect_count",
        "labelled_ambiguous AS ambiguous_count",
        f"{rounded_rate('correct')} AS accuracy",
        f"{rounded_rate('incorrect')} AS error_rate",
        "fp AS false_positive_count",
        "fn AS false_negative_count",
        "labelled_confirmed AS confirmed_count",
        "labelled_likely AS likely_count",
        """concat('existing=', predicted_ambiguous, ';reviewer=', labelled_ambiguous, ';both=', agreed_ambiguous)
           AS ambiguous_distribution""",
        "labelled_not_confirmed AS not_confirmed_count",
        f"IF(ai_rows = reviewed, 'ai_assistant', {_REVIEWER_KIND}) AS reviewer_type",
    )


def sample_metrics(labels: DataFrame) -> DataFrame:
    """Compute class and topic metrics per sample, using the predictions recorded at labelling time."""
    is_flagged = "coalesce(startswith(sample_group, 'exc_'), false)"
    abstained = "predicted_topic <=> 'unknown'"
    is_correct = "(predicted_topic = reviewer_topic) IS TRUE"
    confusion_exprs = confusion_counts(
        _is_positive("predicted_class"), _is_positive("reviewer_exception_class")
    )
    detail_exprs = {
        "exc_rows": f"count_if({is_flagged})",
        "exc_class_correct": f"count_if({is_flagged} AND predicted_class = reviewer_exception_class)",
        "topic_n": f"count_if(NOT {is_flagged})",
        "nonflag_missed": f"count_if(NOT {is_flagged} AND {_is_positive('reviewer_exception_class')})",
        "topic_correct": f"count_if(NOT {is_flagged} AND NOT {abstained} AND {is_correct})",
        "topic_wrong": f"count_if(NOT {is_flagged} AND NOT {abstained} AND NOT {is_correct})",
        "topic_abstain": f"count_if(NOT {is_flagged} AND {abstained})",
    }
    counts = aggregate(
        labels, ["sample_name"], n="count(*)", **confusion_exprs, **detail_exprs
    )
    metrics = with_columns(counts, **PRECISION_AND_RECALL)
    return metrics.selectExpr(
        "sample_name", "n", *confusion_exprs, *PRECISION_AND_RECALL, *detail_exprs
    )


def backtest(labels: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count fixes and regressions in the current ``exception_class`` and ``ai_topic``, per sample and task."""
    tasks = [
        ["'class'", "reviewer_exception_class", "predicted_class", "exception_class"],
        ["'topic'", "reviewer_topic", "predicted_topic", "ai_topic"],
    ]
    current = predictions.select("ticket_id", "exception_class", "ai_topic")
    comparisons = lookup_join(labels, current, ["ticket_id"], how="inner").selectExpr(
        "sample_name", explode_rows(["task", "label", "earlier", "today"], tasks)
    )
    was_correct = "earlier <=> label"
    is_correct = "today <=> label"
    return aggregate(
        comparisons.filter("label IS NOT NULL"),
        ["sample_name", "task"],
        labelled="count(*)",
        old_right=f"count_if({was_correct})",
        new_right=f"count_if({is_correct})",
        repaired=f"count_if({is_correct} AND NOT {was_correct})",
        broken=f"count_if({was_correct} AND NOT {is_correct})",
    )
