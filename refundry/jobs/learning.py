"""Jobs that train text classifiers and find gaps in rule coverage.

Each model job saves its model, scores every refund with the reloaded model, and writes the predictions and
an evaluation report, all under ``out_dir``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from refundry.desk import Desk
from refundry.operators.text_model import HASH_BUCKETS, TextModel
from refundry.plans import learning, rule_gaps
from refundry.plans.classification import TEXT_COLUMNS
from refundry.plans.presentation import sort_report
from refundry.policy import DEFAULT_POLICY, Policy
from refundry.sources.outputs import PROCESSED, PUBLIC, OutputWriter
from refundry.sources.scratch import materialise


def _save_and_reload_model(
    model: TextModel, writer: OutputWriter, name: str
) -> TextModel:
    path = writer.claim(PROCESSED, name)
    model.save(writer.spark, path)
    return TextModel.load(writer.spark, path)


def learned_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = HASH_BUCKETS,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Train a topic classifier on the labelled development sample and score every refund."""
    desk = Desk(spark, data_dir, policy)
    writer = OutputWriter(desk.tables, out_dir)
    samples = desk.tables["sample_labels"]
    labels = learning.topic_labels(samples, "dev")
    texts = desk.refunds().selectExpr("ticket_id", *TEXT_COLUMNS)
    refunds = materialise(learning.split_by_labels(texts, labels, samples))
    model = _save_and_reload_model(
        learning.train_topics(refunds, labels, buckets), writer, "topic_model"
    )
    scored = learning.predict_topics(refunds, model).selectExpr(
        "ticket_id", "split", "learned_topic", "confidence"
    )
    predictions = writer.table(PROCESSED, "learned_topics", scored)
    writer.report(
        PUBLIC, "topic_model_accuracy", learning.topic_accuracy(predictions, samples)
    )
    return predictions


def learned_reason_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: datetime = datetime(2026, 4, 1),
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Train a text classifier on refunds with specific reason codes and suggest a code for each catch-all refund."""
    desk = Desk(spark, data_dir, policy)
    writer = OutputWriter(desk.tables, out_dir)
    base_columns = ["ticket_id", "refund_reason_code", "split"]
    refunds = materialise(
        learning.split_by_time(desk.refunds(), test_from, policy).selectExpr(
            *base_columns, *TEXT_COLUMNS
        )
    )
    model = _save_and_reload_model(
        learning.train_reasons(refunds), writer, "reason_model"
    )
    scored = learning.predict_reasons(refunds, model).selectExpr(
        *base_columns, "suggested_code", "confidence"
    )
    predictions = writer.table(PROCESSED, "learned_reason_suggestions", scored)
    writer.report(
        PUBLIC, "reason_model_accuracy", learning.reason_accuracy(predictions)
    )
    return predictions


def learned_both_remedies(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Train a classifier on review labels to detect refund-plus-replacement cases, including those the rules miss."""
    desk = Desk(spark, data_dir, policy)
    writer = OutputWriter(desk.tables, out_dir)
    samples = desk.tables["sample_labels"]
    labels = learning.remedy_labels(desk.tables["review_labels"])
    model_inputs = desk.refunds().selectExpr(
        "ticket_id", "replacement_issued", "agent_notes"
    )
    refunds = materialise(learning.split_by_labels(model_inputs, labels, samples))
    model = _save_and_reload_model(
        learning.train_remedies(refunds, labels), writer, "remedy_model"
    )
    scored = learning.predict_remedies(refunds, model).selectExpr(
        "ticket_id", "split", "score", "suspected"
    )
    predictions = writer.table(PROCESSED, "learned_both_remedies", scored)
    writer.report(
        PUBLIC, "remedy_model_quality", learning.remedy_quality(predictions, samples)
    )
    return predictions


def rule_gap_discovery(
    spark: SparkSession,
    data_dir: str,
    *,
    min_notes: int = 3,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Suggest new rulebook cues from recurring phrases in refund notes that match no rule, most frequent first."""
    desk = Desk(spark, data_dir, policy)
    candidate_cues = rule_gaps.propose_cues(
        desk.rulebook.add_topics(desk.refunds()), min_notes
    )
    return sort_report("rule_gap_discovery", candidate_cues)
