"""Classify agent notes and customer messages with the default rules or a custom ``classifier``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refundry.desk import Desk
from refundry.functions.text import normalise
from refundry.operators.frames import aggregate
from refundry.plans import catchall, classification
from refundry.plans.classification import TextClassifier
from refundry.plans.refunds import COUNT_AND_VALUE
from refundry.policy import DEFAULT_POLICY, Policy
from refundry.sources.scratch import materialise


def ticket_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: TextClassifier | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Infer each ticket's topic from the agent's note, falling back to the customer's message."""
    desk = Desk(spark, data_dir, policy, classifier)
    topics_df = desk.classifier.add_topics(desk.tickets())
    return topics_df.selectExpr(
        "ticket_id",
        f"{normalise('agent_notes')} AS note_norm",
        "ai_topic",
        "ai_topic_source",
    )


def note_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: TextClassifier | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Read from each note whether a replacement was declined, also given or only mentioned; mark empty notes."""
    desk = Desk(spark, data_dir, policy, classifier)
    signals_df = desk.classifier.add_signals(desk.tickets())
    return signals_df.selectExpr(
        "ticket_id", "ai_replacement_signal", "ai_low_info_note"
    )


def classified_refunds(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: TextClassifier | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Check each refund's recorded reason code against its text and add review flags, without changing the code."""
    desk = Desk(spark, data_dir, policy, classifier)
    classified_df = classification.classify(desk.refunds(), desk.classifier, policy)
    return classified_df.selectExpr(
        "ticket_id", "refund_reason_code", *classification.CLASSIFICATION_COLUMNS
    )


def _build_recode_queue(desk: Desk) -> DataFrame:
    topics_df = desk.classifier.add_topics(desk.refunds())
    return classification.recode_queue(
        classification.check_reason_codes(topics_df, desk.policy)
    )


def recode_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: TextClassifier | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """List the refunds whose text indicates a different reason from the recorded code, with suggested codes."""
    desk = Desk(spark, data_dir, policy, classifier)
    return desk.enrich(_build_recode_queue(desk), "agent").selectExpr(
        "ticket_id",
        "queue_reason",
        "refund_reason_code",
        "ai_topic",
        "ai_suggested_codes",
        "refund_amount_norm",
        "agent_name",
        "agent_notes",
    )


def recode_queue_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: TextClassifier | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the count and total value of the refunds in ``recode_queue`` by queue reason."""
    return aggregate(
        _build_recode_queue(Desk(spark, data_dir, policy, classifier)),
        ["queue_reason"],
        **COUNT_AND_VALUE,
    )


def over_cap_refunds(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List the catch-all refunds above the goodwill cap, for review."""
    over_cap_df = catchall.filter_above_cap(
        Desk(spark, data_dir, policy).refunds(), policy
    )
    return over_cap_df.selectExpr(
        "ticket_id",
        "created_at",
        "source_system",
        "agent_id",
        "customer_id",
        "refund_amount_norm",
    )


def _catchall_topics(desk: Desk) -> DataFrame:
    refunds_df = classification.blank_text_unless(
        desk.refunds(), catchall.is_catchall(desk.policy)
    )
    return catchall.summarise_by_topic(
        desk.classifier.add_topics(refunds_df), desk.policy
    )


def catchall_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: TextClassifier | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute catch-all code metrics: share of refund value, refunds above the cap and their text topics."""
    return catchall.compute_metrics(
        _catchall_topics(Desk(spark, data_dir, policy, classifier)), policy
    )


def catchall_review_table(
    spark: SparkSession,
    data_dir: str,
    *,
    classifier: TextClassifier | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the publishable long-format table for catch-all refunds: summary metrics and counts by text topic."""
    return catchall.build_review_table(
        materialise(_catchall_topics(Desk(spark, data_dir, policy, classifier))), policy
    )
