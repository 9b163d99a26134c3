"""Text classifiers trained on human labels to capture patterns that the rulebook can only approximate.

Each task assigns every refund a ``split``. Models are fitted on the train split only, and evaluation metrics
are always reported per split.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import DataFrame

from refundry.functions.sql import case_when, is_in, literal, safe_divide
from refundry.functions.stats import PRECISION_AND_RECALL, confusion_counts
from refundry.functions.text import normalise_label
from refundry.operators.frames import with_columns, union_by_name, aggregate
from refundry.operators.joins import lookup_join
from refundry.operators.text_model import HASH_BUCKETS, TextModel
from refundry.plans.classification import Rulebook
from refundry.plans.reviews import filter_reviewed_rows
from refundry.policy import POSITIVE_CLASSES, Policy

# Match words, plus "+" and "&", which agents use for "and". Amounts, case and whitespace carry no signal.
_WORD_PATTERN = r"[\p{L}\p{M}]+|[+&]"
_IS_HOLDOUT = "sample_name = 'holdout'"


def _with_hashed_terms(
    df: DataFrame, *text_columns: str, flags: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``terms``: hashed ``flags``, plus hashed unigrams and bigrams namespaced by text column."""
    token_exprs = {}
    term_exprs = [f"array(hash('{flag}', {flag}))" for flag in flags]
    for index, text_column in enumerate(text_columns):
        column = f"_words_{index}"
        token_exprs[column] = (
            f"regexp_extract_all(lower(coalesce({text_column}, '')), {literal(_WORD_PATTERN)}, 0)"
        )
        term_exprs.append(f"transform({column}, word -> hash({index}, word))")
        term_exprs.append(
            f"transform({column}, (word, at) -> hash({index}, word, 0, get({column}, at + 1)))"
        )
    return with_columns(
        with_columns(df, **token_exprs), terms=f"concat({', '.join(term_exprs)})"
    ).drop(*token_exprs)


def _with_text_terms(df: DataFrame) -> DataFrame:
    return _with_hashed_terms(df, "agent_notes", "customer_message")


def _with_remedy_terms(df: DataFrame) -> DataFrame:
    return _with_hashed_terms(df, "agent_notes", flags=("replacement_issued",))


def split_by_labels(
    refunds: DataFrame, training_labels: DataFrame, sample_labels: DataFrame
) -> DataFrame:
    """Add ``split``: ``holdout`` if in the holdout sample, else ``train`` if labelled, else ``unlabelled``."""
    holdout_flags = union_by_name(
        sample_labels.filter(_IS_HOLDOUT).selectExpr("ticket_id", "true AS held_out"),
        training_labels.selectExpr("ticket_id", "false AS held_out"),
    )
    joined = lookup_join(
        refunds,
        aggregate(holdout_flags, ["ticket_id"], _held_out="max(held_out)"),
        ["ticket_id"],
    )
    split = "CASE WHEN _held_out THEN 'holdout' WHEN NOT _held_out THEN 'train' ELSE 'unlabelled' END"
    return with_columns(joined, split=split).drop("_held_out")


def _get_training_examples(labels: DataFrame, refunds: DataFrame) -> DataFrame:
    return lookup_join(
        labels, refunds.filter("split = 'train'"), ["ticket_id"], how="inner"
    )


def _compute_accuracy(
    df: DataFrame, prediction_column: str, label_column: str
) -> DataFrame:
    counts = aggregate(
        df,
        ["split"],
        labelled="count(*)",
        correct=f"count_if({prediction_column} = {label_column})",
    )
    return with_columns(counts, accuracy=safe_divide("correct", "labelled"))


def topic_labels(sample_labels: DataFrame, sample_name: str) -> DataFrame:
    """Return the topic ``label`` of every annotation in a sample, including duplicate and conflicting labels."""
    labelled = sample_labels.filter(
        f"sample_name = {literal(sample_name)} AND reviewer_topic IS NOT NULL"
    )
    return labelled.selectExpr("ticket_id", "reviewer_topic AS label")


def train_topics(
    refunds: DataFrame, labels: DataFrame, num_buckets: int = HASH_BUCKETS
) -> TextModel:
    """Train a topic classifier on notes and messages. Naive Bayes needs one pass and works well with few labels."""
    return TextModel.train(
        _with_text_terms(_get_training_examples(labels, refunds)),
        NaiveBayes(smoothing=0.1),
        num_buckets,
    )


def predict_topics(tickets: DataFrame, model: TextModel) -> DataFrame:
    """Add ``learned_topic`` and ``confidence``."""
    scored = model.predict(_with_text_terms(tickets))
    filled = with_columns(
        scored,
        learned_topic="coalesce(predicted, 'unknown')",
        confidence="coalesce(confidence, 0D)",
    )
    return filled.drop("predicted", "chances")


def topic_accuracy(predictions: DataFrame, sample_labels: DataFrame) -> DataFrame:
    """Compute accuracy against the dev labels for the train split and the holdout labels for the holdout split."""
    labels = union_by_name(
        with_columns(topic_labels(sample_labels, "dev"), split="'train'"),
        with_columns(topic_labels(sample_labels, "holdout"), split="'holdout'"),
    )
    return _compute_accuracy(
        lookup_join(labels, predictions, ["ticket_id", "split"], how="inner"),
        "learned_topic",
        "label",
    )


@dataclass(frozen=True)
class LearnedClassifier:
    """A ``TextClassifier`` that takes topics from a model, and signals and acceptable codes from the rulebook."""

    model: TextModel
    rulebook: Rulebook
    name: str = "learned-topics"

    def add_topics(self, tickets: DataFrame) -> DataFrame:
        """Add the predicted topic, with ``model`` as its source."""
        branches = (
            (f"learned_topic = {literal(rule.label)}", rule.codes)
            for rule in self.rulebook.topics
        )
        return with_columns(
            predict_topics(tickets, self.model),
            ai_topic="learned_topic",
            ai_topic_source="IF(learned_topic = 'unknown', 'none', 'model')",
            acceptable_codes=case_when(branches, "CAST(array() AS ARRAY<STRING>)"),
        ).drop("learned_topic", "confidence")

    def add_signals(self, tickets: DataFrame) -> DataFrame:
        """Add the rulebook's signals."""
        return self.rulebook.add_signals(tickets)

    def mentions_replacement(self, text: str) -> str:
        """Return the rulebook's SQL predicate for whether ``text`` mentions a replacement."""
        return self.rulebook.mentions_replacement(text)


def split_by_time(
    refunds: DataFrame, test_start: datetime, policy: Policy
) -> DataFrame:
    """Filter to valid reason codes and add ``split``: ``catchall``, else ``test`` from ``test_start``, else ``train``."""
    split = f"""CASE WHEN refund_reason_code = {literal(policy.catchall_code)} THEN 'catchall'
                     WHEN created_at >= {literal(test_start)} THEN 'test'
                     ELSE 'train' END"""
    return with_columns(
        refunds.filter(is_in("refund_reason_code", policy.reason_codes)), split=split
    )


def train_reasons(refunds: DataFrame) -> TextModel:
    """Train a reason code classifier on the text of refunds that have a specific (non-catch-all) code."""
    examples = with_columns(
        refunds.filter("split = 'train'"), label="refund_reason_code"
    )
    return TextModel.train(_with_text_terms(examples), NaiveBayes(smoothing=0.1))


def predict_reasons(refunds: DataFrame, model: TextModel) -> DataFrame:
    """Add ``suggested_code`` and ``confidence``."""
    return (
        model.predict(_with_text_terms(refunds))
        .withColumnRenamed("predicted", "suggested_code")
        .drop("chances")
    )


def reason_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of suggested codes against recorded codes for the train and test splits."""
    return _compute_accuracy(
        predictions.filter("split != 'catchall'"),
        "suggested_code",
        "refund_reason_code",
    )


def remedy_labels(review_labels: DataFrame) -> DataFrame:
    """Return a ``label`` per reviewed row: ``both`` if the review found both remedies were given, else ``single``."""
    is_positive = is_in("label", POSITIVE_CLASSES)
    return filter_reviewed_rows(review_labels).selectExpr(
        "ticket_id", f"IF({is_positive}, 'both', 'single') AS label"
    )


def train_remedies(refunds: DataFrame, labels: DataFrame) -> TextModel:
    """Train a double-remedy classifier on the replacement flag and note. Sparsity lets one phrase outweigh the flag."""
    estimator = LogisticRegression(regParam=0.02, elasticNetParam=0.5, maxIter=25)
    return TextModel.train(
        _with_remedy_terms(_get_training_examples(labels, refunds)), estimator
    )


def predict_remedies(refunds: DataFrame, model: TextModel) -> DataFrame:
    """Add ``score``, the probability that both remedies were given, and the ``suspected`` flag."""
    score = "coalesce(try_element_at(chances, 'both'), 0D)"
    scored = with_columns(
        model.predict(_with_remedy_terms(refunds)),
        score=score,
        suspected=f"{score} >= 0.5",
    )
    return scored.drop("predicted", "confidence", "chances")


def remedy_quality(predictions: DataFrame, sample_labels: DataFrame) -> DataFrame:
    """Return a single row with the precision and recall of ``suspected`` on the labelled holdout rows."""
    labels = sample_labels.filter(_IS_HOLDOUT).selectExpr(
        "ticket_id", f"{normalise_label('reviewer_exception_class')} AS label"
    )
    joined = lookup_join(
        labels.filter("label != ''"), predictions, ["ticket_id"], how="inner"
    )
    counts = aggregate(
        joined,
        labelled="count(*)",
        **confusion_counts("suspected", is_in("label", POSITIVE_CLASSES)),
    )
    return with_columns(counts, **PRECISION_AND_RECALL)
