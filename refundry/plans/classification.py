"""Free-text classification: ticket topics, replacement signals and reason code mismatches.

The recorded reason code remains the source of record. These results only flag tickets for review.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from refundry.functions.cues import matches
from refundry.functions.sql import case_when, literal, recode
from refundry.functions.text import normalise, is_boilerplate
from refundry.operators.frames import with_columns, with_columns_once
from refundry.policy import Policy

TEXT_COLUMNS = ("customer_message", "agent_notes")
CLASSIFICATION_COLUMNS = (
    "ai_topic",
    "ai_topic_source",
    "ai_replacement_signal",
    "ai_low_info_note",
    "ai_suggested_codes",
    "ai_code_matches_text",
    "ai_gw_specific_reason",
    "ai_code_mismatch",
    "ai_needs_review",
)

# Replacement signal labels for agent notes.
DECLINED = "declined_or_not_given"
BOTH_STATED = "both_remedies_stated"
MENTIONED = "replacement_mentioned"


class TextClassifier(Protocol):
    """Interface for classifying ``agent_notes`` and ``customer_message``. Any implementation can replace ``Rulebook``."""

    # Recorded with every run that uses this classifier.
    name: str

    def add_topics(self, tickets: DataFrame) -> DataFrame:
        """Add ``ai_topic``, ``ai_topic_source`` and the topic's sorted ``acceptable_codes`` to every row."""

    def add_signals(self, tickets: DataFrame) -> DataFrame:
        """Add ``ai_replacement_signal`` and ``ai_low_info_note`` to every row."""

    def mentions_replacement(self, text: str) -> str:
        """Return a SQL predicate that is true if the text contains any mention of a replacement."""


@dataclass(frozen=True)
class Rule:
    """A classification rule: a label, its regex pattern and, for topic rules, the acceptable reason codes."""

    label: str
    pattern: str
    acceptable_codes: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        try:
            re.compile(self.pattern)
        except re.error as error:
            raise ValueError(
                f"the pattern of rule {self.label!r} is invalid: {error}"
            ) from error

    def hits(self, normalised_text: str) -> str:
        """Return a SQL predicate that is true if the pattern matches anywhere in the text, ignoring case."""
        return matches(normalised_text, self.pattern)

    @property
    def codes(self) -> str:
        """The acceptable codes as a sorted SQL array."""
        return f"CAST(array({', '.join(map(literal, sorted(set(self.acceptable_codes))))}) AS ARRAY<STRING>)"


@dataclass(frozen=True)
class Rulebook:
    """Rule-based classifier with ordered topic and signal rules. The first match in each set wins.

    ``glossary`` pairs support desk slang with its expansion. Terms are replaced as substrings, including inside
    words, before the rules are applied.
    """

    topics: Sequence[Rule]
    signals: Sequence[Rule]
    name: str = "rules-v1"
    glossary: Sequence[tuple[str, str]] = ()

    @classmethod
    def from_table(cls, text_rules: DataFrame) -> Rulebook:
        """Collect and validate the ``text_rules`` configuration table, whose rules are compiled into the query plans."""
        rule_sets: dict[str, list[Rule]] = {"topic": [], "signal": []}
        for row in sorted(text_rules.collect(), key=lambda row: row.rule_order):
            codes = tuple(code for code in row.acceptable_codes if code is not None)
            rule_sets.setdefault(row.rule_set, []).append(
                Rule(row.rule_label, row.cue_pattern, codes)
            )
        return cls(rule_sets["topic"], rule_sets["signal"])

    def add_topics(self, tickets: DataFrame) -> DataFrame:
        """Add topics from the agent note. The customer message, often far longer, is scanned only if no rule matches."""
        with_note = with_columns(tickets, _note=self._read("agent_notes"))
        with_note = with_columns(
            with_note, _note_rule=_first_matching_rule(self.topics, "_note")
        )
        with_message = with_columns(
            with_note,
            _message=f"IF(_note_rule IS NULL, {self._read('customer_message')}, NULL)",
        )
        with_rule = with_columns_once(
            with_message,
            _rule=f"coalesce(_note_rule, {_first_matching_rule(self.topics, '_message')})",
            _in_note="_note_rule IS NOT NULL",
        )
        code_branches = (
            (f"_rule = {index}", rule.codes) for index, rule in enumerate(self.topics)
        )
        return with_columns(
            with_rule,
            ai_topic=_rule_label(self.topics, "unknown"),
            ai_topic_source="CASE WHEN _in_note THEN 'notes' WHEN _rule IS NOT NULL THEN 'message' ELSE 'none' END",
            acceptable_codes=case_when(code_branches, "CAST(array() AS ARRAY<STRING>)"),
        ).drop("_note", "_note_rule", "_message", "_rule", "_in_note")

    def add_signals(self, tickets: DataFrame) -> DataFrame:
        """Add signals from the agent note only, since a customer's request is not evidence that a replacement was sent."""
        with_rule = with_columns_once(
            with_columns(tickets, _note=self._read("agent_notes")),
            _rule=_first_matching_rule(self.signals, "_note"),
        )
        labelled = with_columns(
            with_rule,
            ai_replacement_signal=_rule_label(self.signals, "none"),
            ai_low_info_note=is_boilerplate("_note"),
        )
        return labelled.drop("_note", "_rule")

    def mentions_replacement(self, text: str) -> str:
        """Return a SQL predicate that is true if any ``MENTIONED`` rule matches, regardless of rule precedence."""
        predicates = [
            rule.hits(self._read(text))
            for rule in self.signals
            if rule.label == MENTIONED
        ]
        return " OR ".join(predicates) or "false"

    def _read(self, text: str) -> str:
        text = normalise(text)
        for term, expansion in self.glossary:
            text = f"replace({text}, {literal(term)}, {literal(expansion)})"
        return text


def _first_matching_rule(rules: Sequence[Rule], text: str) -> str:
    return case_when(
        ((rule.hits(text), str(index)) for index, rule in enumerate(rules)),
        "CAST(NULL AS INT)",
    )


def _rule_label(rules: Sequence[Rule], default: str) -> str:
    return recode(
        "_rule", {index: rule.label for index, rule in enumerate(rules)}, default
    )


def check_reason_codes(with_topics: DataFrame, policy: Policy) -> DataFrame:
    """Compare each recorded reason code with the topic detected in the ticket text."""
    has_topic = "ai_topic != 'unknown'"
    is_catchall = f"refund_reason_code <=> {literal(policy.catchall_code)}"
    code_matches = (
        "coalesce(array_contains(acceptable_codes, refund_reason_code), false)"
    )
    return with_columns(
        with_topics,
        ai_suggested_codes=f"IF({has_topic}, array_join(acceptable_codes, '|'), '')",
        ai_code_matches_text=f"IF({has_topic}, {code_matches}, NULL)",
        ai_gw_specific_reason=f"{is_catchall} AND {has_topic} AND ai_topic != 'goodwill'",
        ai_code_mismatch=f"{has_topic} AND NOT {is_catchall} AND NOT {code_matches}",
    ).drop("acceptable_codes")


def classify(
    refunds: DataFrame, classifier: TextClassifier, policy: Policy
) -> DataFrame:
    """Add all of ``CLASSIFICATION_COLUMNS``."""
    checked = check_reason_codes(
        classifier.add_topics(classifier.add_signals(refunds)), policy
    )
    return with_columns(
        checked,
        ai_needs_review=f"ai_gw_specific_reason OR ai_code_mismatch OR ai_replacement_signal = '{BOTH_STATED}'",
    )


def blank_text_unless(tickets: DataFrame, condition: str) -> DataFrame:
    """Set the text columns to null on rows that fail ``condition``, to avoid unnecessary text processing."""
    text_columns = [name for name in tickets.columns if name in TEXT_COLUMNS]
    return with_columns(
        tickets, **{name: f"IF({condition}, {name}, NULL)" for name in text_columns}
    )


def classify_refund_tickets(
    tickets: DataFrame, classifier: TextClassifier, policy: Policy
) -> DataFrame:
    """Classify refund tickets in one pass. Other tickets get null results and their text is masked from the classifier."""
    backup_columns = {f"_own_{name}": name for name in TEXT_COLUMNS}
    masked = blank_text_unless(with_columns(tickets, **backup_columns), "has_refund")
    restored = with_columns(
        classify(masked, classifier, policy),
        **{name: backup for backup, name in backup_columns.items()},
        **{name: f"IF(has_refund, {name}, NULL)" for name in CLASSIFICATION_COLUMNS},
    )
    return restored.drop(*backup_columns)


def recode_queue(checked: DataFrame) -> DataFrame:
    """Filter ``check_reason_codes`` output to refunds whose text suggests another reason, and add ``queue_reason``."""
    queued = checked.filter("ai_gw_specific_reason OR ai_code_mismatch")
    return with_columns(
        queued,
        queue_reason="IF(ai_gw_specific_reason, 'gw_specific_reason', 'code_mismatch')",
    )
