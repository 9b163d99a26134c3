"""Tests for trained models and proposed cue patterns on holdout labels. The hand-written notes are synthetic."""

import itertools
import re

import pytest

from refundry import Desk
from refundry.jobs import learning, text
from refundry.operators.text_model import HASH_BUCKETS, TextModel
from refundry.plans.learning import LearnedClassifier
from tests.rows import (
    collect_by_key,
    make_export_line,
    read_csv,
    read_table,
    make_rule,
    sheet_row,
)


def get_holdout_pairs(data_dir, label_column, predictions):
    """Return (prediction, label) pairs for the labelled holdout rows."""
    rows = [
        row
        for row in read_table(data_dir, "sample_labels")
        if row["sample_name"] == "holdout" and row[label_column]
    ]
    return [
        (predictions[row["ticket_id"]], row[label_column])
        for row in rows
        if row["ticket_id"] in predictions
    ]


def accuracy(pairs):
    return sum(prediction == label for prediction, label in pairs) / len(pairs)


def make_labelled_row(ticket_id, topic, sample_name="dev"):
    return {"ticket_id": ticket_id, "sample_name": sample_name, "reviewer_topic": topic}


@pytest.mark.parametrize(
    ("size", "least"), [("medium_tables", 0.5), ("large_tables", 0.85)]
)
def test_topic_model_generalises_to_holdout_sample(
    spark, request, tmp_path, size, least
):
    data_dir = request.getfixturevalue(size)
    predictions = collect_by_key(
        learning.learned_topics(spark, data_dir, out_dir=str(tmp_path)),
        "ticket_id",
        "learned_topic",
    )
    holdout_accuracy = accuracy(
        get_holdout_pairs(data_dir, "reviewer_topic", predictions)
    )
    reported_accuracy = {
        row["split"]: float(row["accuracy"])
        for row in read_csv(tmp_path / "public/topic_model_accuracy")
    }
    assert holdout_accuracy >= least
    assert reported_accuracy.keys() == {"train", "holdout"} and reported_accuracy[
        "holdout"
    ] == pytest.approx(holdout_accuracy)


def test_reason_code_model_generalises_to_later_refunds(spark, medium_tables):
    rows = learning.learned_reason_suggestions(spark, medium_tables).collect()
    assert (
        accuracy(
            [
                (row.suggested_code, row.refund_reason_code)
                for row in rows
                if row.split == "test"
            ]
        )
        >= 0.8
    )
    assert all(
        row.suggested_code != "GW-OTHER" and 0 <= row.confidence <= 1 for row in rows
    )
    assert all(
        (row.split == "catchall") == (row.refund_reason_code == "GW-OTHER")
        for row in rows
    )


@pytest.mark.parametrize(
    ("size", "least"), [("medium_tables", 0.6), ("large_tables", 0.85)]
)
def test_detects_double_remedies_in_holdout_sample(
    spark, request, tmp_path, size, least
):
    data_dir = request.getfixturevalue(size)
    predictions = collect_by_key(
        learning.learned_both_remedies(spark, data_dir, out_dir=str(tmp_path)),
        "ticket_id",
        "suspected",
    )
    pairs = [
        (prediction, label.strip().lower() in ("confirmed", "likely"))
        for prediction, label in get_holdout_pairs(
            data_dir, "reviewer_exception_class", predictions
        )
    ]
    tp = pairs.count((True, True))
    precision = tp / (tp + pairs.count((True, False)))
    recall = tp / (tp + pairs.count((False, True)))
    (report,) = read_csv(tmp_path / "public/remedy_model_quality")
    assert min(precision, recall) >= least
    assert (float(report["precision"]), float(report["recall"])) == pytest.approx(
        (precision, recall)
    )


def test_model_has_no_holdout_leakage_and_can_replace_rule_classifier(
    spark, tables, tmp_path
):
    notes = {
        "a": "box soaked",
        "b": "changed mind",
        "held": "odd smell",
        "same": "  CHANGED\tmind ",
        "blank": None,
    }
    labels = [
        make_labelled_row("a", "damaged_wrong"),
        make_labelled_row("b", "cancel"),
        make_labelled_row("b", "cancel"),
        make_labelled_row("blank", None),
    ]
    labels += [
        make_labelled_row("held", "secret"),
        make_labelled_row("held", "secret", "holdout"),
        make_labelled_row(None, "x"),
        make_labelled_row("gone", "x"),
    ]
    data_dir = tables(
        ticket_export=[
            make_export_line(ticket_id, "1", agent_notes=note)
            for ticket_id, note in notes.items()
        ],
        sample_labels=labels,
    )
    result = collect_by_key(
        learning.learned_topics(spark, data_dir, out_dir=str(tmp_path)), "ticket_id"
    )
    assert [result[ticket_id].split for ticket_id in notes] == [
        "train",
        "train",
        "holdout",
        "unlabelled",
        "unlabelled",
    ]
    assert result["same"][2:] == result["b"][2:]

    model = TextModel.load(spark, f"{tmp_path}/processed/topic_model")
    assert model.labels == ["cancel", "damaged_wrong"]
    classified_df = text.classified_refunds(
        spark,
        data_dir,
        classifier=LearnedClassifier(model, Desk(spark, data_dir).rulebook),
    )
    assert collect_by_key(classified_df, "ticket_id", "ai_topic", "ai_suggested_codes")[
        "same"
    ] == ("cancel", "CANCEL")


def test_models_handle_zero_or_one_label(spark, tables):
    unlabelled_dir = tables(
        ticket_export=[make_export_line("t", "1", refund_reason_code="GW-OTHER")]
    )
    assert learning.learned_topics(spark, unlabelled_dir).first()[2:] == ("unknown", 0)
    assert learning.learned_reason_suggestions(spark, unlabelled_dir).first()[3:] == (
        None,
        None,
    )
    assert learning.learned_both_remedies(spark, unlabelled_dir).first()[2:] == (
        0,
        False,
    )
    single_label_dir = tables(
        ticket_export=[make_export_line("t", "1", refund_reason_code="CANCEL")],
        review_labels=[sheet_row("", " Likely", ticket_id="t")],
    )
    assert learning.learned_reason_suggestions(spark, single_label_dir).first()[3:] == (
        "CANCEL",
        1,
    )
    assert learning.learned_both_remedies(spark, single_label_dir).first()[1:] == (
        "train",
        1,
        True,
    )


def test_gap_discovery_groups_misspellings_and_ignores_boilerplate(spark, tables):
    spellings = (
        ["Parcel missing at hub"] * 30
        + ["parcl misng at hub"] * 4
        + [
            "pacrel missing at hub 7",
            "parcel mishing at hub",
        ]
    )
    notes = [
        (f"id verified. {spelling}", "the courier lost it") for spelling in spellings
    ]
    notes += [("id verified. please cancel", None)] * 90 + [
        ("ok", None),
        (None, None),
        ("a one-off remark", None),
    ]
    export = [
        make_export_line(f"t{n}", "1", agent_notes=note, customer_message=message)
        for n, (note, message) in enumerate(notes)
    ]
    gaps = learning.rule_gap_discovery(spark, tables(ticket_export=export)).collect()
    assert [gap.spelling_notes for gap in gaps] == [30, 4, 1, 1]
    assert {
        (gap.wording, gap.unexplained_notes, gap.spellings, gap.suggested_topic)
        for gap in gaps
    } == {("parcel missing at hub", 36, 4, "lost_transit")}
    assert all(
        any(re.search(gap.cue_pattern, spelling.lower()) for gap in gaps)
        for spelling in spellings
    )
    assert learning.rule_gap_discovery(spark, tables()).count() == 0


def test_gap_discovery_generates_pattern_for_every_spelling(spark, tables):
    spellings = [f"box s{'o' * count}aked" for count in range(1, 17)]
    data_dir = tables(
        ticket_export=[
            make_export_line(f"t{n}", "1", agent_notes=note)
            for n, note in enumerate(spellings)
        ]
    )
    patterns = collect_by_key(
        learning.rule_gap_discovery(spark, data_dir), "spelling", "cue_pattern"
    )
    assert all(
        re.search(patterns[spelling], f"so: {spelling}.") for spelling in spellings
    )


def test_model_learns_many_labels_without_reducing_hash_buckets(
    spark, tables, tmp_path
):
    words = [
        "".join(letters) for letters in itertools.product("bcdfghjklmn", repeat=3)
    ][:1001]
    data_dir = tables(
        ticket_export=[make_export_line(word, "1", agent_notes=word) for word in words],
        sample_labels=[
            {"ticket_id": word, "sample_name": "dev", "reviewer_topic": word}
            for word in words
        ],
    )
    predictions_df = learning.learned_topics(spark, data_dir, out_dir=str(tmp_path))
    assert predictions_df.filter("learned_topic = ticket_id").count() > 950
    assert (
        TextModel.load(spark, f"{tmp_path}/processed/topic_model").fitted.numFeatures
        == HASH_BUCKETS
    )


def test_gap_discovery_ignores_weakly_correlated_boilerplate_in_large_samples(
    spark, tables
):
    counts = {
        "id verified. box soaked": 600,
        "id verified. cancel": 600,
        "box soaked": 400,
        "cancel": 1400,
    }
    notes = [note for note, count in counts.items() for _ in range(count)]
    data_dir = tables(
        ticket_export=[
            make_export_line(f"t{n}", "1", agent_notes=note)
            for n, note in enumerate(notes)
        ]
    )
    assert collect_by_key(
        learning.rule_gap_discovery(spark, data_dir), "wording", "suggested_topic"
    ) == {"box soaked": None}


def test_proposed_rules_improve_holdout_accuracy(spark, large_tables, tables):
    def predict_holdout(data_dir):
        return get_holdout_pairs(
            large_tables,
            "reviewer_topic",
            collect_by_key(
                text.ticket_topics(spark, data_dir), "ticket_id", "ai_topic"
            ),
        )

    proposals = (
        learning.rule_gap_discovery(spark, large_tables)
        .filter("suggested_topic IS NOT NULL")
        .collect()
    )
    new_rules = [
        make_rule("topic", gap.suggested_topic, gap.cue_pattern)
        | {"rule_order": 1000 + n}
        for n, gap in enumerate(proposals)
    ]
    sampled_ids = {
        row["ticket_id"] for row in read_table(large_tables, "sample_labels")
    }
    export = [
        row
        for row in read_table(large_tables, "ticket_export")
        if row["ticket_id"] in sampled_ids
    ]
    rules = read_table(large_tables, "text_rules")
    before, after = (
        predict_holdout(tables(ticket_export=export, text_rules=rule_set))
        for rule_set in (rules, rules + new_rules)
    )
    assert (
        accuracy([new for old, new in zip(before, after, strict=True) if new != old])
        >= 0.9
    )
    assert 1 - accuracy(after) <= 2 / 3 * (1 - accuracy(before))
