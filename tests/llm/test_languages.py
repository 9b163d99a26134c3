"""Tests for mixed-language identification using three synthetic languages."""

import random

import numpy as np
import pytest

from refundry.llm import languages
from refundry.llm.languages import (
    identify_languages,
    filter_by_language_share,
    train_language_model,
)
from tests.llm.corpus import check_passthrough_and_collect, table, sort_rows
from tests.rows import collect_by_key

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
SYLLABLES = {"aa": "ka ti mo nu re", "bb": "sch ein ung re ti", "cc": "жи зно ву ря ще"}


def generate_text(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (1, generate_text(rng, lang, 200), lang) for lang in SYLLABLES for _ in range(5)
    ]
    return train_language_model(
        table(
            spark,
            [*rows, (2, generate_text(rng, "aa", 5000), None), (None, None, "aa")],
            LABELLED_SCHEMA,
        )
    )


def test_identifies_languages_and_shares_in_mixed_documents(spark, rng, model):
    mixtures = [
        {"aa": 1},
        {"bb": 30_000},
        {"aa": 70, "bb": 30},
        {"bb": 20, "cc": 50},
        {"aa": 40, "bb": 40, "cc": 40},
    ]
    texts = [
        {
            lang: generate_text(rng, lang, num_words)
            for lang, num_words in mixture.items()
        }
        for mixture in mixtures
    ]
    documents_df = table(spark, enumerate(" ".join(parts.values()) for parts in texts))
    for parts, row in zip(
        texts, sorted(identify_languages(documents_df, model).collect()), strict=True
    ):
        sizes = {
            lang: len(text.replace(" ", "").encode()) for lang, text in parts.items()
        }
        shares = {lang: size / sum(sizes.values()) for lang, size in sizes.items()}
        assert dict(row.languages) == pytest.approx(shares, abs=0.05)
        assert (row.lang_pred, row.score) == row.languages[0] and row.lang_pred == max(
            shares, key=shares.get
        )


def test_penalty_controls_minority_language_detection(spark, rng, model):
    documents_df = table(
        spark, [(1, f"{generate_text(rng, 'aa', 100)} {generate_text(rng, 'cc', 3)}")]
    )
    assert [
        len(identify_languages(documents_df, model, penalty).first().languages)
        for penalty in (10, 200)
    ] == [2, 1]


def test_scores_are_independent_of_partitioning(spark, rng, model):
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 'aa', doc_id)} {generate_text(rng, 'bb', 30 - doc_id)}",
        )
        for doc_id in range(30)
    ]
    results = [
        identify_languages(table(spark, rows).repartition(num_partitions), model)
        for num_partitions in (1, 7)
    ]
    assert collect_by_key(results[0], "doc_id", "score") == pytest.approx(
        collect_by_key(results[1], "doc_id", "score"), abs=1e-12
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12. \N{COMBINING ACUTE ACCENT}"),
        *[(4, "KAMONU!!")] * 2,
        (None, "ЖИВУЩЕ"),
    ]
    assert sort_rows(
        identify_languages(table(spark, rows), model).drop("languages").collect()
    ) == sort_rows(
        [
            *((doc_id, "und", 0.0) for doc_id in (1, 2, 3)),
            *[(4, "aa", 1.0)] * 2,
            (None, "cc", 1.0),
        ]
    )


def test_ties_are_broken_by_language_sort_order(spark):
    same_text_df = table(
        spark, [(1, "same words", "zz"), (2, "same words", "Zz")], LABELLED_SCHEMA
    )
    assert {
        row.lang_pred
        for row in identify_languages(
            same_text_df, train_language_model(same_text_df)
        ).collect()
    } == {"Zz"}


def test_drops_only_rows_without_majority_language(spark, rng, model):
    mixed_text = " ".join(
        generate_text(rng, lang, num_words)
        for lang, num_words in (("aa", 50), ("bb", 40), ("cc", 22))
    )
    valid_rows = [(1, generate_text(rng, "aa", 5))] * 2 + [
        (None, f"{generate_text(rng, 'bb', 50)} {generate_text(rng, 'aa', 10)}")
    ]
    filtered_df = filter_by_language_share(
        table(spark, [*valid_rows, (2, mixed_text), (3, None), (4, "404")]), model
    )
    assert check_passthrough_and_collect(filtered_df) == sort_rows(valid_rows)


def test_handles_empty_corpus_or_training_data(spark, model):
    empty_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    documents_df = table(spark, [(1, "word"), (2, None)])
    assert collect_by_key(
        identify_languages(documents_df, empty_model), "doc_id", "lang_pred"
    ) == {1: "und", 2: "und"}
    assert check_passthrough_and_collect(
        filter_by_language_share(documents_df, empty_model)
    ) == [(1, "word")]
    assert identify_languages(table(spark, []), model).collect() == []


def test_unknown_languages_score_low_and_are_dropped(spark, rng, model):
    unknown_texts = [
        "ภาษาไทย เป็น ภาษาราชการ",
        "Ελληνικά γράμματα",
        "qzx jkw vvvb xkcdq wrtp zzq",
    ]
    mostly_known = (3, f"{generate_text(rng, 'aa', 60)} {unknown_texts[2]}")
    documents_df = table(spark, [*enumerate(unknown_texts), mostly_known])
    *unknown_rows, known_row = sorted(identify_languages(documents_df, model).collect())
    assert (
        all(row.score < 0.1 and row.lang_pred in SYLLABLES for row in unknown_rows)
        and 0.9 < known_row.score < 1
    )
    assert check_passthrough_and_collect(
        filter_by_language_share(documents_df, model)
    ) == [mostly_known]


def test_mixture_weights_match_reference_em_at_same_tolerance():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 40, 30)
    likelihoods = rng.uniform(0.9, 1, (3, lengths.sum()))
    weights = languages._fit_mixture(likelihoods, lengths, np.ones((3, len(lengths))))[
        0
    ]
    iteration_counts = []
    for doc_likelihoods, doc_weights in zip(
        np.split(likelihoods.T, np.cumsum(lengths)[:-1]), weights.T, strict=True
    ):
        history = [np.zeros(3), np.full(3, 1 / 3)]
        while abs(history[-1] - history[-2]).max() > 1e-3:
            history.append(
                np.mean(
                    [
                        likelihood * history[-1] / (likelihood @ history[-1])
                        for likelihood in doc_likelihoods
                    ],
                    axis=0,
                )
            )
        assert doc_weights == pytest.approx(history[-1])
        iteration_counts.append(len(history))
    assert max(iteration_counts) > 110


def test_rare_labels_are_stored_compactly_and_model_size_limit_is_enforced(spark):
    rare_labels_df = table(
        spark, [(n, "word", f"label {n}") for n in range(400)], LABELLED_SCHEMA
    )
    assert (
        len(train_language_model(rare_labels_df, max_model_bytes=100_000).languages)
        == 400
    )
    with pytest.raises(ValueError, match="the model would take"):
        train_language_model(rare_labels_df, max_model_bytes=10_000)
