"""Tests for the sharded bigram models against an in-memory reference implementation."""

import itertools
import math
from collections import Counter

import pytest

from refundry.llm.cross_entropy import Smoothing, cross_entropy_difference
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_words, table, words

END_TOKEN = ""


def bigrams(text):
    return list(itertools.pairwise([END_TOKEN, *words(text), END_TOKEN]))


def reference_cross_entropy(text, training_texts, vocab_size):
    bigram_counts = Counter(
        pair for training_text in training_texts for pair in bigrams(training_text)
    )
    unigram_counts = Counter(word for _, word in bigram_counts.elements())
    bits, num_tokens = 0, unigram_counts.total()
    for context, word in bigrams(text):
        unigram_prob = (
            unigram_counts[word] / num_tokens if num_tokens else 1 / vocab_size
        )
        bigram_prob = (
            bigram_counts[context, word] / unigram_counts[context]
            if unigram_counts[context]
            else unigram_prob
        )
        bits -= math.log2(0.3 * bigram_prob + 0.6 * unigram_prob + 0.1 / vocab_size)
    return bits / len(bigrams(text))


def reference_scores(rows, target_ids):
    rows = set(rows)
    vocab_size = len({word for _, text in rows for _, word in bigrams(text)})
    for doc_id, text in rows:
        training_rows = rows - {(doc_id, text)}
        target_loss = reference_cross_entropy(
            text,
            [
                other_text
                for other_id, other_text in training_rows
                if other_id in target_ids
            ],
            vocab_size,
        )
        background_loss = reference_cross_entropy(
            text, [other_text for _, other_text in training_rows], vocab_size
        )
        yield doc_id, doc_id in target_ids, len(
            bigrams(text)
        ), target_loss, background_loss, target_loss - background_loss


def make_doc_ids_df(spark, doc_ids):
    return table(spark, [[doc_id] for doc_id in doc_ids], "doc_id BIGINT")


@pytest.mark.parametrize(
    ("block_bytes", "max_senders"), [(200, 4096), (200, 8), (200, 4), (2**20, 4096)]
)
def test_scores_match_leave_one_out_reference(spark, rng, block_bytes, max_senders):
    rows = [
        (doc_id, " ".join(generate_words(rng, rng.randint(1, 60), rng.choice([3, 40]))))
        for doc_id in range(50)
    ]
    target_ids = {*range(0, 50, 4), *range(100, 140)}
    scores_df = cross_entropy_difference(
        table(spark, rows),
        make_doc_ids_df(spark, target_ids),
        Smoothing(),
        block_bytes,
        max_senders,
    )
    assert_same_rows(scores_df.collect(), list(reference_scores(rows, target_ids)))


@pytest.mark.usefixtures("shuffle_output_keeps_vanishing")
@pytest.mark.parametrize("max_senders", [3, 4096])
def test_scores_match_reference_after_shuffle_output_loss(spark, rng, max_senders):
    rows = [(doc_id, " ".join(generate_words(rng, 30, 20))) for doc_id in range(40)]
    scores_df = cross_entropy_difference(
        table(spark, rows),
        make_doc_ids_df(spark, range(9)),
        Smoothing(),
        1000,
        max_senders,
    )
    assert_same_rows(scores_df.collect(), list(reference_scores(rows, set(range(9)))))


@pytest.mark.parametrize("chosen", [[], [3, 3, None], [1, 3, 4]])
def test_handles_edge_case_rows(spark, chosen):
    rows = [
        (1, None),
        (2, ""),
        (3, "A b"),
        (3, "A b"),
        (4, "a\nB"),
        (4, "É é"),
        (None, "a"),
        (5, "a b c " * 30_000),
    ]
    scores_df = cross_entropy_difference(
        table(spark, rows), make_doc_ids_df(spark, chosen), block_bytes=20_000
    )
    assert_same_rows(
        scores_df.collect(), list(reference_scores(rows, set(chosen) - {None}))
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        cross_entropy_difference(
            table(spark, []), make_doc_ids_df(spark, [1])
        ).collect()
        == []
    )


def test_smoothing_must_reserve_probability_mass_for_unseen_words():
    with pytest.raises(ValueError, match="unseen"):
        Smoothing(0.5, 0.5)
