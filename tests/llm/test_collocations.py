"""Tests for phrase counts and collocations against brute-force n-gram counting."""

import re
from collections import Counter

import pytest

from refundry.llm.collocations import mine_collocations
from refundry.llm.phrases import PhraseSearchConfig, count_phrases
from tests.llm.corpus import generate_words, table, sort_rows, words

SCHEMA = "lang STRING, text STRING"


def reference_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for tokens in map(words, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            for size in range(1, max_words + 1):
                ngrams = (
                    tuple(tokens[start : start + size])
                    for start in range(len(tokens) - size + 1)
                )
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def reference_collocations(rows, config, top=2000):
    counts = reference_counts(rows, config.max_words)
    results = []
    for lang in {lang for lang, _ in counts}:
        freq = {
            ngram: count
            for (ngram_lang, ngram), count in counts.items()
            if ngram_lang == lang
        }
        num_tokens = sum(count for ngram, count in freq.items() if len(ngram) == 1)
        candidates = {
            " ".join(ngram): ngram
            for ngram, count in freq.items()
            if len(ngram) > 1 and count >= config.min_count
        }
        collocations = []
        for phrase, ngram in candidates.items():
            superphrase_counts = (
                freq[candidates[text]]
                for text in candidates
                if text != phrase and f" {phrase} " in f" {text} "
            )
            if all(100 * count < 80 * freq[ngram] for count in superphrase_counts):
                score, split = min(
                    (2_000_000 * freq[ngram] // (freq[ngram[:k]] + freq[ngram[k:]]), k)
                    for k in range(1, len(ngram))
                )
                collocations.append(
                    (
                        phrase,
                        freq[ngram],
                        freq[ngram[:split]],
                        freq[ngram[split:]],
                        num_tokens,
                        score,
                    )
                )
        collocations.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [
            (lang, rank, *row) for rank, row in enumerate(collocations[:top], 1)
        ]
    return sort_rows(results)


def collect_collocations(spark, rows, config, top=2000):
    return sort_rows(
        mine_collocations(table(spark, rows, SCHEMA), config, top).collect()
    )


def generate_corpus(rng, num_docs):
    phrases = [
        " ".join(generate_words(rng, rng.randrange(1, 6), 40)) for _ in range(30)
    ]

    def generate_text():
        parts = (
            rng.choice([rng.choice(phrases), *generate_words(rng, 1, 500), "The"])
            for _ in range(rng.randrange(40))
        )
        return "".join(
            part + rng.choice([" ", " ", " ", "\t ", ", ", "\n"]) for part in parts
        )

    return [(rng.choice(["en", "en", "fr"]), generate_text()) for _ in range(num_docs)]


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_match_reference(spark, rng, without_broadcasts, top):
    rows = generate_corpus(rng, 300)
    config = PhraseSearchConfig(min_count=8)
    result = collect_collocations(spark, rows, config, top)
    assert result == reference_collocations(rows, config, top)
    assert len(result) >= 14


@pytest.mark.parametrize(("bits", "min_count"), [(1, 5), (9, 12), (32, 5), (32, 300)])
def test_counts_are_exact_despite_fingerprint_collisions(
    spark, rng, configured, bits, min_count
):
    rows = [*generate_corpus(rng, 200), ("de", "ja " * 280), ("es", "si " * 302)]
    config = PhraseSearchConfig(
        min_count=min_count, block_bytes=2000, bucket_size=1000, fingerprint_bits=bits
    )
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        actual = sort_rows(
            count_phrases(table(spark, rows, SCHEMA), config)[0].collect()
        )
    counts = reference_counts(rows, config.max_words)
    assert actual == sort_rows(
        (lang, " ".join(ngram), n)
        for (lang, ngram), n in counts.items()
        if n >= min_count
    )


def test_counts_phrase_present_in_every_block_across_arrow_batches(spark, configured):
    rows = [("en", "all rights")] * 60
    config = PhraseSearchConfig(min_count=25, block_bytes=1, bucket_size=4)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert collect_collocations(spark, rows, config) == [
            ("en", 1, "all rights", 60, 60, 60, 120, 1_000_000)
        ]


def test_handles_edge_case_rows(spark):
    rows = [
        *(
            (None, None),
            ("en", ""),
            ("en", "...\n"),
            ("", "Új Év " * 3),
            ("und", "b a"),
            ("long", "na " * 300_000),
        ),
        *[(None, "b a! a b; Z z\rz\N{NO-BREAK SPACE}z y")] * 3,
        *[("en", "new york city")] * 4,
        *[("en", "new york. york city, york city")] * 1,
    ]
    config = PhraseSearchConfig(min_count=3)
    result = collect_collocations(spark, rows, config)
    assert result == reference_collocations(rows, config)
    assert {row[2] for row in result if row[0] == "en"} == {
        "new york city",
        "york city",
    }


@pytest.mark.parametrize("rows", [[], [(None, None)], [("en", "one")]])
def test_input_without_phrases_returns_no_rows(spark, rows):
    assert collect_collocations(spark, rows, PhraseSearchConfig(min_count=1)) == []


def test_collocations_match_reference_after_shuffle_output_loss(
    spark, rng, shuffle_output_keeps_vanishing
):
    rows = generate_corpus(rng, 200)
    config = PhraseSearchConfig(min_count=8)
    assert collect_collocations(spark, rows, config) == reference_collocations(
        rows, config
    )
