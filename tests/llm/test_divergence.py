"""Tests for the source divergence audit against a brute-force sum over all terms and source pairs."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from refundry.llm import divergence
from refundry.llm.divergence import DivergenceAudit, PatternTree, source_divergence
from tests.llm.corpus import table, sort_rows, words

SCHEMA = "lang STRING, source STRING, text STRING"
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def chi_square_term(p, q):
    return (p - q) ** 2 // q


def smoothed_frequencies(counts, vocabulary):
    total = sum(counts[term] + 1 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}


def reference_divergence(rows, audit):
    results = []
    for lang in {row[0] or "" for row in rows}:
        documents = [
            (source or "", words(text, TERM_PATTERN))
            for row_lang, source, text in rows
            if (row_lang or "") == lang
        ]
        doc_freqs = Counter(term for _, terms in documents for term in set(terms))
        vocabulary = [
            term
            for term, doc_freq in doc_freqs.items()
            if doc_freq >= audit.min_documents
        ]
        counts = {source: Counter() for source, _ in documents}
        for source, terms in documents:
            counts[source].update(terms)
        corpus_freqs = smoothed_frequencies(sum(counts.values(), Counter()), vocabulary)
        source_freqs = {
            source: smoothed_frequencies(term_counts, vocabulary)
            for source, term_counts in counts.items()
        }
        for source, p in source_freqs.items():
            pairs = {
                other: sum(chi_square_term(p[t], q[t]) for t in vocabulary)
                for other, q in source_freqs.items()
                if other != source
            }
            terms = {
                t: chi_square_term(p[t], corpus_freqs[t])
                for t in vocabulary
                if counts[source][t] and p[t] > corpus_freqs[t]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, audit.top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                results += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return sort_rows(results)


def collect_divergence(spark, rows, audit):
    return sort_rows(source_divergence(table(spark, rows, SCHEMA), audit).collect())


def generate_corpus(rng, num_docs):
    def generate_term():
        return re.sub(
            r"\d",
            lambda digit: "abcdeFGéÉ語"[int(digit[0])],
            str(int(rng.paretovariate(0.4))),
        )

    sources = ["hot"] * 4 + [f"s{n}" for n in range(8)]
    texts = (
        rng.choice(" ,7_\n").join(generate_term() for _ in range(rng.randrange(60)))
        for _ in range(num_docs)
    )
    return [
        (rng.choice(["en", "en", "de"]), rng.choice(sources), text) for text in texts
    ]


@pytest.mark.parametrize(
    "audit",
    [DivergenceAudit(), DivergenceAudit(min_documents=1, top_terms=5, tree_items=200)],
)
def test_divergence_matches_reference(spark, rng, without_broadcasts, audit):
    rows = generate_corpus(rng, 400)
    assert collect_divergence(spark, rows, audit) == reference_divergence(rows, audit)


def test_pattern_tree_shares_prefixes_and_emits_each_ancestor_pair_once():
    tree = PatternTree.of(
        np.array([0, 1, 2, 0, 1, 3, 1, 2]), np.array([3, 3, 2]), np.array([5, 2, 1])
    )
    ancestor_pairs = [pair for batch in tree.meetings() for pair in zip(*batch)]
    assert len(tree.item) == 6
    assert sorted(ancestor_pairs) == [
        (1, 0, 7),
        (2, 0, 5),
        (2, 1, 1),
        (2, 1, 5),
        (3, 0, 2),
        (3, 1, 2),
    ]


def test_results_are_exact_when_count_products_exceed_64_bits(spark):
    totals = {"a": 9 * 10**12, "b": 7 * 10**13}
    counts = {"a": 8 * 10**12, "b": 3}
    p, q = (1 + 10**9 * (counts[source] + 1) // totals[source] for source in "ab")
    paths = pa.table(
        {
            "path": [[{"source": source, "n": n} for source, n in counts.items()]],
            "terms": [1],
        }
    )
    sources = pa.table(
        {
            "language": ["en", "en"],
            "source": list(totals),
            "mass": list(totals.values()),
        }
    )
    corrections = divergence._compute_pair_corrections(paths, sources)[
        "value"
    ].to_pylist()
    assert corrections[0] == chi_square_term(p, q) - chi_square_term(
        p, 1
    ) - chi_square_term(1, q)
    assert (
        spark.sql(
            f"SELECT {divergence._smoothed_frequency(str(counts['a']), str(totals['a']))}"
        ).first()[0]
        == p
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *[(None, None, "Tie knot")] * 2,
        *(
            ("", "", "tie knot"),
            ("", "mute", None),
            (None, "digits", "12 34"),
            ("", "long", "knot rope " * 200_000),
        ),
        *(
            ("few", "a", "once"),
            ("few", "b", ""),
            ("few", None, None),
            ("alone", "a", "x"),
            ("alone", "a", "x X"),
        ),
        *[("alone", "a", "x y")] * 3,
    ]
    assert collect_divergence(spark, rows, DivergenceAudit()) == reference_divergence(
        rows, DivergenceAudit()
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)], [("en", "a", ""), ("en", "b", "")]]
)
def test_handles_input_without_terms(spark, rows):
    assert collect_divergence(spark, rows, DivergenceAudit()) == reference_divergence(
        rows, DivergenceAudit()
    )


def test_divergence_matches_reference_after_shuffle_output_loss(
    spark, rng, shuffle_output_keeps_vanishing
):
    rows = generate_corpus(rng, 200)
    assert collect_divergence(spark, rows, DivergenceAudit()) == reference_divergence(
        rows, DivergenceAudit()
    )
