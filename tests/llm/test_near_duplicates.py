"""Tests for near-duplicate clustering against a brute-force pairwise reference."""

import itertools

import pytest

from refundry.llm import near_duplicates
from refundry.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    mutate_words,
    check_passthrough_and_collect,
    generate_words,
    shingles,
    table,
    sort_rows,
)


def reference_clusters(texts, threshold_percent):
    shingle_sets, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (
            shingle_sets[a]
            and labels[a] != labels[b]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in range(len(texts))
    ]


def generate_near_duplicate_corpus(rng):
    """Generate edit chains, variants above and below the similarity threshold, and texts sharing only a long passage."""
    texts, chain, original, passage = (
        [],
        generate_words(rng, 100),
        generate_words(rng, 120),
        generate_words(rng, 80),
    )
    for _ in range(25):
        texts.append(chain := mutate_words(rng, chain, 1))
    for _ in range(60):
        variant = mutate_words(rng, original, rng.randint(0, 5), vocabulary=2)
        texts += [variant, mutate_words(rng, variant, rng.randint(1, 2), vocabulary=2)]
    texts += [passage + generate_words(rng, rng.randint(1, 30)) for _ in range(60)]
    texts += [generate_words(rng, rng.randint(1, 12), vocabulary=2) for _ in range(80)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(("percent", "tile_shingles"), [(85, 250_000), (80, 3000)])
def test_clusters_match_reference_regardless_of_tile_size(
    spark, rng, percent, tile_shingles
):
    texts = generate_near_duplicate_corpus(rng)
    clusters = cluster_near_duplicates(
        table(spark, enumerate(texts)),
        MinHashConfig(percent / 100, tile_shingles=tile_shingles),
    )
    assert sorted(clusters.collect()) == reference_clusters(texts, percent)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark, rng):
    at_threshold = generate_words(rng, 24)
    below_threshold = generate_words(rng, 23)
    long_doc = generate_words(rng, 60_000)
    texts = [
        at_threshold,
        at_threshold[:21],
        below_threshold,
        below_threshold[:20],
        long_doc,
        mutate_words(rng, long_doc, 100),
        long_doc[:45_000] + generate_words(rng, 15_000),
    ]
    clusters = cluster_near_duplicates(
        table(spark, enumerate(map(" ".join, texts))), MinHashConfig(0.85)
    )
    assert [row.component_id for row in sorted(clusters.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_large_cluster_and_shared_passage_scale_linearly(spark, rng, monkeypatch):
    original = generate_words(rng, 150)
    passage = generate_words(rng, 100)
    confirmed_links = near_duplicates._confirmed_links
    probe_counts = []
    texts = [
        original,
        *(mutate_words(rng, original, 1) for _ in range(999)),
        *(passage + generate_words(rng, 20) for _ in range(1000)),
    ]

    def count_probes(candidates, *args):
        probe_counts.append(candidates.filter("is_probe").count())
        return confirmed_links(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", count_probes)
    assert (
        cluster_near_duplicates(table(spark, enumerate(map(" ".join, texts))))
        .filter("kept")
        .count()
        == 1001
    )
    assert len(probe_counts) == 1 and probe_counts[0] < 200


EDGE_CASE_ROWS = [
    (1, None),
    (2, None),
    (3, ""),
    (4, " \t\r\n\v\f"),
    (5, "Two WORDS"),
    (5, "Two WORDS"),
    (6, " two\nwords "),
    (None, "two words"),
    (7, "two\N{NO-BREAK SPACE}words"),
    (8, "É"),
    (8, "é"),
    (None, "nameless"),
]


@pytest.mark.usefixtures("shuffle_output_keeps_vanishing")
def test_clusters_edge_case_rows_despite_shuffle_output_loss(spark):
    assert sort_rows(
        cluster_near_duplicates(table(spark, EDGE_CASE_ROWS)).collect()
    ) == sort_rows(
        [
            *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, 4)),
            *((doc_id, 1, 5, doc_id == 5) for doc_id in (5, 6, None)),
            *((doc_id, 1, doc_id, True) for doc_id in (7, 8, 8, None)),
        ]
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    deduplicated = check_passthrough_and_collect(
        drop_near_duplicates(
            table(spark, [*EDGE_CASE_ROWS, (9, "a tie"), (9, "A TIE")])
        )
    )
    assert [text.lower() for doc_id, text in deduplicated if doc_id == 9] == ["a tie"]
    assert [row for row in deduplicated if row[0] != 9] == sort_rows(
        set(EDGE_CASE_ROWS) - {(6, " two\nwords "), (None, "two words")}
    )


def test_empty_input_returns_no_rows(spark):
    assert check_passthrough_and_collect(drop_near_duplicates(table(spark, []))) == []


@pytest.mark.parametrize("similarity", [0, 0.05, 1.5])
def test_rejects_unsupported_similarity_threshold(similarity):
    with pytest.raises(ValueError, match="similarity"):
        MinHashConfig(similarity)


def test_avoids_all_pairs_comparison_of_clusters_just_below_threshold(
    spark, rng, monkeypatch
):
    template = generate_words(rng, 267)
    confirmed_links = near_duplicates._confirmed_links
    comparison_counts = []
    originals = [template + generate_words(rng, 37) for _ in range(2)]
    texts = [
        " ".join(mutate_words(rng, original, 1))
        for original in originals
        for _ in range(200)
    ]

    def count_comparisons(candidates, *args):
        list_counts = (
            candidates.groupBy("list")
            .pivot("is_probe", [True, False])
            .count()
            .collect()
        )
        comparison_counts.extend(
            n_probes * n_members for _, n_probes, n_members in list_counts
        )
        return confirmed_links(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", count_comparisons)
    assert sorted(
        cluster_near_duplicates(table(spark, enumerate(texts))).collect()
    ) == reference_clusters(texts, 80)
    assert sum(comparison_counts) < 10 * len(texts)


def test_deduplication_is_independent_of_row_order(spark):
    rows = [(1, "same text", {"n": n}) for n in range(8)]
    schema = "doc_id BIGINT, text STRING, meta MAP<STRING, INT>"
    results = [
        check_passthrough_and_collect(
            drop_near_duplicates(table(spark, ordered_rows, schema))
        )
        for ordered_rows in (rows, rows[::-1])
    ]
    assert results[0] == results[1] and len(results[0]) == 1


def test_links_all_pairs_at_threshold_and_none_just_below(spark):
    """Pair each 100-shingle text with a prefix containing its first 85 or 84 shingles."""
    n_pairs, rows = 300, []
    for pair in range(2 * n_pairs):
        words = [f"p{pair}w{position}" for position in range(104)]
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 89 if pair < n_pairs else 88])),
        ]
    clusters = cluster_near_duplicates(
        table(spark, rows), MinHashConfig(similarity=0.85)
    )
    linked_pairs = {
        (row.component_id, row.doc_id) for row in clusters.filter("NOT kept").collect()
    }
    assert linked_pairs == {(2 * pair, 2 * pair + 1) for pair in range(n_pairs)}
