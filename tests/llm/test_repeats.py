"""Tests for substring deduplication and the FM-index against brute-force references."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from refundry.llm import repeats
from refundry.llm.fm_index import FMIndex, WaveletTree
from refundry.llm.repeats import RepeatSearchConfig, remove_repeats
from refundry.sources.scratch import materialise
from tests.llm.corpus import mutate_words, generate_words, table, sort_rows


def reference_remove_repeats(rows, width):
    """Compute (doc_id, n_words, n_removed, spans, text) rows by mapping each n-gram to its earliest document."""
    tokenized = [
        (math.inf if doc_id is None else doc_id, doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    first_seen = {}
    for rank, _, words in sorted(tokenized, key=lambda row: row[0]):
        for start in range(len(words) - width + 1):
            first_seen.setdefault(tuple(words[start : start + width]), rank)
    results = []
    for rank, doc_id, words in tokenized:
        starts = (
            n
            for n in range(len(words) - width + 1)
            if first_seen[tuple(words[n : n + width])] < rank
        )
        removed = {start + offset for start in starts for offset in range(width)}
        spans = zip(
            sorted(n for n in removed if n - 1 not in removed),
            sorted(n + 1 for n in removed if n + 1 not in removed),
        )
        cleaned_text = b" ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results.append(
            (doc_id, len(words), len(removed), list(spans), cleaned_text.decode())
        )
    return sort_rows(results)


def collect_cleaned_documents(spark, rows, config):
    result = remove_repeats(table(spark, rows), config).collect()
    return sort_rows(
        (*row[:3], [tuple(span) for span in row.spans], row.text) for row in result
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.text("abc", min_size=1, max_size=25)),
        min_size=1,
        max_size=8,
    )
)
def test_matching_statistics_match_brute_force_search(ranked_texts):
    ranks, texts = map(list, zip(*ranked_texts))
    symbols = np.unique_inverse(list("".join(texts))).inverse_indices
    shard = (symbols, np.array([len(text) for text in texts]), np.array(ranks))
    expected = [
        sum(
            any(
                text[start:end] in other_text
                for other_rank, other_text in ranked_texts
                if other_rank < rank
            )
            for end in range(start + 1, len(text) + 1)
        )
        for rank, text in ranked_texts
        for start in range(len(text))
    ]
    assert FMIndex(*shard).matching_statistics(*shard).tolist() == expected


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(3)
    _, _, symbols, counts = np.unique_all(rng.zipf(1.5, 50_000))
    tree = WaveletTree(symbols)
    query_symbols = rng.choice(symbols, 300)
    positions = rng.integers(0, len(symbols) + 1, 300)
    assert tree.rank(query_symbols, positions).tolist() == [
        (symbols[:position] == symbol).sum()
        for symbol, position in zip(query_symbols, positions)
    ]
    entropy = -(counts * np.log2(counts / len(symbols))).sum()
    assert (
        64 * len(tree.bits)
        < entropy + len(symbols)
        < 0.6 * len(symbols) * math.log2(len(counts))
    )


def test_removes_spans_meeting_minimum_length_at_any_offset(spark, rng):
    original = generate_words(rng, 400)
    copied_spans = [
        original[start : start + 12 + start % 2] for start in range(0, 380, 19)
    ]
    rows = [(0, " ".join(original))]
    rows += [
        (n + 1, " ".join(generate_words(rng, n) + span + generate_words(rng, n % 3)))
        for n, span in enumerate(copied_spans)
    ]
    result = collect_cleaned_documents(spark, rows, RepeatSearchConfig())
    assert result == reference_remove_repeats(rows, 13)
    assert Counter(row[2] for row in result) == {0: 11, 13: 10}


@pytest.mark.parametrize(
    ("width", "vocabulary"), [(1, 3000), (4, 8), (13, 2), (50, 1000)]
)
def test_copies_edits_and_random_repeats_match_reference_across_small_shards(
    spark, rng, without_broadcasts, width, vocabulary
):
    originals = [
        generate_words(rng, rng.randrange(20, 300), vocabulary) for _ in range(15)
    ]
    texts = originals + [
        mutate_words(rng, rng.choice(originals), rng.randrange(6)) for _ in range(25)
    ]
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), map(" ".join, texts)))
    config = RepeatSearchConfig(
        width, shard_words=700, block_bytes=3000, bucket_size=200
    )
    assert collect_cleaned_documents(spark, rows, config) == reference_remove_repeats(
        rows, width
    )


def test_splits_skewed_shards_without_losing_matches(spark, rng, without_broadcasts):
    footer = generate_words(rng, 16)
    short_phrase = generate_words(rng, 10)
    rows = [
        (
            n,
            " ".join(
                generate_words(rng, 8, 3)
                + (footer if n % 2 else short_phrase)
                + generate_words(rng, 8, 3)
            ),
        )
        for n in range(900)
    ]
    rows += [rows[1]] * 300
    config = RepeatSearchConfig(shard_words=1500)
    assert collect_cleaned_documents(spark, rows, config) == reference_remove_repeats(
        rows, 13
    )

    blocks = repeats._materialise_blocks(table(spark, rows), config)
    passages = materialise(repeats._route_passages(blocks, config, materialise))
    sharded_passages = repeats._assign_shards(passages, config, materialise).filter(
        "heat IS NOT NULL"
    )
    assert (
        max(
            row[-1] for row in sharded_passages.groupBy("shard").sum("length").collect()
        )
        > 5 * config.shard_words
    )
    assert (
        max(
            row[-1]
            for row in sharded_passages.groupBy("shard", "heat").sum("length").collect()
        )
        < 2 * config.shard_words
    )


def test_routes_duplicate_text_as_long_passages_and_skips_unique_text(spark, rng):
    copied = " ".join(generate_words(rng, 2000))
    rows = [
        (1, f"{' '.join(generate_words(rng, 100_000))} {copied}"),
        (2, f"{copied} {' '.join(generate_words(rng, 100_000))}"),
    ]
    blocks = repeats._materialise_blocks(table(spark, rows), RepeatSearchConfig())
    assert (
        4000
        <= repeats._count_words(
            repeats._route_passages(blocks, RepeatSearchConfig(), materialise)
        )
        < 5000
    )


def test_anchor_routing_is_consistent_when_bucket_spans_multiple_batches(
    spark, rng, configured
):
    line = generate_words(rng, 14)
    rows = [(-n, " ".join(generate_words(rng, 3) + line)) for n in range(60)]
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        config = RepeatSearchConfig(shard_words=100, block_bytes=1, bucket_size=4)
        assert collect_cleaned_documents(
            spark, rows, config
        ) == reference_remove_repeats(rows, 13)


def test_handles_edge_case_rows(spark, rng):
    line = " ".join(generate_words(rng, 20))
    other_line = " ".join(generate_words(rng, 20))
    rows = [
        *(
            (1, None),
            (2, ""),
            (3, " \t\n"),
            (None, None),
            (4, "too short"),
            (5, "too short"),
        ),
        *(
            (6, line),
            (6, line),
            (6, f"{line} and more"),
            (7, line.upper()),
            (8, line.replace(" ", "\r\n\v")),
        ),
        *(
            (9, line.replace(" ", "\N{NO-BREAK SPACE}")),
            (2**63 - 1, f"{other_line} {other_line}"),
            (None, f"é {other_line} 語"),
        ),
        *(
            (10, "la " * 30_000),
            (11, "la " * 13),
            (12, " ".join(generate_words(rng, 100_000)) + f" {line}"),
        ),
    ]
    assert collect_cleaned_documents(
        spark, rows, RepeatSearchConfig()
    ) == reference_remove_repeats(rows, 13)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a b c")]])
def test_handles_input_with_no_complete_ngram(spark, rows):
    assert collect_cleaned_documents(
        spark, rows, RepeatSearchConfig()
    ) == reference_remove_repeats(rows, 13)


def test_result_is_unaffected_by_shuffle_output_loss(
    spark, rng, shuffle_output_keeps_vanishing
):
    rows = [(n, " ".join(generate_words(rng, 60, 2))) for n in range(200)]
    assert collect_cleaned_documents(
        spark, rows, RepeatSearchConfig(shard_words=2000)
    ) == reference_remove_repeats(rows, 13)
