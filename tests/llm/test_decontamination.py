"""Tests for winnowing-based decontamination against a brute-force sliding-window search."""

import pytest

from refundry.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.effort import effort
from tests.llm.corpus import (
    check_passthrough_and_collect,
    generate_words,
    table,
    sort_rows,
    words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


def reference_contamination(text, items, window):
    tokens = words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in enumerate(words(item, WORD_PATTERN) for item in items):
        length = min(len(item), window)
        windows = {
            tuple(item[start : start + length])
            for start in range(len(item) - length + 1)
        } - {()}
        for start in range(len(tokens)):
            if tuple(tokens[start : start + length]) in windows:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(tokens), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("vocabulary", "lengths", "window", "gram"),
    [
        (2, range(10, 16), 10, 5),
        (4, range(1, 13), 10, 5),
        (3, range(4, 12), 6, 1),
        (3, range(6, 12), 6, 9),
    ],
    ids=["many ties", "short items", "single words", "whole windows"],
)
def test_overlap_matches_reference(spark, rng, vocabulary, lengths, window, gram):
    items = [
        " ".join(generate_words(rng, length, vocabulary)) for length in lengths
    ] + ["w0 " * 12]
    texts = [
        " ".join(generate_words(rng, rng.randint(0, 90), vocabulary))
        for _ in range(150)
    ] + [*items, "w0 " * 40]
    overlap_df = benchmark_overlap(
        table(spark, enumerate(texts)),
        table(spark, enumerate(items), BENCHMARK_SCHEMA),
        window,
        gram,
    )
    rows = sorted(overlap_df.collect())
    assert [
        (row.n_words, [pos for span in row.spans for pos in range(*span)], row.item_ids)
        for row in rows
    ] == [reference_contamination(text, items, window) for text in texts]
    assert all(
        row.n_hit == sum(stop - start for start, stop in row.spans) for row in rows
    )


QUESTION = "What is the boiling point of pure water at sea level in Köln"
BENCHMARK = [
    (2, QUESTION),
    (2, QUESTION),
    (10, QUESTION),
    (None, "secret answer"),
    (3, None),
    (4, "?!"),
]
DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, "what IS the boiling-point of pure\nwater, at sea"),
    (3, "what IS the boiling-point of pure\nwater, at sea"),
    (3, "what is the boiling point of pure water at noon"),
    (4, "the boiling point of pure water at sea level in KÖLN"),
    (None, "the secret answer"),
    (5, "filler " * 100_000 + QUESTION),
]


def test_handles_edge_case_rows(spark):
    overlap_df = benchmark_overlap(
        table(spark, DOCUMENTS), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert sort_rows(overlap_df.drop("spans").collect()) == sort_rows(
        [
            (1, 0, 0, [], False),
            (2, 0, 0, [], False),
            (3, 10, 10, [2, 10], True),
            (3, 10, 0, [], False),
            (4, 11, 10, [2, 10], True),
            (None, 3, 2, [], True),
            (5, 100_013, 13, [2, 10], True),
        ]
    )


def test_drops_only_contaminated_rows(spark):
    clean_df = drop_contaminated(
        table(spark, [*DOCUMENTS, (2, "")]), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert check_passthrough_and_collect(clean_df) == sort_rows(
        [(1, None), (2, ""), (2, ""), DOCUMENTS[4]]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert check_passthrough_and_collect(
        drop_contaminated(table(spark, DOCUMENTS), table(spark, [], BENCHMARK_SCHEMA))
    ) == sort_rows(DOCUMENTS)
    assert (
        benchmark_overlap(
            table(spark, []), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_scans_corpus_once_and_avoids_join_explosion_on_common_phrase(
    spark, rng, tmp_path, configured
):
    common_phrase = " ".join(generate_words(rng, 9))
    items = [" ".join(generate_words(rng, length)) for length in (1, 2, 3, 4, 7)] + [
        f"i{n} {common_phrase} i{n}" for n in range(300)
    ]
    table(spark, ((n, f"d{n} {common_phrase} d{n}") for n in range(300))).write.parquet(
        f"{tmp_path}/corpus"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with configured(settings), effort(spark) as metrics:
        overlap_df = benchmark_overlap(
            spark.read.parquet(f"{tmp_path}/corpus"),
            table(spark, enumerate(items), BENCHMARK_SCHEMA),
        )
        assert [row.n_hit for row in overlap_df.collect()] == [0] * 300
    assert metrics.scans_of("/corpus") == 1 and metrics.rows_shuffled < 10_000
