"""Tests for mixing sources to target weights with systematic sampling."""

from collections import Counter

import pytest

from refundry.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.corpus import check_passthrough_and_collect, table, sort_rows
from tests.rows import collect_by_key

DOCUMENTS = "doc_id BIGINT, text STRING, source STRING"
WEIGHTS = "source STRING, share DOUBLE"


def make_weights_df(spark, *rows):
    return table(spark, rows, WEIGHTS).selectExpr("source", "share AS weight")


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    documents = table(
        spark,
        [(1, "", source) for source in ("b", None, "é", "B", "a10", "a9", "b")],
        DOCUMENTS,
    )
    weights = collect_by_key(
        assign_round_robin_weights(documents, (3, 1, 2)), "source", "weight"
    )
    assert weights == {"B": 3, "a10": 1, "a9": 2, "b": 3, "é": 1, None: 2}


def test_redistributes_shortfall_until_no_source_exceeds_max_epochs(spark):
    sizes = {"a": 10, "b": 120, "c": 270}
    documents = table(
        spark,
        [(size, "w " * size, source) for source, size in sizes.items()],
        DOCUMENTS,
    )
    plan = plan_mix(
        documents,
        make_weights_df(spark, ("a", 3), ("b", 2), ("c", 1)),
        MixConfig(volume=1.5, max_epochs=2),
    )
    assert collect_by_key(plan, "source", "target") == pytest.approx(
        {"a": 20, "b": 240, "c": 340}
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_sampling_is_deterministic_and_within_one_document_of_each_target(spark, rng):
    rows = [
        (
            doc_id,
            "w " * int(rng.paretovariate(1.5) * 5),
            rng.choice(["hot"] * 4 + ["b", None]),
        )
        for doc_id in range(3000)
    ]
    documents = table(spark, rows, DOCUMENTS)
    weights = make_weights_df(spark, ("hot", 2), ("b", 1), (None, 1))
    plan = plan_mix(documents, weights).collect()
    for source, share in (("hot", 0.5), ("b", 0.25), (None, 0.25)):
        source_rows = [row for row in plan if row.source == source]
        target = source_rows[0].target
        rate = source_rows[0].target / source_rows[0].source_size
        assert target == pytest.approx(share * sum(row.size for row in plan))
        assert abs(sum(row.taken for row in source_rows) - target) < max(
            row.size for row in source_rows
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert {row.copies for row in source_rows} == {int(rate), int(rate) + 1}
    copy_counts = Counter(
        doc_id
        for doc_id, _, _ in check_passthrough_and_collect(
            mix_sources(documents.repartition(5), weights)
        )
    )
    assert copy_counts == {row.doc_id: row.copies for row in plan if row.copies}
    assert sort_rows(
        plan_mix(documents, weights, MixConfig(seed=1)).collect()
    ) != sort_rows(plan)


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, "a\tb\N{NO-BREAK SPACE}c", "full")] * 2,
        (1, "w " * 100_000, "full"),
        (None, None, "full"),
        (2, "", "wordless"),
        (3, "a", "unlisted"),
    ]
    weights = make_weights_df(
        spark, ("full", 1), ("full", 1), ("wordless", 5), ("unlisted", None)
    )
    config = MixConfig(9, max_epochs=2)
    assert sort_rows(
        plan_mix(table(spark, rows, DOCUMENTS), weights, config).collect()
    ) == sort_rows(
        [
            (1, 2, 100_002, 200_004.0, 4, 2, "full"),
            (1, 100_000, 100_002, 200_004.0, 200_000, 2, "full"),
            (None, 0, 100_002, 200_004.0, 0, 2, "full"),
            (2, 0, 0, 0.0, 0, 0, "wordless"),
            (3, 1, 1, 0.0, 0, 0, "unlisted"),
        ]
    )
    assert check_passthrough_and_collect(
        mix_sources(table(spark, rows, DOCUMENTS), weights, config)
    ) == sort_rows(rows[1:4] * 2)


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], DOCUMENTS)
    assert (
        check_passthrough_and_collect(
            mix_sources(empty_df, assign_round_robin_weights(empty_df, [1]))
        )
        == []
    )


def test_copy_counts_match_systematic_sampling_with_one_offset_per_source(spark, rng):
    rows = [(size, "w " * size, rng.choice("aab")) for size in range(1, 150)]
    documents = table(spark, rows, DOCUMENTS)
    weights = make_weights_df(spark, ("a", 2), ("b", 3))
    plan = sorted(plan_mix(documents, weights).collect())
    for source in "ab":
        source_rows = [row for row in plan if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        offset = (
            max(
                sum(row.copies for row in source_rows[:n]) - n * rate
                for n in range(len(source_rows) + 1)
            )
            + 1e-9
        )
        expected_copies = [
            int(offset + (n + 1) * rate) - int(offset + n * rate)
            for n in range(len(source_rows))
        ]
        assert offset < 1 and [row.copies for row in source_rows] == expected_copies
    copy_counts = Counter(
        row.doc_id for row in mix_sources(documents, weights).collect()
    )
    assert copy_counts == Counter({row.doc_id: row.copies for row in plan})


def test_deduplication_is_independent_of_row_order(spark):
    rows = [(1, "same text", "a", n) for n in range(8)]
    weights = make_weights_df(spark, ("a", 1))
    results = [
        mix_sources(table(spark, ordered_rows, f"{DOCUMENTS}, n INT"), weights)
        for ordered_rows in (rows, rows[::-1])
    ]
    assert (
        check_passthrough_and_collect(results[0])
        == check_passthrough_and_collect(results[1])
        and results[0].count() == 1
    )
