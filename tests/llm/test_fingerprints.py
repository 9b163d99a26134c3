"""Tests for one-permutation MinHash against exact Jaccard similarities."""

import itertools
import statistics

import pytest
import xxhash

from refundry.llm.fingerprints import (
    SketchConfig,
    to_hex,
    estimate_jaccard,
    with_fingerprint,
)
from tests.llm.corpus import (
    check_passthrough_and_collect,
    generate_words,
    shingles,
    table,
    sort_rows,
)
from tests.rows import collect_by_key


def compute_jaccard_errors(spark, pairs, sketch):
    pairs_df = table(
        spark, [(" ".join(a), " ".join(b)) for a, b in pairs], "a STRING, b STRING"
    )
    fingerprints_df = with_fingerprint(
        with_fingerprint(pairs_df, "a", "of a", sketch), "b", "of b", sketch
    )
    return [
        estimate - len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b, estimate in fingerprints_df.select(
            "a", "b", estimate_jaccard("of a", "of b", sketch)
        ).collect()
    ]


@pytest.mark.parametrize(
    "sketch",
    [SketchConfig(), SketchConfig(bins=256, bits=1)],
    ids=["eight bits", "one bit"],
)
@pytest.mark.parametrize("length", [12, 600], ids=["mostly empty bins", "full bins"])
def test_estimates_are_unbiased_with_low_variance(spark, rng, sketch, length):
    originals = [generate_words(rng, length) for _ in range(200)]
    errors = compute_jaccard_errors(
        spark,
        [
            (words, words[: length * 3 // 4] + generate_words(rng, length // 4))
            for words in originals
        ],
        sketch,
    )
    assert abs(statistics.mean(errors)) < 0.015 and statistics.stdev(errors) < 0.075


def test_unrelated_single_shingle_texts_have_low_similarity(spark, rng):
    errors = compute_jaccard_errors(
        spark,
        [(generate_words(rng, 2), generate_words(rng, 2)) for _ in range(1000)],
        SketchConfig(),
    )
    assert min(errors) == 0 and max(errors) < 0.06


def test_long_texts_are_not_truncated(spark, rng):
    prefix = generate_words(rng, 50_000)
    (error,) = compute_jaccard_errors(
        spark,
        [(prefix + generate_words(rng, 50_000), prefix + generate_words(rng, 50_000))],
        SketchConfig(),
    )
    assert abs(error) < 0.15


def test_handles_edge_case_rows_and_preserves_input_columns(spark):
    groups = [
        [None, "", " \n"],
        ["One two", " one\tTWO"],
        ["one"],
        ["two one"],
        ["É", "é"],
        ["e"],
    ]
    rows = [(None, text) for group in groups for text in group] * 2
    fingerprints_df = with_fingerprint(with_fingerprint(table(spark, rows)))
    assert check_passthrough_and_collect(
        fingerprints_df.drop("fingerprint")
    ) == sort_rows(rows)
    digests = collect_by_key(
        fingerprints_df.select("text", to_hex("fingerprint").alias("hex")).distinct(),
        "text",
        "hex",
    )
    assert {len(digest) for digest in digests.values()} == {256}
    for a, b in itertools.product(groups, repeat=2):
        assert all(
            (digests[text_a] == digests[text_b]) == (a is b)
            for text_a, text_b in itertools.product(a, b)
        )


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprint(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    "settings", [{"bins": 100}, {"bits": 3}, {"bins": 8, "bits": 1}]
)
def test_sketch_config_rejects_invalid_bins_and_bits(settings):
    with pytest.raises(ValueError, match="powers of two"):
        SketchConfig(**settings)


def reference_xxhash64(*parts):
    """Return Spark's ``xxhash64`` of the given byte-encoded values as a signed 64-bit integer."""
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return (state + 2**63) % 2**64 - 2**63


def reference_fingerprint(text, sketch):
    min_hashes = {}
    for value in sorted(
        reference_xxhash64(*(word.encode() for word in shingle))
        for shingle in shingles(text) or {()}
    ):
        min_hashes.setdefault(value % 2**64 * sketch.bins >> 64, value)

    def get_bin_value(bin_index):
        bin_bytes = bin_index.to_bytes(4, "little")
        probes = (
            reference_xxhash64(bin_bytes, attempt.to_bytes(4, "little")) % sketch.bins
            for attempt in range(12)
        )
        fallback_bin = min(
            min_hashes,
            key=lambda candidate: (
                reference_xxhash64(bin_bytes, candidate.to_bytes(8, "little")) + 2**31
            )
            % 2**32,
        )
        source_bin = next(
            (candidate for candidate in probes if candidate in min_hashes), fallback_bin
        )
        return (
            min_hashes.get(
                bin_index,
                reference_xxhash64(
                    bin_bytes, min_hashes[source_bin].to_bytes(8, "little", signed=True)
                ),
            )
            % 2**sketch.bits
        )

    words = itertools.batched(map(get_bin_value, range(sketch.bins)), 64 // sketch.bits)
    return "".join(
        f"{sum(value << pos * sketch.bits for pos, value in enumerate(word)):016x}"
        for word in words
    )


@pytest.mark.parametrize("sketch", [SketchConfig(), SketchConfig(bins=64, bits=2)])
def test_binning_densification_and_bit_packing_match_reference(spark, rng, sketch):
    texts = [
        " ".join(generate_words(rng, length)) for length in (0, 1, 6, 12, 40, 150, 2000)
    ]
    fingerprints_df = with_fingerprint(
        table(spark, enumerate(texts)), sketch=sketch
    ).select("doc_id", to_hex("fingerprint"))
    assert [row[1] for row in sorted(fingerprints_df.collect())] == [
        reference_fingerprint(text, sketch) for text in texts
    ]
