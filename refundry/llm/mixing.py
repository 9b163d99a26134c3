"""Mix sources to target weights by systematic sampling (Madow, 1949).

Within a source, the cumulative sum of expected copy counts, shifted by one random offset, assigns each document an
interval. A document is sampled once for each integer in its interval. Documents are ordered by size, so a source's
sampled word count differs from its target by less than its longest document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from refundry.functions.sql import literal
from refundry.llm.documents import (
    NON_WHITESPACE_PATTERN,
    KEY_EXPR,
    TEXT_EXPR,
    with_document_key,
    deduplicate_by_key,
    bloom_filter_anti_join,
)
from refundry.llm.groups import with_exclusive_prefix_sum
from refundry.operators.frames import with_columns, union_by_name, aggregate
from refundry.operators.joins import lookup_join_stored
from refundry.operators.membership import bloom_might_contain
from refundry.sources.scratch import materialise

# Fixed-point scale for expected copy counts. Integer sums are exact, so results do not depend on partitioning.
_SCALE = 10**12


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings: target ``volume`` times the corpus word count, with at most ``max_epochs`` per source."""

    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.volume < math.inf and 0 < self.max_epochs < math.inf):
            raise ValueError("volume and max_epochs must be finite and positive")


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies of each document to sample.

    The result has ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken`` (words sampled),
    ``copies`` and ``source``. Sizes are word counts of the full text, split on ASCII whitespace; null and empty
    texts have size 0.

    ``weights`` has ``source`` and ``weight``; multiple weights for one source are summed. A source's shortfall is
    redistributed among the others by weight. Null is treated as a separate source. Sources with no positive weight
    or no words contribute nothing.

    Duplicate rows count once, and ties on size are broken by a seeded hash, so results are deterministic regardless
    of partitioning. Other columns are ignored, and empty input yields an empty result.
    """
    plan = _sample_documents(documents, weights, config)
    return plan.selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "origin.source",
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each document, with all columns, repeated by its copy count from ``plan_mix``.

    Rows with the same id, text and source are deduplicated, using a hash of the other columns as the tie-breaker.
    Documents with the most common copy count bypass the join, which avoids shuffling their text.
    """
    plan = materialise(
        _sample_documents(documents, weights, config).selectExpr(
            "struct(key, origin) AS entry", "copies", "n_rows"
        )
    )
    keyed_docs = with_document_key(documents).selectExpr(
        "struct(key, struct(row.source AS source) AS origin) AS entry", "row"
    )
    default_copies, max_rows_per_key = aggregate(
        plan, usual="coalesce(mode(copies), 0)", most="coalesce(max(n_rows), 0)"
    ).first()
    if max_rows_per_key > 1:
        duplicates = plan.filter("n_rows > 1")
        keyed_docs = union_by_name(
            bloom_filter_anti_join(keyed_docs, duplicates, "entry"),
            deduplicate_by_key(keyed_docs, duplicates, "entry"),
        )
    overrides = plan.filter(f"copies != {default_copies}")
    may_have_override = bloom_might_contain("entry", overrides.select("entry"))
    with_copies = union_by_name(
        keyed_docs.filter(may_have_override).join(overrides, "entry", "left"),
        keyed_docs.filter(~may_have_override),
    )
    return with_copies.selectExpr(
        "row", f"explode(array_repeat(0, int(coalesce(copies, {default_copies}))))"
    ).select("row.*")


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    sources = materialise(
        documents.selectExpr("source", "source IS NULL AS unnamed").distinct()
    )
    ranked = with_exclusive_prefix_sum(
        sources, "1", group="0", order=["unnamed", "source"]
    )
    weight_literals = ", ".join(literal(float(weight)) for weight in weights)
    return ranked.selectExpr(
        "source", f"array({weight_literals})[sum_before % {len(weights)}] AS weight"
    )


def _sample_documents(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    size_expr = f"CAST(regexp_count({TEXT_EXPR}, {literal(NON_WHITESPACE_PATTERN)}) AS BIGINT) AS size"
    # Wrap the source in a struct to make the join key null-safe.
    row_sizes = documents.selectExpr(KEY_EXPR, "struct(source) AS origin", size_expr)
    doc_sizes = materialise(aggregate(row_sizes, row_sizes.columns, n_rows="count(*)"))
    with_rates = with_columns(
        lookup_join_stored(
            doc_sizes,
            _compute_source_targets(doc_sizes, weights, config),
            ["origin"],
            "key",
        ),
        expected=f"CAST(coalesce(try_divide(target, source_size), 0) * {_SCALE} AS DECIMAL(24, 0))",
        lot=f"xxhash64({config.seed}, key)",
    )
    prefix_sums = with_exclusive_prefix_sum(
        with_rates, "expected", group="origin", order=["size", "lot", "key"]
    )
    intervals = with_columns(
        prefix_sums,
        start=f"sum_before + pmod(xxhash64({config.seed}, origin), {_SCALE})",
    )
    return with_columns(
        intervals, copies=f"(start + expected) DIV {_SCALE} - start DIV {_SCALE}"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Increase the words per unit of weight until the sources still below their cap fill the remaining volume.
    """
    source_weights = aggregate(
        weights.filter("weight > 0"),
        ["struct(source) AS origin"],
        weight="double(sum(weight))",
    )
    totals = aggregate(doc_sizes, ["origin"], source_size="sum(size)").join(
        source_weights, "origin", "left"
    )
    cap_expr = f"source_size * {literal(float(config.max_epochs))}"
    sources = materialise(
        with_columns(totals, weight="coalesce(weight, 0)", most=cap_expr)
    )
    level = 0.0
    while True:
        is_capped = f"most <= weight * {literal(level)}"
        remaining_words = f"sum(source_size) * {literal(float(config.volume))} - sum(IF({is_capped}, most, 0))"
        next_level = (
            aggregate(
                sources,
                level=f"try_divide({remaining_words}, sum(IF({is_capped}, 0, weight)))",
            )
            .first()
            .level
        )
        if next_level is None or next_level <= level:
            return sources.selectExpr(
                "origin",
                "source_size",
                f"least(most, weight * {literal(level)}) AS target",
            )
        level = next_level
