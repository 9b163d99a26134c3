"""Pairwise term-distribution divergence between the sources of a language, and each source's overrepresented terms.

The divergence of two sources is a sum over the language's whole vocabulary, but most terms occur in few sources.
A baseline is therefore computed assuming disjoint vocabularies, which needs only each source's count histogram.
Corrections for shared terms are then computed from frequent-pattern trees (Han, Pei and Yin, 2000). Each term is
encoded as the path of its non-zero (source, count) items in source order. Paths with a common prefix share nodes,
so each node-ancestor pair is visited once, regardless of how many terms pass through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from refundry.llm.arrays import (
    CHUNK_BYTES,
    replace_separators,
    get_string_buffers,
    lengths_to_offsets,
    run_bounds,
    split_words,
)
from refundry.llm.documents import TEXT_EXPR
from refundry.llm.groups import top_n_per_group
from refundry.operators.frames import with_columns, union_by_name, aggregate
from refundry.operators.joins import PrecountedHotKeys, lookup_join
from refundry.sources.scratch import materialise

_SCALE = 10**9
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())

_GROUP_KEY = ["lang", "source"]


@dataclass(frozen=True)
class DivergenceAudit:
    """Configuration for ``source_divergence``.

    ``min_documents`` is the minimum document frequency for a term to be included in a language's vocabulary, and
    ``top_terms`` is the maximum number of terms reported per source. ``tree_items`` is the approximate number of
    items in each task's FP-tree; it does not affect the results.
    """

    min_documents: int = 3
    top_terms: int = 200
    tree_items: int = 2**19


def source_divergence(documents: DataFrame, config: DivergenceAudit) -> DataFrame:
    """Compute chi-squared distances between sources, and their overrepresented terms, in exact integer arithmetic.

    Text is split into terms on ASCII non-letters, with A-Z lower-cased. Each vocabulary term gets an add-one
    smoothed relative frequency per source and per language, scaled by 10^9, rounded down, plus 1. The distance
    of a frequency p from a frequency q is Pearson's chi-squared, ``(p - q)² DIV q``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, where ``part`` is one of:

    - ``pair``: ``item`` is each other source of the language, and ``value`` is the distance summed over the
      vocabulary.
    - ``term``: ``item`` is a term that occurs in the source with a higher frequency than in the language overall,
      and ``value`` is its distance from the language's frequency.

    Each part is ranked from 1 by descending value, with ties broken by the byte order of ``item``.

    A null text, language or source is treated as an empty string. Texts are not truncated and rows are not
    deduplicated. Sources without terms are still compared, and all distances are 0 if a language's vocabulary is
    empty. Other columns, including ids, are ignored. Empty input produces empty output.
    """
    key_exprs = (
        f"coalesce(CAST({name} AS STRING), '') AS {name}" for name in _GROUP_KEY
    )
    texts = documents.selectExpr(*key_exprs, f"{TEXT_EXPR} AS text")
    terms = materialise(_aggregate_terms(texts, config.min_documents))
    term_counts = terms.selectExpr("lang", "term", "total", "inline(path)")
    source_stats = _compute_source_stats(texts, terms, term_counts)
    columns = (*_GROUP_KEY, "part", "item", "value", "rank")
    pairs = with_columns(
        _compute_pairwise_distances(terms, source_stats, config.tree_items),
        part="'pair'",
    )
    top_terms = with_columns(
        _rank_overrepresented_terms(term_counts, source_stats, config.top_terms),
        part="'term'",
    )
    return pairs.select(*columns).unionByName(top_terms.select(*columns))


def _smoothed_frequency(count: str, denominator: str) -> str:
    return f"(1 + CAST({count} + 1 AS DECIMAL(20,0)) * {_SCALE} DIV greatest({denominator}, 1))"


def _chi_square_distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV {q})"


def _aggregate_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return each vocabulary term's ``total`` count and its ``path``, with at most one item per source."""
    counts = texts.mapInArrow(
        _count_terms,
        "lang STRING, source STRING, term STRING, n BIGINT, documents BIGINT",
    )
    # Grouping by the term hash first lets both aggregations share one shuffle, and the sorter use prefix comparison.
    partitioned = with_columns(counts, lot="hash(lang, term)").repartition("lot")
    term_counts = aggregate(
        partitioned,
        ["lot", "term", *_GROUP_KEY],
        n="sum(n)",
        documents="sum(documents)",
    )
    measures = {
        "total": "sum(n)",
        "documents": "sum(documents)",
        "path": "sort_array(collect_list(struct(source, n)))",
    }
    terms = aggregate(term_counts, ["lot", "term", "lang"], **measures)
    return terms.filter(f"documents >= {min_documents}").drop("lot", "documents")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms in chunks, sorting each batch by language and source first to improve partial aggregation."""
    for batch in batches:
        order = pc.sort_indices(
            batch, [(name, "ascending") for name in _GROUP_KEY]
        ).to_numpy()
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy()[order]
        )[:-1]
        for row_indices in np.split(
            order, run_bounds(byte_offsets // CHUNK_BYTES)[1:-1]
        ):
            yield _count_chunk_terms(batch.take(row_indices))


def _count_chunk_terms(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Compute term and document frequencies for each run of rows with the same language and source."""
    terms, codes, lengths = split_words(
        replace_separators(*get_string_buffers(chunk["text"]), _ASCII_NON_LETTERS)
    )
    term_row_keys = codes * np.int64(len(chunk)) + np.repeat(
        np.arange(len(chunk)), lengths
    )
    unique_keys, occurrences = np.unique(term_row_keys, return_counts=True)
    term_ids, row_ids = np.divmod(unique_keys, len(chunk))
    runs = np.union1d(
        *(
            run_bounds(chunk[name].dictionary_encode().indices.to_numpy())
            for name in _GROUP_KEY
        )
    )
    bounds = run_bounds(
        term_ids * len(chunk) + np.repeat(runs[:-1], np.diff(runs))[row_ids]
    )
    key_columns = {name: chunk[name].take(row_ids[bounds[:-1]]) for name in _GROUP_KEY}
    counts = {
        "n": np.diff(lengths_to_offsets(occurrences)[bounds]),
        "documents": np.diff(bounds),
    }
    return pa.record_batch(
        {
            **key_columns,
            "term": terms.cast(pa.string()).take(term_ids[bounds[:-1]]),
            **counts,
        }
    )


def _compute_source_stats(
    texts: DataFrame, terms: DataFrame, term_counts: DataFrame
) -> DataFrame:
    """Materialise each source's smoothing denominator (``mass``), ``unseen`` term frequency and ``histogram``.

    The histogram holds the number of terms at each frequency. It has fewer than ``sqrt(2 * mass)`` entries.
    """
    bins = aggregate(
        union_by_name(term_counts.select(*_GROUP_KEY, "n"), texts.select(*_GROUP_KEY)),
        [*_GROUP_KEY, "n"],
        terms="count(n)",
    )
    sources = aggregate(
        bins,
        _GROUP_KEY,
        occurrences="coalesce(sum(n * terms), 0)",
        items="sum(terms)",
        histogram="collect_list(struct(n, terms)) FILTER (WHERE terms > 0)",
    )
    languages = aggregate(
        terms, ["lang"], vocabulary="count(*)", lang_mass="sum(total) + count(*)"
    )
    stats = with_columns(
        lookup_join(sources, languages, ["lang"]).fillna(0),
        mass="occurrences + vocabulary",
    )
    histogram = f"transform(histogram, bar -> struct({_smoothed_frequency('bar.n', 'mass')} AS share, bar.terms AS terms))"
    return materialise(
        with_columns(
            stats, unseen=_smoothed_frequency("0", "mass"), histogram=histogram
        )
    )


def _rank_overrepresented_terms(
    term_counts: DataFrame, source_stats: DataFrame, limit: int
) -> DataFrame:
    masses = source_stats.select(*_GROUP_KEY, "mass", "lang_mass")
    joined = lookup_join(
        term_counts,
        masses,
        _GROUP_KEY,
        scatter_by="term",
        keys_like=PrecountedHotKeys(source_stats, "items"),
    )
    overrepresented = with_columns(
        joined,
        p=_smoothed_frequency("n", "mass"),
        q=_smoothed_frequency("total", "lang_mass"),
    ).filter("p > q")
    scored = overrepresented.selectExpr(
        *_GROUP_KEY, "term AS item", f"{_chi_square_distance('p', 'q')} AS value"
    )
    return top_n_per_group(scored, _GROUP_KEY, ["value DESC", "item"], limit)


def _compute_pairwise_distances(
    terms: DataFrame, source_stats: DataFrame, tree_items: int
) -> DataFrame:
    components = union_by_name(
        _compute_disjoint_distances(source_stats),
        _compute_shared_term_corrections(terms, source_stats, tree_items),
    )
    pairs = aggregate(
        components,
        [*_GROUP_KEY, "item"],
        value="CAST(sum(CAST(value AS DECIMAL(28,0))) AS BIGINT)",
    )
    return with_columns(
        pairs,
        rank="row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)",
    )


def _compute_disjoint_distances(source_stats: DataFrame) -> DataFrame:
    """Return three rows per ordered source pair that sum to its distance, assuming no shared terms."""
    others = source_stats.selectExpr(
        "lang", "source AS other", "unseen AS other_unseen"
    )
    hot_keys = PrecountedHotKeys(
        aggregate(source_stats, ["lang"], sources="count(*)"), "sources"
    )
    sources = source_stats.repartition(*_GROUP_KEY)
    pairs = lookup_join(
        sources, others, ["lang"], scatter_by="source", keys_like=hot_keys, how="inner"
    )

    def sum_seen_term_deltas(seen: str, unseen: str) -> str:
        return f"aggregate(histogram, 0L, (so_far, bar) -> so_far + bar.terms * ({seen} - {unseen}))"

    forward = _chi_square_distance("unseen", "other_unseen")
    reverse = _chi_square_distance("other_unseen", "unseen")
    stack_expr = f"""stack(3,
        source, other, vocabulary * {forward},
        source, other, {sum_seen_term_deltas(_chi_square_distance('bar.share', 'other_unseen'), forward)},
        other, source, {sum_seen_term_deltas(_chi_square_distance('other_unseen', 'bar.share'), reverse)}
    ) AS (source, item, value)"""
    return pairs.filter("source != other").selectExpr("lang", stack_expr)


def _compute_shared_term_corrections(
    terms: DataFrame, source_stats: DataFrame, tree_items: int
) -> DataFrame:
    """Return the distance corrections for shared terms, with one row per source pair and FP-tree."""
    num_trees = (
        aggregate(source_stats, items="sum(items)").first()["items"] or 0
    ) // tree_items + 1
    paths = aggregate(
        terms.filter("size(path) > 1"), ["lang", "path"], terms="count(*)"
    )
    bucketed = with_columns(paths, tree=f"pmod(hash(path), {num_trees})")
    masses = source_stats.selectExpr(
        "lang AS language",
        "source",
        "mass",
        f"explode(sequence(0, {num_trees - 1})) AS tree",
    )
    cogrouped = bucketed.groupBy("lang", "tree").cogroup(
        masses.groupBy("language", "tree")
    )
    return cogrouped.applyInArrow(
        _compute_pair_corrections,
        "lang STRING, source STRING, item STRING, value BIGINT",
    )


@dataclass(frozen=True)
class PatternTree:
    """A prefix tree of weighted paths. Each node has a ``parent`` (-1 at the top), an ``item`` and a ``weight``."""

    parent: np.ndarray
    item: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(
        cls, items: np.ndarray, lengths: np.ndarray, weights: np.ndarray
    ) -> PatternTree:
        """Build a tree level by level from concatenated, non-empty paths."""
        offsets = lengths_to_offsets(lengths)
        num_items = int(items.max()) + 1
        pos, end, parents = offsets[:-1], offsets[1:], np.full(len(lengths), -1)
        levels, num_nodes = [], 0
        while len(pos):
            nodes, inverse = np.unique_inverse(parents * num_items + items[pos])
            levels.append(
                (
                    *np.divmod(nodes, num_items),
                    _sum_by_index(inverse, weights, len(nodes)),
                )
            )
            has_next = pos + 1 < end
            pos, end, parents, weights = (
                arr[has_next] for arr in (pos + 1, end, num_nodes + inverse, weights)
            )
            num_nodes += len(nodes)
        return cls(*map(np.concatenate, zip(*levels, strict=True)))

    def meetings(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (node item, ancestor item, node weight) for all node-ancestor pairs, one ancestor level at a time."""
        item = self.item
        weight = self.weight
        ancestor = self.parent
        while len(active := np.flatnonzero(ancestor >= 0)):
            item = item[active]
            weight = weight[active]
            ancestor = ancestor[active]
            yield item, self.item[ancestor], weight
            ancestor = self.parent[ancestor]


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, indices, values)
    return sums


def _compute_pair_corrections(paths: pa.Table, sources: pa.Table) -> pa.Table:
    pairs = values = np.empty(0, np.int64)
    if len(paths):
        path_items = pc.list_flatten(paths["path"]).combine_chunks()
        masses = sources["mass"].to_numpy()
        source_ids = pc.index_in(
            path_items.field("source"), sources["source"]
        ).to_numpy()
        item_keys, items = np.unique_inverse(
            path_items.field("n").to_numpy() * len(sources) + source_ids
        )
        counts, item_sources = np.divmod(item_keys, len(sources))
        # Use Python integers because the products can overflow 64 bits.
        seen = (
            1 + (counts.astype(object) + 1) * _SCALE // masses[item_sources]
        ).astype(np.int64)
        unseen = 1 + _SCALE // masses[item_sources]
        tree = PatternTree.of(
            items,
            pc.list_value_length(paths["path"]).to_numpy(),
            paths["terms"].to_numpy(),
        )
        for descendant, ancestor, weight in tree.meetings():
            left = np.concatenate((descendant, ancestor))
            right = np.concatenate((ancestor, descendant))
            deltas = np.tile(weight, 2) * _compute_term_correction(
                seen[left], unseen[left], seen[right], unseen[right]
            )
            pairs, inverse = np.unique_inverse(
                np.concatenate(
                    (pairs, item_sources[left] * len(sources) + item_sources[right])
                )
            )
            values = _sum_by_index(
                inverse, np.concatenate((values, deltas)), len(pairs)
            )
    first, second = (
        sources.take(indices) for indices in np.divmod(pairs, len(sources))
    )
    return pa.table(
        {
            "lang": first["language"],
            "source": first["source"],
            "item": second["source"],
            "value": values,
        }
    )


def _compute_term_correction(
    p: np.ndarray, p_unseen: np.ndarray, q: np.ndarray, q_unseen: np.ndarray
) -> np.ndarray:
    """Return a shared term's distance minus its contribution to the disjoint-vocabulary baseline."""

    def compute_delta(expected: np.ndarray) -> np.ndarray:
        return (p - expected) ** 2 // expected - (p_unseen - expected) ** 2 // expected

    return compute_delta(q) - compute_delta(q_unseen)
