"""Cluster near-duplicate documents using an inverted index on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one representative, which is indexed under each
   (coordinate, value) of its signature.
2. Prefix filtering: a pair must collide in ``min_matches`` coordinates, so it must share one of the few shortest
   posting lists of both documents, their *prefix*. Long lists are skipped, and their collisions are counted
   directly on the signatures (Li, Lu and Lu, ICDE 2008).
3. Each list's members are first compared with its anchor, the most typical member, which resolves a group of
   duplicates in linear time.
4. Lists that still span several clusters are compared exhaustively, tile by tile, skipping pairs already in the
   same cluster. A pair above the match threshold is linked only after verification on the full shingle sets.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from refundry.llm.arrays import (
    to_list_array,
    combine_hashes,
    split_batches,
    flatten_lists,
    hash_words,
    lengths_to_offsets,
    expand_ranges,
    split_words,
)
from refundry.llm.documents import (
    KEY_EXPR,
    KEY_TYPE,
    TEXT_EXPR,
    with_document_key,
    deduplicate_by_key,
    bloom_filter_anti_join,
    bloom_filter_join,
    exclude_by_key,
)
from refundry.llm.groups import with_group_min
from refundry.operators.components import connected_components
from refundry.operators.frames import with_columns, aggregate
from refundry.operators.joins import PrecountedHotKeys, lookup_join, lookup_join_stored
from refundry.operators.membership import bloom_might_contain
from refundry.sources.scratch import Store, materialise, workspace

# Shingling uses about 30 times as much memory as the input text.
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and tuning parameters for near-duplicate detection.

    Two documents are linked when the Jaccard similarity of their sets of ``shingle_words``-word shingles is
    at least ``similarity``. ``miss_rate`` bounds the false negative probability for a pair exactly at that
    threshold. Each side of a tile holds about ``tile_shingles`` shingles; this does not affect results.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-7
    tile_shingles: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or self.min_matches < 1:
            raise ValueError(
                "the similarity must be in (0, 1] and high enough for the coordinates and miss rate"
            )

    @property
    def min_matches(self) -> int:
        """The highest collision threshold that satisfies ``miss_rate`` under the binomial distribution."""
        n, p = self.coordinates, self.similarity
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return next(
            k for k, cdf in enumerate(itertools.accumulate(pmf)) if cdf > self.miss_rate
        )

    @property
    def min_overlap(self) -> Fraction:
        """The minimum intersection size, as a fraction of the sum of the two set sizes."""
        similarity = Fraction(self.similarity).limit_denominator(10**6)
        return similarity / (1 + similarity)


def cluster_near_duplicates(
    documents: DataFrame, join: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` (its cluster's smallest id) and ``kept``.

    Texts are split on ASCII whitespace, with A-Z lower-cased, and are never truncated. A text shorter than a
    shingle yields one shingle; a null or blank text yields none and is never linked. Duplicate rows are reported
    once. Null ids sort last, and ties on the smallest id are broken by text hash, so exactly one document is kept
    per cluster. Other columns are ignored, and empty input yields an empty result.
    """
    return _assign_clusters(documents, join).selectExpr(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, join: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row per cluster, with all columns, for the document that ``cluster_near_duplicates`` keeps.

    If that document has several rows, a hash of the other columns breaks the tie.
    """
    clusters = _assign_clusters(documents, join)
    unique_docs = exclude_by_key(documents, clusters.filter("NOT kept OR n_rows > 1"))
    duplicate_keys = clusters.filter("kept AND n_rows > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        deduplicate_by_key(with_document_key(documents), duplicate_keys, "key").select(
            "row.*"
        )
    )


def _assign_clusters(documents: DataFrame, join: MinHashConfig) -> DataFrame:
    with workspace() as store:
        raw_sketches = _compute_sketches(
            documents.selectExpr(KEY_EXPR, f"{TEXT_EXPR} AS text"), join
        )
        sketches = store(
            with_columns(raw_sketches, node="monotonically_increasing_id()")
        )
        members = store(_group_identical_sets(sketches))
        duplicate_nodes = members.filter("own_node != node").selectExpr(
            "own_node AS node"
        )
        distinct_sets = bloom_filter_anti_join(
            sketches.select("node", "signature"), duplicate_nodes, "node"
        )
        prefixes = store(
            _prefixes(distinct_sets, join, store).join(
                members.filter("own_node = node"), "node"
            )
        )
        sets = store(_shingle_candidates(documents, prefixes, join))
        postings = prefixes.selectExpr(
            "node",
            "n_shingles",
            "typicality",
            "posexplode(prefix.list) AS (place, list)",
        )

        edges = store(_confirmed_links(store(_pair_with_anchors(postings)), sets, join))
        labels = connected_components(edges)
        remaining_candidates = store(
            _pair_exhaustively(
                _filter_unresolved_entries(postings, labels, sets, join, store)
            )
        )
        if not remaining_candidates.isEmpty():
            labels = connected_components(
                labels.union(_confirmed_links(remaining_candidates, sets, join))
            )

        labelled = with_columns(
            lookup_join_stored(members, labels, ["node"], "own_node"),
            component="coalesce(component, node)",
        )
        with_leader = with_group_min(
            labelled,
            "component",
            "struct(key.doc_id IS NULL AS unnamed, key)",
            "own_node",
        )
        cluster_exprs = [
            "leader.key.doc_id AS component_id",
            "leader.key = key AS kept",
        ]
        return materialise(
            aggregate(
                with_leader, ["key", "n_shingles", *cluster_exprs], n_rows="count(*)"
            )
        )


def _compute_sketches(texts: DataFrame, join: MinHashConfig) -> DataFrame:
    """Compute the size, digest and MinHash signature of each text's shingle set."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _CHUNK_BYTES):
            shingles, sizes = _compute_shingle_sets(chunk["text"], join.shingle_words)
            digests = [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, lengths_to_offsets(sizes)[1:-1])
            ]
            signatures = _compute_signatures(shingles, sizes, join.coordinates)
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "n_shingles": sizes,
                    "digest": digests,
                    "signature": signatures,
                }
            )

    return texts.mapInArrow(
        sketch_partition,
        f"key {KEY_TYPE}, n_shingles BIGINT, digest BINARY, signature ARRAY<BIGINT>",
    )


def _shingle_candidates(
    documents: DataFrame, prefixes: DataFrame, join: MinHashConfig
) -> DataFrame:
    """Recompute shingle sets for the candidates, which is far cheaper than storing them for all documents."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _CHUNK_BYTES):
            shingles, sizes = _compute_shingle_sets(chunk["text"], join.shingle_words)
            with_signature = chunk.append_column(
                "signature", _compute_signatures(shingles, sizes, join.coordinates)
            )
            yield with_signature.append_column(
                "shingles", to_list_array(shingles.view(np.int64), sizes)
            ).drop_columns("text")

    candidates = prefixes.selectExpr("key", "node", "prefix.coordinate AS prefix")
    texts = bloom_filter_join(
        documents.selectExpr(KEY_EXPR, "text"), candidates, "key"
    ).dropDuplicates(["key"])
    schema = "node BIGINT, prefix ARRAY<INT>, signature ARRAY<BIGINT>, shingles ARRAY<BIGINT>"
    return texts.select("node", "prefix", "text").mapInArrow(shingle_partition, schema)


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated into one array, and the count per text."""
    vocabulary, word_ids, word_counts = split_words(texts)
    # Pad each text so that those shorter than a shingle need no special handling.
    offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[expand_ranges(offsets[:-1], word_counts)] = hash_words(vocabulary)[word_ids]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        hashes = combine_hashes(hashes, padded[shift : shift + len(hashes)])
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    sets = []
    for start, count in zip(
        offsets[:-1].tolist(), shingle_counts.tolist(), strict=True
    ):
        sorted_hashes = np.sort(hashes[start : start + count])
        sets.append(
            np.concatenate(
                (
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                )
            )
        )
    return np.concatenate(sets), np.array([len(shingles) for shingles in sets])


def _compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, n_coordinates: int
) -> pa.ListArray:
    """Compute each set's MinHash signature, with one permutation per coordinate. Empty sets get empty signatures."""
    offsets = lengths_to_offsets(sizes)[:-1][sizes > 0]
    min_hashes = np.empty((len(offsets), n_coordinates), np.uint64)
    permuted = np.empty_like(shingles)
    for coordinate in range(n_coordinates):
        np.multiply(
            shingles,
            np.uint64(xxhash.xxh3_64_intdigest(b"", seed=coordinate) | 1),
            out=permuted,
        )
        min_hashes[:, coordinate] = np.minimum.reduceat(permuted, offsets)
    return to_list_array(
        min_hashes.view(np.int64).ravel(), np.where(sizes > 0, n_coordinates, 0)
    )


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each row's ``own_node`` to the representative ``node`` of all rows with the same shingle set."""
    group_key_expr = (
        "struct(digest, IF(n_shingles = 0, key, NULL) AS alone) AS same_set"
    )
    with_leader = with_group_min(
        sketches.selectExpr("key", "n_shingles", "node", group_key_expr),
        "same_set",
        "node",
        "node",
    )
    return with_leader.selectExpr(
        "key", "n_shingles", "node AS own_node", "leader AS node"
    )


def _prefixes(sketches: DataFrame, join: MinHashConfig, store: Store) -> DataFrame:
    """Return the prefix (shortest shared posting lists) of each set that is in at least ``min_matches`` shared lists.

    Singleton lists are always a set's shortest. They count towards its prefix length but are not
    emitted, so most sets end up with an empty prefix.
    """
    exploded = sketches.selectExpr(
        "node", "posexplode(signature) AS (coordinate, value)"
    )
    # Pack the coordinate into the low bits of the list id, so that a posting is just two integers.
    coordinate_bits = (join.coordinates - 1).bit_length()
    postings = exploded.selectExpr(
        "node", f"shiftleft(value, {coordinate_bits}) | coordinate AS list"
    )
    shared_lists = store(
        aggregate(postings, ["list"], length="count(*)").filter("length > 1")
    )
    prefiltered = postings.filter(
        bloom_might_contain("list", shared_lists.select("list"))
    )
    # Detect hot keys from exact counts: even a list with a third of all sets has too small a share of the
    # postings for sampling to detect the skew.
    hot_keys = PrecountedHotKeys(shared_lists, "length")
    shared_postings = lookup_join(
        prefiltered,
        shared_lists,
        ["list"],
        scatter_by="node",
        keys_like=hot_keys,
        how="inner",
    )
    lists_expr = f"sort_array(collect_list(struct(length, list, int(list & {2**coordinate_bits - 1}) AS coordinate)))"
    lists_by_node = aggregate(
        shared_postings, ["node"], lists=lists_expr, typicality="sum(length)"
    )
    prefix_expr = f"slice(lists, 1, size(lists) - {join.min_matches - 1}) AS prefix"
    return lists_by_node.filter(f"size(lists) >= {join.min_matches}").selectExpr(
        "node", "typicality", prefix_expr
    )


def _pair_with_anchors(postings: DataFrame) -> DataFrame:
    """Pair each posting list's anchor (highest ``typicality``) with its other members, deduplicating across lists."""
    anchors = aggregate(
        postings, ["list"], anchor="max(struct(typicality, node, n_shingles))"
    )
    pairs = lookup_join_stored(postings, anchors, ["list"], "node").filter(
        "node != anchor.node"
    )
    sides_expr = """inline(array(
        struct(true AS is_probe, anchor.node AS node, anchor.n_shingles AS n_shingles),
        struct(false AS is_probe, node, n_shingles)))"""
    return with_columns(
        pairs.selectExpr("anchor.node AS list", sides_expr).distinct(),
        place="0",
        component="node",
    )


def _filter_unresolved_entries(
    postings: DataFrame,
    labels: DataFrame,
    sets: DataFrame,
    join: MinHashConfig,
    store: Store,
) -> DataFrame:
    """Keep the postings that could still link two clusters in their posting list.

    Only shingles shared with an unresolved set in another cluster can contribute to a new link. This upper bound
    prunes, without false negatives or pairwise comparisons, the many documents that only share a long passage or
    fall just below the threshold, as well as whole clusters of duplicates that are slightly too dissimilar to merge.
    """
    labelled = with_columns(
        lookup_join(postings, labels, ["node"]), component="coalesce(component, node)"
    )
    list_stats = aggregate(
        labelled,
        ["list"],
        is_split="min(component) < max(component)",
        smallest="min(n_shingles)",
    )
    unresolved_lists = list_stats.filter("is_split")
    unresolved_postings = store(
        lookup_join(
            labelled,
            unresolved_lists,
            ["list"],
            scatter_by="node",
            keys_like=postings,
            how="inner",
        )
    )
    unresolved_sets = bloom_filter_join(
        sets, unresolved_postings.select("node", "component").distinct(), "node"
    )
    shingles = unresolved_sets.selectExpr(
        "node", "component", "explode(shingles) AS shingle"
    )
    shingle_stats = aggregate(
        shingles,
        ["shingle"],
        owners="count(*)",
        crosses="min(component) < max(component)",
    )
    cross_cluster_shingles = store(shingle_stats.filter("crosses"))
    hot_keys = PrecountedHotKeys(cross_cluster_shingles, "owners")
    shared_shingles = lookup_join(
        shingles,
        cross_cluster_shingles,
        ["shingle"],
        scatter_by="node",
        keys_like=hot_keys,
        how="inner",
    )
    with_overlap_bound = unresolved_postings.join(
        aggregate(shared_shingles, ["node"], shared="count(*)"), "node"
    )
    numerator, denominator = join.min_overlap.as_integer_ratio()
    return store(
        with_overlap_bound.filter(
            f"{denominator} * shared >= {numerator} * (n_shingles + smallest)"
        )
    )


def _pair_exhaustively(postings: DataFrame) -> DataFrame:
    """Pair each node outside its posting list's largest cluster with every member of that list."""
    cluster_sizes = aggregate(postings, ["list", "component"], members="count(*)")
    list_stats = aggregate(
        cluster_sizes,
        ["list"],
        largest="max(struct(members, component)).component",
        classes="count(*)",
    )
    unresolved_postings = lookup_join_stored(
        postings, list_stats.filter("classes > 1"), ["list"], "node", how="inner"
    )
    is_probe_expr = (
        "explode(IF(component = largest, array(false), array(false, true))) AS is_probe"
    )
    return unresolved_postings.selectExpr(
        "list", "node", "n_shingles", "place", "component", is_probe_expr
    )


def _confirmed_links(
    meetings: DataFrame, sets: DataFrame, join: MinHashConfig
) -> DataFrame:
    """Return verified edges by comparing each list's probe rows with its other rows, in tiles of bounded size."""

    def count_blocks(side_condition: str) -> str:
        return f"ceil(sum(n_shingles + {join.coordinates}) FILTER (WHERE {side_condition}) / {join.tile_shingles})"

    def assign_blocks(side_condition: str, n_blocks: str) -> str:
        return f"explode(IF({side_condition}, array(pmod(xxhash64(node), {n_blocks})), sequence(0L, {n_blocks} - 1)))"

    grid_sizes = aggregate(
        meetings,
        ["list"],
        height=count_blocks("is_probe"),
        width=count_blocks("NOT is_probe"),
    )
    with_grid_size = lookup_join_stored(meetings, grid_sizes, ["list"], "node")
    tiled = with_columns(
        with_columns(with_grid_size, across=assign_blocks("is_probe", "height")),
        down=assign_blocks("NOT is_probe", "width"),
    )
    candidate_sets = sets.filter(bloom_might_contain("node", meetings.select("node")))
    tile_rows = tiled.select(
        "list", "across", "down", "node", "component", "is_probe", "place"
    ).join(candidate_sets, "node")
    tiles = tile_rows.groupBy("list", "across", "down")
    return tiles.applyInArrow(
        lambda tile: _find_spanning_edges(tile, join), "node BIGINT, neighbour BIGINT"
    )


def _find_spanning_edges(tile: pa.Table, join: MinHashConfig) -> pa.Table:
    """Return a spanning forest of verified edges between the clusters in one tile."""
    nodes, is_probe, prefix_positions = (
        tile[name].to_numpy() for name in ("node", "is_probe", "place")
    )
    labels = tile["component"].to_numpy().copy()
    signatures = flatten_lists(tile["signature"]).reshape(len(tile), -1)
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    shingle_ids = (
        pa.array(flatten_lists(tile["shingles"])).dictionary_encode().indices.to_numpy()
    )
    in_probe = np.zeros(len(shingle_ids), bool)
    min_matches, (numerator, denominator) = (
        join.min_matches,
        join.min_overlap.as_integer_ratio(),
    )
    edges = []
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(~is_probe & (labels != labels[probe]))
        collisions = signatures[candidates] == signatures[probe]
        # Skip pairs that also share a shorter posting list; they are evaluated in that list.
        shares_earlier_list = collisions[
            :, tile["prefix"][probe].as_py()[: prefix_positions[probe]]
        ].any(axis=1)
        candidates = candidates[
            (collisions.sum(axis=1) >= min_matches) & ~shares_earlier_list
        ]
        probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_shingles] = True
        is_shared = in_probe[
            shingle_ids[expand_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_probe[probe_shingles] = False
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        for neighbour in candidates[
            denominator * overlaps >= numerator * (sizes[candidates] + sizes[probe])
        ]:
            if labels[neighbour] != labels[probe]:
                labels[labels == labels[neighbour]] = labels[probe]
                edges.append((probe, neighbour))
    endpoints = nodes[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"node": endpoints[:, 0], "neighbour": endpoints[:, 1]})
