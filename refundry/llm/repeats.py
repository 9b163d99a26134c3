"""Substring deduplication: remove word sequences that also occur in an earlier document.

Each shard builds an FM-index, streams text through it for matching statistics, and reports the intervals that
reach the threshold. Streaming every document through every shard would be quadratic, so text is partitioned first:

1. A *window* is a sequence of ``min_words`` words. Its *anchor* is its minimizer, the smallest hash among its
   n-grams of half that length, so equal windows have equal anchors.
2. An anchor that occurs more than once gets a routing key, ``home``: the id of one corpus zone that contains it.
   Its windows are shuffled by that key, which co-locates duplicates with their originals in long *passages* of
   consecutive windows.
3. A hot key with too much text for one shard is split into normal-sized groups by a salt, ``heat``. Windows with no
   earlier match in their salted group are repartitioned by text and compared in a second pass.

Hashes are only used for partitioning. Every match is found by the index, on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from refundry.llm.arrays import (
    CHUNK_BYTES,
    to_list_array,
    hash_words,
    lengths_to_offsets,
    expand_ranges,
    run_bounds,
    split_words,
)
from refundry.llm.blocks import (
    NUM_ZONES,
    pack_arrays,
    iter_rows,
    store_blocks,
    unpack_arrays,
    join_block_annotations,
)
from refundry.llm.documents import TEXT_EXPR
from refundry.llm.fm_index import FMIndex
from refundry.llm.tally import BUCKET_SIZE, PACKET_SCHEMA, FrequentHashCounter
from refundry.operators.frames import with_columns, aggregate
from refundry.operators.joins import PrecountedHotKeys, lookup_join, lookup_join_stored
from refundry.sources.scratch import Store, materialise, workspace

# Longer passages are split, without losing any window, so that a shard can stream thousands of them in lockstep.
_WINDOWS_PER_PASSAGE = 100

_PASSAGE_SCHEMA = (
    "doc_id BIGINT, block BIGINT, place BIGINT, length BIGINT, text STRING"
)
_CLEANED_SCHEMA = "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, spans ARRAY<STRUCT<start: LONG, stop: LONG>>, text STRING"


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for substring deduplication. ``min_words`` is the minimum length of a duplicate sequence.

    The other fields only affect performance: the number of words in a task's index, the bytes of text per block,
    and the approximate number of anchors a task aggregates at a time.
    """

    min_words: int = 13
    shard_words: int = 2**19
    block_bytes: int = CHUNK_BYTES
    bucket_size: int = BUCKET_SIZE

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("all settings must be positive")


def remove_repeats(documents: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, removed ``spans`` and deduplicated ``text``.

    A word is removed if it is part of a sequence of ``min_words`` words that also occurs in the original text of a
    document with a smaller id. Words are split on ASCII whitespace and compared exactly; the remaining words are
    joined by single spaces. Spans are zero-based, half-open word ranges ``[start, stop)``.

    A null text is treated as empty, and texts are not truncated. Null ids sort last. Rows with the same id are
    never deduplicated against each other, so duplicate rows get identical results. Other columns are ignored, and
    empty input produces empty output.
    """
    blocks = _materialise_blocks(documents, config)
    with workspace() as store:
        passages = store(_route_passages(blocks, config, store))
        local_results = store(
            _find_local_repeats(
                _assign_shards(passages, config, store), config.min_words
            )
        )
        duplicates, candidates = local_results.filter(
            "text IS NULL"
        ), local_results.filter("text IS NOT NULL")
        if not candidates.isEmpty():
            duplicates = duplicates.unionByName(
                _find_cross_shard_repeats(candidates, config)
            )
        intervals = materialise(duplicates.select("block", "place", "length"))
    return join_block_annotations(blocks, intervals, "left").mapInArrow(
        _remove_spans, _CLEANED_SCHEMA
    )


def _materialise_blocks(documents: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    def encode(chunk: pa.RecordBatch) -> dict:
        words, codes, lengths = split_words(chunk["text"], keep_case=True)
        return {
            "content": pack_arrays(chunk["doc_id"], words, codes, lengths),
            "length": [len(codes)],
        }

    texts = documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", f"{TEXT_EXPR} AS text"
    )
    return store_blocks(
        texts, encode, "content BINARY, length BIGINT", config.block_bytes
    )


def _count_words(df: DataFrame) -> int:
    return aggregate(df, words="coalesce(sum(length), 0)").first().words


def _decode_texts(words: pa.Array, codes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(words.take(codes), lengths), " ")


class _Block:
    """Concatenated documents, dictionary-encoded as ``codes`` into a vocabulary of ``words``.

    A position (the ``place`` column) is an index into ``codes``.
    """

    def __init__(self, content: pa.BinaryScalar) -> None:
        self.doc_ids, self.words, codes, lengths = unpack_arrays(content)
        self.codes = codes.to_numpy()
        self.bounds = lengths_to_offsets(lengths.to_numpy())

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def anchors(self, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start position, window count and anchor of each run of same-anchor windows in a document."""
        anchor_words = (min_words + 1) // 2
        ngram_hashes = word_hashes = hash_words(self.words)[self.codes]
        for shift in range(1, anchor_words):
            ngram_hashes = (
                ngram_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[shift:]
            )
        min_hashes = ngram_hashes.copy()
        for shift in range(1, min_words - anchor_words + 1):
            np.minimum(
                min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift]
            )
        window_counts = np.maximum(np.diff(self.bounds) - min_words + 1, 0)
        positions = expand_ranges(self.bounds[:-1], window_counts)
        boundaries = run_bounds(
            min_hashes[positions], also=lengths_to_offsets(window_counts)
        )
        return (
            positions[boundaries[:-1]],
            np.diff(boundaries),
            min_hashes[positions[boundaries[:-1]]],
        )


def _route_passages(
    blocks: DataFrame, config: RepeatSearchConfig, store: Store
) -> DataFrame:
    """Group the windows whose anchor occurs more than once into passages, each with its routing key ``home``."""
    min_words = config.min_words
    counter = FrequentHashCounter(
        min_count=2,
        expected=_count_words(blocks) * 2 // (min_words // 2 + 2),
        bucket_size=config.bucket_size,
    )

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, content in iter_rows(batches, "block", "content"):
            block = _Block(content)
            positions, _, anchors = block.anchors(min_words)
            unique_fingerprints, slots = np.unique(
                counter.fingerprints(anchors), return_inverse=True
            )
            zones = np.full(len(unique_fingerprints), NUM_ZONES - 1)
            np.minimum.at(zones, slots, positions * NUM_ZONES // len(block.codes))
            yield counter.packets(
                block_id.as_py(), unique_fingerprints, np.bincount(slots), zones=zones
            )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, content, block_annotations in iter_rows(
            batches, "block", "content", "notes"
        ):
            block = _Block(content)
            positions, window_counts, anchors = block.anchors(min_words)
            unique_fingerprints, slots = np.unique(
                counter.fingerprints(anchors), return_inverse=True
            )
            key_by_slot = np.full(len(unique_fingerprints), -1)
            key_by_slot.put(
                *(
                    field.flatten().to_numpy()
                    for field in block_annotations.values.flatten()
                )
            )
            repeated = np.flatnonzero(key_by_slot[slots] >= 0)
            positions, window_counts, routing_keys = _merge_adjacent_windows(
                block,
                positions[repeated],
                window_counts[repeated],
                key_by_slot[slots[repeated]],
            )
            lengths = window_counts + min_words - 1
            id_columns = {
                "doc_id": block.doc_ids.take(block.rows_at(positions)),
                "block": pa.repeat(block_id, len(positions)),
            }
            texts = _decode_texts(
                block.words, block.codes[expand_ranges(positions, lengths)], lengths
            )
            yield pa.record_batch(
                {
                    **id_columns,
                    "place": positions,
                    "length": lengths,
                    "text": texts,
                    "home": routing_keys,
                }
            )

    frequent_slots = store(
        counter.frequent(
            blocks.select("block", "content").mapInArrow(emit_packets, PACKET_SCHEMA)
        ).drop("kind")
    )
    return join_block_annotations(blocks, frequent_slots).mapInArrow(
        extract_passages, f"{_PASSAGE_SCHEMA}, home BIGINT"
    )


def _merge_adjacent_windows(
    block: _Block,
    positions: np.ndarray,
    window_counts: np.ndarray,
    routing_keys: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Merge adjacent window runs with the same document and routing key, then split them into bounded passages."""
    window_offsets = lengths_to_offsets(window_counts)
    boundaries = reduce(
        np.union1d,
        map(
            run_bounds,
            (routing_keys, block.rows_at(positions), positions - window_offsets[:-1]),
        ),
    )
    run_sizes = np.diff(window_offsets[boundaries])
    passage_counts = -(-run_sizes // _WINDOWS_PER_PASSAGE)
    run_starts = np.repeat(boundaries[:-1], passage_counts)
    passage_offsets = (
        expand_ranges(np.zeros_like(passage_counts), passage_counts)
        * _WINDOWS_PER_PASSAGE
    )
    return (
        positions[run_starts] + passage_offsets,
        np.minimum(
            np.repeat(run_sizes, passage_counts) - passage_offsets, _WINDOWS_PER_PASSAGE
        ),
        routing_keys[run_starts],
    )


def _assign_shards(
    passages: DataFrame, config: RepeatSearchConfig, store: Store
) -> DataFrame:
    """Assign each materialised passage a ``shard``, plus a salt (``heat``) if its key is too large for one shard."""
    salt_counts = aggregate(
        passages, ["home"], heats=f"ceil(sum(length) / {config.shard_words})"
    )
    hot_keys = store(salt_counts.filter("heats > 1"))
    n_shards = _count_words(passages) // config.shard_words + 1
    joined = lookup_join(
        passages,
        hot_keys,
        ["home"],
        scatter_by="block, place",
        keys_like=PrecountedHotKeys(hot_keys, "heats"),
    )
    shard_expr = f"IF(heats IS NULL, pmod(xxhash64(home), {n_shards}), home)"
    return with_columns(
        joined, shard=shard_expr, heat="pmod(hash(block, place), heats)"
    ).drop("home", "heats")


def _compute_matching_statistics(
    shard: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Index a shard's distinct passages and match every passage against those of earlier documents.

    Returns the shard's vocabulary, the encoded passages, their lengths, and the match length at each position.
    """
    doc_ranks = pc.rank(shard["doc_id"], tiebreaker="dense").to_numpy().astype(np.int32)
    encoded_texts = shard["text"].combine_chunks().dictionary_encode()
    text_ids = encoded_texts.indices.to_numpy()
    min_ranks = np.full(len(encoded_texts.dictionary), doc_ranks.max())
    np.minimum.at(min_ranks, text_ids, doc_ranks)
    words, codes, lengths = split_words(encoded_texts.dictionary, keep_case=True)
    query_codes = codes[
        expand_ranges(lengths_to_offsets(lengths)[text_ids], lengths[text_ids])
    ]
    query_lengths = lengths[text_ids]
    return (
        words,
        query_codes,
        query_lengths,
        FMIndex(codes, lengths, min_ranks).matching_statistics(
            query_codes, query_lengths, doc_ranks
        ),
    )


def _find_local_repeats(passages: DataFrame, min_words: int) -> DataFrame:
    """Find the intervals that also occur in an earlier document of the same shard or salted group.

    Duplicates have a null ``text``. Salted groups also return their unmatched windows, with text, as candidates
    for the cross-shard pass.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        words, codes, lengths, match_lengths = _compute_matching_statistics(shard)
        offsets = lengths_to_offsets(lengths)

        def build_intervals(
            starts: np.ndarray, interval_lengths: np.ndarray, texts: pa.Array
        ) -> pa.Table:
            rows = np.searchsorted(offsets, starts, "right") - 1
            positions = shard["place"].to_numpy()[rows] + starts - offsets[rows]
            id_columns = {name: shard[name].take(rows) for name in ("doc_id", "block")}
            return pa.table(
                {
                    **id_columns,
                    "place": positions,
                    "length": interval_lengths,
                    "text": texts,
                }
            )

        maximal_starts = np.flatnonzero(
            (match_lengths >= min_words) & (np.diff(match_lengths, prepend=0) >= 0)
        )
        duplicates = build_intervals(
            maximal_starts,
            match_lengths[maximal_starts],
            pa.nulls(len(maximal_starts), pa.string()),
        )
        if not shard["heat"][0].is_valid:
            return duplicates
        window_starts = expand_ranges(offsets[:-1], lengths - min_words + 1)
        unmatched_starts = window_starts[match_lengths[window_starts] < min_words]
        window_lengths = np.full(len(unmatched_starts), min_words)
        texts = _decode_texts(
            words,
            codes[expand_ranges(unmatched_starts, window_lengths)],
            window_lengths,
        )
        return pa.concat_tables(
            [duplicates, build_intervals(unmatched_starts, window_lengths, texts)]
        )

    return passages.groupBy("shard", "heat").applyInArrow(search_shard, _PASSAGE_SCHEMA)


def _find_cross_shard_repeats(
    candidates: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Find the candidate windows that also occur in an earlier document in another salted group.

    Windows are deduplicated per document before the search.
    """

    def search_shard(shard: pa.Table) -> pa.Table:
        *_, match_lengths = _compute_matching_statistics(shard)
        return shard.filter(
            match_lengths[:: config.min_words] == config.min_words
        ).select(["doc_id", "text"])

    n_shards = _count_words(candidates) // config.shard_words + 1
    distinct_windows = with_columns(
        candidates.select("doc_id", "text").distinct(),
        shard=f"pmod(xxhash64(text), {n_shards})",
    )
    duplicates = distinct_windows.groupBy("shard").applyInArrow(
        search_shard, "doc_id BIGINT, text STRING"
    )
    join_key_expr = "struct(doc_id, text) AS entry"
    keyed_candidates = candidates.selectExpr("*", join_key_expr)
    return lookup_join_stored(
        keyed_candidates,
        duplicates.selectExpr(join_key_expr),
        ["entry"],
        "block, place",
        how="inner",
    ).drop("entry")


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for content, block_annotations in iter_rows(batches, "content", "notes"):
        block = _Block(content)
        keep_mask = np.ones(len(block.codes), bool)
        if block_annotations.is_valid:
            keep_mask[
                expand_ranges(
                    *(field.to_numpy() for field in block_annotations.values.flatten())
                )
            ] = False
        word_counts = np.diff(block.bounds)
        retained_counts = np.diff(lengths_to_offsets(keep_mask)[block.bounds])
        boundaries = run_bounds(keep_mask, also=block.bounds)
        removed_runs = np.flatnonzero(~keep_mask[boundaries[:-1]])
        rows = block.rows_at(boundaries[removed_runs])
        spans = pa.StructArray.from_arrays(
            [boundaries[removed_runs + end] - block.bounds[rows] for end in (0, 1)],
            ["start", "stop"],
        )
        yield pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "n_words": word_counts,
                "n_removed": word_counts - retained_counts,
                "spans": to_list_array(
                    spans, np.bincount(rows, minlength=len(word_counts))
                ),
                "text": _decode_texts(
                    block.words, block.codes[keep_mask], retained_counts
                ),
            }
        )
