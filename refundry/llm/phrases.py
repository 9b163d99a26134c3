"""Count a corpus's frequent phrases exactly, without materialising the rare ones as strings.

1. The corpus is stored in *blocks* of dictionary-encoded words.
2. Each block fingerprints all its n-grams with a polynomial rolling hash (Karp and Rabin, 1987) and sorts them. A
   fingerprint's *slot*, its index in that order, identifies all its occurrences in the block.
3. Fingerprints are shuffled by range with their counts and slots. The task that aggregates a range returns the
   slots of the frequent fingerprints, which are joined back to their blocks.
4. Each block verifies the occurrences of those slots word by word, and only then decodes them to strings.

A hash collision can only overestimate a phrase's count, and the verification step corrects that. Fingerprints
can therefore be short, about four bytes each in the shuffle, while the counts remain exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from refundry.llm.arrays import (
    CHUNK_BYTES,
    to_list_array,
    replace_separators,
    get_string_buffers,
    combine_hashes,
    lengths_to_offsets,
    run_bounds,
    split_words,
)
from refundry.llm.blocks import (
    pack_arrays,
    iter_rows,
    store_blocks,
    unpack_arrays,
    join_block_annotations,
)
from refundry.llm.documents import TEXT_EXPR
from refundry.llm.tally import BUCKET_SIZE, PACKET_SCHEMA, FrequentHashCounter
from refundry.operators.frames import aggregate

# Phrases never span these characters.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

# Base of the rolling hash. It is odd, so it has an inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class PhraseSearchConfig:
    """Settings for finding phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    The other fields only affect performance: the bytes of text per block, the approximate number of fingerprints
    a task aggregates at a time, and the fingerprint width in bits (at most 32).
    """

    max_words: int = 4
    min_count: int = 30
    block_bytes: int = CHUNK_BYTES
    bucket_size: int = BUCKET_SIZE
    fingerprint_bits: int = 32

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1 or self.fingerprint_bits > 32:
            raise ValueError(
                "all settings must be positive, and fingerprint_bits at most 32"
            )


def count_phrases(
    documents: DataFrame, config: PhraseSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent phrases (``lang``, ``phrase``, ``occurrences``) and word totals (``lang``, ``words``).

    Single words count as phrases. A-Z are lower-cased, words are split on spaces and tabs, and a phrase ends at a
    line break or any of ``.,;:!?``. Overlapping occurrences are all counted. A null text is treated as empty and a
    null language as ``und``. Texts are not truncated and rows are not deduplicated. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = documents.selectExpr(
        "coalesce(CAST(lang AS STRING), 'und') AS lang", f"{TEXT_EXPR} AS text"
    )
    schema = "content BINARY, sizes ARRAY<STRUCT<lang: STRING, words: BIGINT>>"
    blocks = store_blocks(
        texts, lambda chunk: _Block.of(chunk).as_row(), schema, config.block_bytes
    )
    words_per_lang = aggregate(
        blocks.selectExpr("inline(sizes)"), ["lang"], words="sum(words)"
    )
    total_words = (
        aggregate(words_per_lang, words="coalesce(sum(words), 0)").first().words
    )
    counter = FrequentHashCounter(
        config.min_count, total_words, config.bucket_size, config.fingerprint_bits
    )

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, content in iter_rows(batches, "block", "content"):
            for n_words, _, hashes in _Block.read(content).hashes(config.max_words):
                yield counter.packets(
                    block_id.as_py(),
                    *_count_fingerprints(counter.fingerprints(hashes)),
                    kind=n_words,
                )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for content, block_annotations in iter_rows(batches, "content", "notes"):
            block, (ngram_sizes, slot_lists) = (
                _Block.read(content),
                block_annotations.values.flatten(),
            )
            for n_words, is_valid_start, hashes in block.hashes(config.max_words):
                slots = (
                    slot_lists.filter(pc.equal(ngram_sizes, n_words))
                    .flatten()
                    .to_numpy()
                )
                fingerprints = counter.fingerprints(hashes)
                candidate_ids = pc.index_in(
                    fingerprints, pa.array(_count_fingerprints(fingerprints)[0][slots])
                )
                starts = np.flatnonzero(is_valid_start).compress(
                    candidate_ids.is_valid().to_numpy(zero_copy_only=False)
                )
                yield block.verified(
                    n_words, starts, candidate_ids.drop_null().to_numpy()
                )

    frequent_slots = counter.frequent(
        blocks.select("block", "content").mapInArrow(emit_packets, PACKET_SCHEMA)
    ).drop("homes")
    partial_counts = join_block_annotations(blocks, frequent_slots).mapInArrow(
        verify_candidates, "lang STRING, phrase STRING, occurrences BIGINT"
    )
    phrase_counts = aggregate(
        partial_counts, ["lang", "phrase"], occurrences="sum(occurrences)"
    )
    return phrase_counts.filter(f"occurrences >= {config.min_count}"), words_per_lang


@dataclass(frozen=True)
class _Block:
    """Dictionary-encoded texts: ``codes`` index a vocabulary of ``words`` and their ``langs``.

    ``pieces`` holds the word count of each segment between phrase delimiters or document boundaries.
    """

    langs: pa.Array
    words: pa.Array
    codes: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch) -> _Block:
        data, doc_offsets = get_string_buffers(chunk["text"])
        is_delimiter = np.zeros(256, bool)
        is_delimiter[list(_PHRASE_DELIMITERS)] = True
        is_boundary = np.append(is_delimiter[data], True)
        is_boundary[doc_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words, codes, segment_lengths = split_words(
            replace_separators(data, boundaries, _PHRASE_DELIMITERS)
        )
        langs = chunk["lang"].dictionary_encode()
        segment_langs = langs.indices.to_numpy()[
            np.searchsorted(doc_offsets, boundaries[:-1], "right") - 1
        ]
        encoded_pairs = pa.array(
            codes * np.int64(len(langs.dictionary))
            + np.repeat(segment_langs, segment_lengths)
        ).dictionary_encode()
        word_indices, lang_indices = np.divmod(
            encoded_pairs.dictionary.to_numpy(), len(langs.dictionary)
        )
        vocabulary = (
            langs.dictionary.take(lang_indices),
            words.cast(pa.string()).take(word_indices),
        )
        return cls(
            *vocabulary,
            encoded_pairs.indices.to_numpy(),
            segment_lengths[segment_lengths > 0].astype(np.int32),
        )

    @classmethod
    def read(cls, content: pa.BinaryScalar) -> _Block:
        langs, words, codes, segment_lengths = unpack_arrays(content)
        return cls(langs, words, codes.to_numpy(), segment_lengths.to_numpy())

    def as_row(self) -> dict[str, pa.Array]:
        """Return the serialised block and its word count per language."""
        word_counts = pa.table({"lang": self.langs, "words": np.bincount(self.codes)})
        lang_totals = word_counts.group_by("lang", use_threads=False).aggregate(
            [("words", "sum")]
        )
        sizes = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in lang_totals.columns],
            ["lang", "words"],
        )
        return {
            "content": pack_arrays(*vars(self).values()),
            "sizes": to_list_array(sizes, [len(sizes)]),
        }

    def hashes(self, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each n-gram size with a mask of valid start positions and the 64-bit hash of each n-gram."""
        rolling_hash = _RollingHash(
            combine_hashes(*map(_hash_strings, (self.langs, self.words)))[self.codes]
        )
        is_valid_start = np.ones(len(self.codes), bool)
        offsets = lengths_to_offsets(self.pieces)
        for n_words in range(1, max_words + 1):
            yield n_words, is_valid_start, rolling_hash.of(
                slice(None, -n_words), slice(n_words, None)
            ).compress(is_valid_start)
            is_valid_start[np.maximum(offsets[1:] - n_words, offsets[:-1])] = False

    def verified(
        self, n_words: int, starts: np.ndarray, candidate_ids: np.ndarray
    ) -> pa.RecordBatch:
        """Count the occurrences of each candidate fingerprint that match its first occurrence word for word.

        Any other occurrence is a hash collision and is returned as a separate row with a count of 1.
        """
        first_starts = np.full(candidate_ids.max(initial=-1) + 1, len(self.codes))
        np.minimum.at(first_starts, candidate_ids, starts)
        matches_first = np.ones(len(starts), bool)
        for offset in range(n_words):
            matches_first &= (
                self.codes[starts + offset]
                == self.codes[first_starts + offset][candidate_ids]
            )
        collision_starts = starts[~matches_first]
        phrase_starts = np.concatenate((first_starts, collision_starts))
        counts = np.concatenate(
            (np.bincount(candidate_ids[matches_first]), np.ones_like(collision_starts))
        )
        words = (
            self.words.take(self.codes[phrase_starts + offset])
            for offset in range(n_words)
        )
        phrases = pc.binary_join_element_wise(*words, " ")
        return pa.record_batch(
            {
                "lang": self.langs.take(self.codes[phrase_starts]),
                "phrase": phrases,
                "occurrences": counts,
            }
        )


class _RollingHash:
    """A polynomial hash modulo 2^64 that uses prefix sums to hash any contiguous range of values in O(1)."""

    def __init__(self, values: np.ndarray) -> None:
        bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        powers, self._unshift = (
            np.full(len(values) + 1, base, np.uint64).cumprod() for base in bases
        )
        powers[0] = 0
        powers[1:] *= values
        self._prefixes = np.cumsum(powers, out=powers)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._unshift[starts]


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = get_string_buffers(strings)
    return _RollingHash(data).of(offsets[:-1], offsets[1:]).byteswap()


def _count_fingerprints(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct fingerprints in ascending order and their counts."""
    sorted_fingerprints = np.sort(fingerprints)
    boundaries = run_bounds(sorted_fingerprints)
    return sorted_fingerprints[boundaries[:-1]], np.diff(boundaries)
