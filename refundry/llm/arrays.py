"""Vectorised NumPy and Arrow helpers for processing text in chunks of a few megabytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 * 2**20


def slice_by_bytes(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Group non-null texts into contiguous slices of at most ``chunk_bytes`` plus one text. Texts are never split."""
    chunk_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // chunk_bytes
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [
        slice(start, end)
        for start, end in zip(starts, [*starts[1:], len(texts)], strict=False)
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller batches holding about ``chunk_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], chunk_bytes):
            yield batch[row_slice]


def split_words(
    texts: pa.Array, keep_case: bool = False
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise on ASCII whitespace, lowercasing A-Z unless ``keep_case`` is set.

    Returns the vocabulary, the vocabulary index of each token, and the token count of each text.
    """
    token_lists = pc.ascii_split_whitespace(
        texts if keep_case else pc.ascii_lower(texts)
    )
    words = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    encoded = words.filter(is_word).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.bincount(text_indices, minlength=len(texts)),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(words),
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise. The result depends on argument order."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(
        0xBF58476D1CE4E5B9
    )
    return mixed ^ (mixed >> np.uint64(32))


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of an array of non-null strings."""
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def replace_separators(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> pa.Array:
    """Build a string array from UTF-8 ``data`` and ``offsets``, replacing ASCII ``separators`` with spaces."""
    replaced = data.tobytes().translate(
        bytes.maketrans(separators, b" " * len(separators))
    )
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(replaced)
    )


def run_bounds(values: np.ndarray, also: np.ndarray | None = None) -> np.ndarray:
    """Return the start of each run of equal values, then the total length. ``also`` adds extra split indices."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    if also is not None:
        is_boundary[also] = True
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy()
