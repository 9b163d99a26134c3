"""Byte-level BPE tokenisation with a pretrained vocabulary, encoding each distinct word only once per batch."""

from __future__ import annotations

import base64
import itertools
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from refundry.llm.arrays import get_string_buffers, lengths_to_offsets, expand_ranges

# Pre-tokenisation pattern that GPT-2 and related models apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Very long runs of spaces overflow tiktoken's splitter, so longer words are split with ``regex``. The ids are identical.
_LONG_WORD_THRESHOLD = 4096
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-id mapping from a local ``.tiktoken`` file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class Encoder:
    """Encodes texts as token ids, terminating each with ``end_id`` (the highest vocabulary id plus one)."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.end_id = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_id < 2**16 else "<u4")
        self._ranks = ranks
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. The encoding is lossless."""
        data, text_offsets = get_string_buffers(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        dict_encoded = words.dictionary_encode()
        word_tokens = [
            self._encode_word(word.decode(errors="replace"))
            for word in dict_encoded.dictionary.to_pylist()
        ]
        word_tokens.append([self.end_id])
        token_counts = np.fromiter(map(len, word_tokens), np.int64, len(word_tokens))
        token_ids = np.fromiter(
            itertools.chain.from_iterable(word_tokens), self.dtype, token_counts.sum()
        )

        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        codes = np.insert(
            dict_encoded.indices.to_numpy(),
            first_word_indices[1:],
            len(word_tokens) - 1,
        )
        lengths = np.diff(
            lengths_to_offsets(token_counts[codes])[
                first_word_indices + np.arange(len(text_offsets))
            ]
        )
        return (
            token_ids[
                expand_ranges(
                    lengths_to_offsets(token_counts)[codes], token_counts[codes]
                )
            ],
            lengths,
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )

    def _encode_word(self, word: str) -> list[int]:
        if len(word) <= _LONG_WORD_THRESHOLD:
            return self._encoding.encode_ordinary(word)
        return [
            token
            for piece in regex.findall(SPLIT_PATTERN, word)
            for token in self._unsplit.encode_ordinary(piece)
        ]


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where ``SPLIT_PATTERN`` always splits: text boundaries and before a word's leading space."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    next_bytes = data[spaces + 1]
    is_boundary[
        spaces[
            (next_bytes > ord(" "))
            & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
            & ~is_boundary[spaces + 1]
        ]
    ] = True
    return np.flatnonzero(is_boundary)
