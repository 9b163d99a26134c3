"""A Bloom filter implemented with built-in functions, used to drop rows before a shuffle join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, expr, get

from refundry.operators.frames import aggregate

_KEYS_PER_WORD = 3
_BITS_PER_KEY = 4
_MAX_WORDS = 2**20


def bloom_might_contain(value: str, keys: DataFrame) -> Column:
    """Build a predicate for whether ``value`` may be in the single column of ``keys`` (about 1 in 300 false positives).

    Both must have the same type. ``value`` is evaluated several times and ``keys`` twice, so both should be
    cheap. There are no false negatives, but the filter is capped at 8 MB and the false positive rate rises beyond
    a few million keys, so always follow it with the exact join.
    """
    num_words = min(_MAX_WORDS, keys.count() // _KEYS_PER_WORD + 1)
    key_masks = keys.toDF("key").selectExpr(
        f"{_word_index('key', num_words)} AS word", f"{_bit_mask('key')} AS bits"
    )
    zero_words = keys.sparkSession.range(num_words, numPartitions=1).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    merged = aggregate(key_masks.unionByName(zero_words), ["word"], bits="bit_or(bits)")
    bitmap = aggregate(
        merged, bitmap="sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    return (
        bitwise_not(get(bitmap, expr(_word_index(value, num_words))))
        .bitwiseAND(expr(_bit_mask(value)))
        .eqNullSafe(0)
    )


def _word_index(value: str, num_words: int) -> str:
    return (
        f"int(shiftrightunsigned(xxhash64({value}), {6 * _BITS_PER_KEY}) % {num_words})"
    )


def _bit_mask(value: str) -> str:
    bit_positions = (
        f"int(shiftright(xxhash64({value}), {6 * probe}) & 63)"
        for probe in range(_BITS_PER_KEY)
    )
    return " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
