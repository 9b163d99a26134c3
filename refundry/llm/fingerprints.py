"""Compact document fingerprints by one-permutation MinHash, from built-in functions alone.

Each shingle is hashed once and the least hash of every bin is kept (Li, Owen and Zhang, NIPS 2012). Empty bins
are filled by optimal densification (Shrivastava, ICML 2017). Only the low bits of each bin are stored, and the
estimate is corrected for their chance agreement (Li and König, WWW 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from refundry.functions.sql import literal
from refundry.llm.documents import NON_WHITESPACE_PATTERN, with_bindings

_NUM_PROBES = 12


@dataclass(frozen=True)
class SketchConfig:
    """A fingerprint keeps ``bits`` bits of each of ``bins`` bins. Only those of one kind can be compared."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill 64-bit words, with at most 32 bits"
            )


def with_fingerprint(
    documents: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    sketch: SketchConfig = SketchConfig(),
) -> DataFrame:
    """Add the fingerprint of the column ``text``, as packed 64-bit words. Nothing is shuffled.

    Words lie between ASCII white space and are lower-cased. Texts of any length count in full. A text
    shorter than a shingle is one shingle, so null, empty and wordless texts all share one fingerprint. Every row
    is kept, repeats included, and so is every column but an earlier one called ``name``.
    """
    bin_of = f"shiftrightunsigned({{}}, {64 - (sketch.bins - 1).bit_length()})".format
    shingle = ", ".join(
        [
            "get(words, at)",
            *(f"get(words, at + {step})" for step in range(1, sketch.shingle_words)),
        ]
    )
    starts = f"sequence(0, greatest(size(words) - {sketch.shingle_words}, 0))"
    fingerprint = with_bindings(
        _pack_bits("dense", sketch),
        words=f"regexp_extract_all(lower(coalesce(`{text}`, '')), {literal(NON_WHITESPACE_PATTERN)}, 0)",
        hashes=f"sort_array(transform({starts}, at -> xxhash64({shingle})))",
        minima=f"filter(hashes, (hash, nth) -> nth = 0 OR {bin_of('hash ^ hashes[nth - 1]')} != 0)",
        filled=f"transform(minima, hash -> {bin_of('hash')})",
        sparse=f"transform(sequence(0L, {sketch.bins - 1}), bin -> get(minima, int(array_position(filled, bin)) - 1))",
        # Hashing a loan again keeps the bins that borrow from one place from agreeing by chance all at once.
        dense=f"transform(sparse, (own, bin) -> coalesce(own, xxhash64(bin, {_densify_bin(sketch)})))",
    )
    return documents.withColumn(name, expr(fingerprint))


def estimate_jaccard(
    first: str, second: str, sketch: SketchConfig = SketchConfig()
) -> Column:
    """The Jaccard similarity, from 0 to 1, that two columns of fingerprints estimate; null if either is null."""
    any_bit = " | ".join(
        f"shiftrightunsigned(ours ^ theirs, {bit})" for bit in range(sketch.bits)
    )
    lowest_bits = " | ".join(
        f"shiftleft(1L, {place})" for place in range(0, 64, sketch.bits)
    )
    differing = f"zip_with(`{first}`, `{second}`, (ours, theirs) -> bit_count(({any_bit}) & ({lowest_bits})))"
    agreement = (
        1
        - expr(f"aggregate({differing}, 0, (total, count) -> total + count)")
        / sketch.bins
    )
    chance = 2.0**-sketch.bits
    corrected = (agreement - chance) / (1 - chance)
    return when(corrected < 0, 0.0).otherwise(corrected)


def to_hex(fingerprint: str) -> Column:
    """A column of fingerprints as lower-case hexadecimal text."""
    return expr(
        f"lower(array_join(transform(`{fingerprint}`, word -> lpad(hex(word), 16, '0')), ''))"
    )


def _densify_bin(sketch: SketchConfig) -> str:
    """The minimum of the first filled bin in a random sequence that is the empty ``bin``'s own, in every text.

    After a few independent probes the sequence runs through all bins in a random order, so it always ends.
    """
    probes = (
        f"sparse[int(xxhash64(bin, {attempt}) & {sketch.bins - 1})]"
        for attempt in range(_NUM_PROBES)
    )
    earliest = "array_min(transform(filled, other -> shiftleft(xxhash64(bin, other), 32) | other))"
    return f"coalesce({', '.join(probes)}, sparse[int({earliest} & {sketch.bins - 1})])"


def _pack_bits(values: str, sketch: SketchConfig) -> str:
    per_word = 64 // sketch.bits
    fields = (
        f"shiftleft({values}[first + {place}] & {2**sketch.bits - 1}, {place * sketch.bits})"
        for place in range(per_word)
    )
    return f"transform(sequence(0, {sketch.bins - 1}, {per_word}), first -> {' | '.join(fields)})"
