"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

The minimum k-gram hash in each sliding window is selected as a fingerprint. Two texts that share a whole window
select the same k-gram from it, so joining on fingerprints and extending each match to the surrounding windows finds
every shared span of that length. Rows are processed with built-in functions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from refundry.functions.sql import case_when
from refundry.llm.documents import (
    KEY_EXPR,
    TEXT_EXPR,
    with_bindings,
    exclude_by_key,
    extract_words,
)
from refundry.operators.frames import with_columns, with_columns_once, aggregate
from refundry.operators.joins import lookup_join_stored
from refundry.operators.membership import bloom_might_contain
from refundry.sources.scratch import materialise

# Matches digits, lowercase letters and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 5
) -> DataFrame:
    """Report, per document, the words covered by a sequence of ``window`` words shared with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Items shorter than ``window`` must match in full. The result has
    ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids``, the merged ``spans`` of word positions (zero-based
    ``start``, exclusive ``stop``) and ``contaminated``. The k-gram size ``k`` affects only performance.

    Words are split on ASCII non-alphanumeric characters, with A-Z lowercased. Texts are not truncated; null and
    empty texts have no words and match nothing. Documents and items are deduplicated. An item with a null id still
    flags documents but is not listed. Other columns are ignored. An empty benchmark flags no documents.
    """
    overlap = _compute_overlap(documents, benchmark, window, k)
    return overlap.selectExpr(
        "key.doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        "spans",
        "n_hit > 0 AS contaminated",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, k: int = 5
) -> DataFrame:
    """Drop the documents flagged by ``benchmark_overlap``, preserving all columns and duplicates of the rest."""
    contaminated = _compute_overlap(documents, benchmark, window, k).filter("n_hit > 0")
    return exclude_by_key(documents, materialise(contaminated.select("key")))


def _compute_overlap(
    documents: DataFrame, benchmark: DataFrame, window: int, k: int
) -> DataFrame:
    if window < 1 or k < 1:
        raise ValueError("window and gram must be at least one word")
    k = min(k, window)
    items = benchmark.selectExpr(
        "item_id", "text", f"size({extract_words(TEXT_EXPR, _WORD_PATTERN)}) AS length"
    )
    # An item shorter than the window is matched against all k-grams, or all n-grams of its length if that is below k.
    items = with_columns(
        items, own_run=f"IF(length >= {window}, {window}, least(length, {k}))"
    )
    window_sizes = sorted(
        {window, *(row.own_run for row in items.select("own_run").distinct().collect())}
        - {0}
    )
    item_fingerprints = _winnow(items, window_sizes, k).filter("run = own_run")
    index = materialise(
        with_columns(item_fingerprints, needed=f"int(least(n_words, {window}))")
    )
    doc_fingerprints = _winnow(documents.selectExpr(KEY_EXPR, "text"), window_sizes, k)
    # Always keep each document's first fingerprint so that its word count reaches the output.
    candidates = materialise(
        doc_fingerprints.filter(
            doc_fingerprints.is_first
            | bloom_might_contain("minimum", index.select("minimum"))
        )
    )

    # Both lookup tables have one row per key, so shared fingerprints or passages cause no join fan-out.
    join_keys = ["minimum", "run", "words"]
    matches = lookup_join_stored(
        candidates,
        aggregate(index, join_keys, lengths="collect_set(needed)"),
        join_keys,
        "key",
    )
    extended = _extend_matches(
        with_columns(matches, needed="explode_outer(lengths)")
    ).filter("is_first OR span IS NOT NULL")
    passages = aggregate(
        _extend_matches(index), ["passage"], item_ids="collect_set(item_id)"
    )
    joined = lookup_join_stored(
        materialise(extended.select("key", "n_words", "span", "passage")),
        passages,
        ["passage"],
        "key",
    )
    return _merge_document_spans(
        with_columns(joined, span="IF(item_ids IS NULL, NULL, span)")
    )


def _winnow(texts: DataFrame, window_sizes: Sequence[int], k: int) -> DataFrame:
    """Return one row per k-gram with the minimum hash in some window of ``run`` words, taking the leftmost on ties.

    ``window_sizes`` must be ascending, and all but the last at most ``k``. Each text is tokenised once for all
    sizes. A fingerprint consists of the ``minimum`` hash and the k-gram's ``words``. Its ``context`` holds every word
    that can share the largest window with it. A text too short for any window yields one row without a fingerprint.
    """
    *short_sizes, window = window_sizes

    def build_starts_expr(length: int) -> str:
        return (
            f"IF(size(words) >= {length}, sequence(0, size(words) - {length}), array())"
        )

    def build_elements_expr(array: str, count: int) -> str:
        return ", ".join(
            [f"{array}[at]", *(f"{array}[at + {offset}]" for offset in range(1, count))]
        )

    def build_hashes_expr(length: int) -> str:
        # Pack the position into the low 32 bits, so it breaks ties and can be recovered from the minimum.
        return f"transform({build_starts_expr(length)}, at -> shiftleft(xxhash64({build_elements_expr('words', length)}), 32) | at)"

    window_minima = f"array_distinct(transform({build_starts_expr(window)}, at -> least({build_elements_expr('hashes', window - k + 1)})))"
    minima = ", ".join(
        [
            *map(build_hashes_expr, short_sizes),
            window_minima if window > k else "hashes",
        ]
    )
    winnow_expr = with_bindings(
        f"named_struct('words', words, 'minima', concat({minima}))",
        words=extract_words(TEXT_EXPR, _WORD_PATTERN),
        hashes=build_hashes_expr(k),
    )
    exploded = texts.selectExpr(
        "* EXCEPT (text)", f"inline(array({winnow_expr}))"
    ).selectExpr("* EXCEPT (minima)", "posexplode_outer(minima) AS (nth, chosen)")
    counts = [f"greatest(size(words) - {size - 1}, 0)" for size in short_sizes]
    size_expr = case_when(
        (
            (f"nth < {' + '.join(counts[: i + 1])}", str(size))
            for i, size in enumerate(short_sizes)
        ),
        str(window),
    )
    with_positions = with_columns(
        exploded, at=f"int(chosen & {2**32 - 1})", run=size_expr, reach=str(window - k)
    )
    return with_positions.selectExpr(
        "* EXCEPT (words, nth, chosen, reach)",
        "CAST(size(words) AS BIGINT) AS n_words",
        "coalesce(nth, 0) = 0 AS is_first",
        "shiftright(chosen, 32) AS minimum",
        f"slice(words, at + 1, least(run, {k})) AS words",
        "greatest(at - reach, 0) AS context_start",
        f"slice(words, greatest(at - reach, 0) + 1, least(at, reach) + {window}) AS context",
    )


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each match to every enclosing ``passage`` of ``needed`` words and its ``span``, or null if none fits."""
    min_start = "greatest(at + size(words) - needed, context_start)"
    max_start = "least(at, context_start + size(context) - needed)"
    starts = f"explode_outer(IF(needed IS NOT NULL AND {min_start} <= {max_start}, sequence({min_start}, {max_start}), NULL))"
    return with_columns(
        with_columns(matches, start=starts),
        span="IF(start IS NULL, NULL, struct(start, start + needed AS stop))",
        passage="array_join(slice(context, start - context_start + 1, needed), ' ')",
    )


def _merge_document_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's spans. Document length bounds the span count, and benchmark size the item count."""
    grouped = aggregate(
        matches,
        ["key", "n_words"],
        spans="collect_set(span)",
        item_ids="sort_array(array_distinct(flatten(collect_set(item_ids))))",
    )
    positions = "sort_array(array_distinct(flatten(transform(spans, span -> sequence(span.start, span.stop - 1)))))"
    span_starts = "filter(hit, (at, nth) -> NOT get(hit, nth - 1) <=> at - 1)"
    span_ends = "filter(hit, (at, nth) -> NOT get(hit, nth + 1) <=> at + 1)"
    return with_columns(
        with_columns_once(grouped, hit=positions),
        n_hit="CAST(size(hit) AS BIGINT)",
        spans=f"zip_with({span_starts}, {span_ends}, (first, last) -> struct(first AS start, last + 1 AS stop))",
    )
