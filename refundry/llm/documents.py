"""Shared conventions and helpers for document tables.

A document is identified by the composite key of ``doc_id`` and ``text``. Rows that match on both are the same
document, while rows that only share an id are distinct. A null id is treated like any other id.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from refundry.functions.sql import literal
from refundry.operators.dedupe import keep_first
from refundry.operators.membership import bloom_might_contain

KEY_EXPR = "named_struct('doc_id', CAST(doc_id AS BIGINT), 'text_hash', xxhash64(text IS NULL, text)) AS key"
KEY_TYPE = "STRUCT<doc_id: BIGINT, text_hash: BIGINT>"
TEXT_EXPR = "coalesce(CAST(text AS STRING), '')"

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text_expr: str, pattern: str) -> str:
    """Build a SQL expression that lower-cases A-Z in ``text_expr`` and extracts all matches of ``pattern``."""
    # ``lower`` is many times faster than ``translate``, and equivalent for ASCII-only text.
    translated = f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
    lowered = f"IF(octet_length({text_expr}) = length({text_expr}), lower({text_expr}), {translated})"
    return f"regexp_extract_all({lowered}, {literal(pattern)}, 0)"


def with_bindings(result: str, /, **bindings: str) -> str:
    """Wrap a SQL expression in named bindings. Each is evaluated once and can reference earlier bindings.

    Bindings are lambda variables rather than columns, which avoids column name collisions and copying large
    arrays between steps.
    """
    for name, expression in reversed(bindings.items()):
        result = f"transform(array({expression}), {name} -> {result})[0]"
    return result


def with_document_key(documents: DataFrame) -> DataFrame:
    """Return each document's ``key``, nesting its columns in ``row`` to avoid collisions with operator columns."""
    return documents.selectExpr(KEY_EXPR, "struct(*) AS row")


def exclude_by_key(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in the materialised ``keys_df``."""
    return bloom_filter_anti_join(with_document_key(documents), keys_df, "key").select(
        "row.*"
    )


def deduplicate_by_key(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Keep one ``row`` per key in the materialised ``keys_df``, chosen by row hash so retries are deterministic."""
    deduplicated = keep_first(
        df.filter(bloom_might_contain(on, keys_df.select(on))),
        on,
        ["xxhash64(to_json(row))"],
    )
    return deduplicated.join(keys_df.select(on), on, "left_semi")


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a materialised table that matches few rows, pruning ``df`` with a Bloom filter before the shuffle."""
    return df.filter(bloom_might_contain(on, lookup_df.select(on))).join(
        lookup_df, on, how
    )


def bloom_filter_anti_join(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Anti-join against a materialised table. Rows that the Bloom filter proves unmatched skip the shuffle."""
    might_match = bloom_might_contain(on, lookup_df.select(on))
    unmatched = df.filter(might_match).join(lookup_df.select(on), on, "left_anti")
    return df.filter(~might_match).unionByName(unmatched)
