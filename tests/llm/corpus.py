"""Builders for small test corpora. All text in these tests is synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from refundry.operators.frames import from_rows

# Column names that operators use internally. Every test table includes them to catch name collisions.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "words",
        "hashes",
        "lines",
        "size",
        "node",
        "digest",
        "block",
        "weight",
        "copies",
        "origin",
    ),
    *("score", "guess", "message", "level", "at", "run", "_salt", "_range", "odd.name"),
)
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(
    spark: SparkSession, rows, schema: str = "doc_id BIGINT, text STRING"
) -> DataFrame:
    """Build a multi-partition DataFrame from ``rows`` and append the conflicting columns."""
    df = from_rows(spark, rows, StructType.fromDDL(schema))
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def check_passthrough_and_collect(df: DataFrame) -> list[tuple]:
    """Assert that the conflicting columns passed through unchanged, and return the sorted rows without them."""
    rows = df.collect()
    assert df.columns[-len(CONFLICTING_COLUMNS) :] == list(CONFLICTING_COLUMNS)
    assert all(set(row[-len(CONFLICTING_COLUMNS) :]) == {"extra"} for row in rows)
    return sort_rows(row[: -len(CONFLICTING_COLUMNS)] for row in rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def generate_words(
    rng: random.Random, length: int, vocabulary: int = 10**6
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def mutate_words(
    rng: random.Random, words: list[str], num_changes: int, vocabulary: int = 10**6
) -> list[str]:
    mutated = list(words)
    for index in rng.sample(range(len(words)), num_changes):
        mutated[index] = f"x{rng.randrange(vocabulary)}"
    return mutated


def words(text: str | None, word: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(word, (text or "").translate(_LOWER_ASCII))


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words(text)
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }
