"""Priority-based deduplication that does not require all rows of a key in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from refundry.operators.frames import with_columns, get_input_bytes, aggregate
from refundry.sources.scratch import materialise_bucketed

# Parquet bytes per bucket. The data expands about 20x in memory, which one task can still sort without spilling.
_BUCKET_BYTES = 8 * 2**20
# Spark's limit on the number of buckets.
_MAX_BUCKETS = 100_000


def _key_hash(key: str) -> str:
    # Ids share long prefixes, so sorting by their hash first keeps Spark's eight-byte prefix comparison effective.
    return f"xxhash64({key})"


def _rank(partition_by: Sequence[str], order: Sequence[str]) -> str:
    return f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order)})"


def keep_first(
    df: DataFrame, key: str, order: Sequence[str], /, **measures: str
) -> DataFrame:
    """Return the first row per ``key`` in ascending ``order``. Tied rows must be exact duplicates.

    Each map task shuffles only its top-ranked row per key. ``measures`` are aggregates over all rows of the key,
    added as extra columns. They prevent Catalyst's column pruning, so select only the required columns first.
    """
    if not measures:
        return (
            with_columns(df, _rank=_rank([_key_hash(key), key], order))
            .filter("_rank = 1")
            .drop("_rank")
        )
    payload = ", ".join(f"`{name}`" for name in df.columns if name != key)
    first_row_expr = f"min_by(struct({payload}), struct({', '.join(order)}))"
    return aggregate(
        df, [_key_hash(key), key], _best=first_row_expr, **measures
    ).selectExpr(key, "_best.*", *measures)


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate how many buckets are needed for a task to sort one bucket in memory.

    The result is a multiple of the shuffle partition count, so each bucket falls in one task after grouping by key.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets_per_partition = min(
        math.ceil(get_input_bytes(df) / (num_partitions * _BUCKET_BYTES)),
        _MAX_BUCKETS // num_partitions,
    )
    return num_partitions * max(buckets_per_partition, 1)


def write_bucketed(
    grouped_df: DataFrame, key: str, buckets: int | None = None
) -> DataFrame:
    """Materialise a DataFrame grouped by ``key`` as a bucketed table, so joins on that key avoid shuffling it."""
    return materialise_bucketed(grouped_df, [key], buckets)


def deduplicate_and_join(
    df: DataFrame, key: str, order: Sequence[str], *lookup_dfs: DataFrame
) -> DataFrame:
    """Deduplicate like ``keep_first``, then left join tables with one row per key. Shuffles ``df`` only once."""
    deduplicated = (
        with_columns(df, _rank=_rank([key], order)).filter("_rank = 1").drop("_rank")
    )
    return reduce(
        lambda acc, lookup_df: acc.join(lookup_df, key, "left"),
        lookup_dfs,
        deduplicated,
    )


def get_duplicates_unskewed(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return duplicates like ``all_but_first``, assuming no hot keys. Needs no extra shuffle after a join on ``key``."""
    return with_columns(df, _rank=_rank([key], order)).filter("_rank > 1").drop("_rank")


def all_but_first(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the rows that ``keep_first`` drops, including exact duplicates of the retained row.

    Rows are salted by their ``order`` values and by input partition id, which is all that distinguishes exact
    duplicates. Only the first row per salt is then ranked across the whole key; the rest stay distributed.
    """

    def salted_rank(salt: str) -> str:
        # Hash the salt with the key to stop Spark from reusing an existing partitioning on the key alone.
        return _rank([f"xxhash64({key}, {salt})", key, salt], order)

    num_salts = 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = with_columns(
        df,
        _heat=f"pmod(xxhash64(spark_partition_id(), {', '.join(order)}), {num_salts})",
    )
    ranked = with_columns(
        with_columns(salted, _place=salted_rank("_heat")),
        _final_place=salted_rank("IF(_place = 1, -1L, _heat)"),
    )
    return ranked.filter("_place > 1 OR _final_place > 1").drop(
        "_heat", "_place", "_final_place"
    )
