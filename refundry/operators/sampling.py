"""Deterministic stratified sampling with exact quotas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from refundry.functions.sql import literal, recode
from refundry.operators.frames import with_columns, aggregate

_SHARDS = 1024


def random_sort_keys(id_col: str, seed: int | str) -> list[str]:
    """Return pseudo-random sort keys that depend only on the ids and the seed, not on partitioning or retries."""
    return [f"xxhash64({literal(str(seed))}, {id_col})", id_col]


def sample_stratified(
    df: DataFrame, stratum_col: str, id_col: str, quotas: Mapping[str, int], seed: int
) -> DataFrame:
    """Sample each stratum's quota without replacement, keeping all rows of a stratum smaller than its quota.

    Adds ``draw_no`` (from 1 per stratum) and ``pool_size``. ``id_col`` must be unique. ``df`` is read
    twice, so materialise it first if it is expensive to compute.
    """
    order_by = ", ".join(random_sort_keys(id_col, seed))
    max_quota = max(quotas.values(), default=0)
    candidates = df
    # Up to this threshold, Spark's window group limit already keeps only the top rows in each map task.
    if max_quota > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        shard = f"pmod(hash({id_col}), {_SHARDS})"
        shard_rank = f"row_number() OVER (PARTITION BY {stratum_col}, {shard} ORDER BY {order_by})"
        candidates = (
            with_columns(df, _place=shard_rank)
            .filter(f"_place <= {literal(max_quota)}")
            .drop("_place")
        )
    ranked = with_columns(
        candidates,
        draw_no=f"row_number() OVER (PARTITION BY {stratum_col} ORDER BY {order_by})",
    )
    sampled = ranked.filter(
        f"draw_no <= {literal(max_quota)} AND draw_no <= {recode(stratum_col, quotas, 0)}"
    )
    return sampled.join(aggregate(df, [stratum_col], pool_size="count(*)"), stratum_col)
