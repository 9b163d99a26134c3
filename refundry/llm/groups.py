"""Per-group aggregations and rankings that are robust to data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from refundry.operators.frames import with_columns, aggregate
from refundry.sources.scratch import materialise


def with_group_min(df: DataFrame, group: str, value: str, salt_by: str) -> DataFrame:
    """Add ``leader``, the minimum ``value`` among the rows with the same non-null ``group``.

    Groups are salted by ``salt_by``, so a group's final aggregation receives only one row per salt.
    ``df`` is read twice.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = with_columns(df, _salt=f"pmod(xxhash64({salt_by}), {num_salts})")
    partials = aggregate(
        salted, [group, "_salt"], _least=f"min({value})", _rows="count(*)"
    )
    window = f"OVER (PARTITION BY {group})"
    minima = with_columns(
        partials, _least=f"min(_least) {window}", _rows=f"sum(_rows) {window}"
    ).filter("_rows > 1")
    joined = salted.join(minima, [group, "_salt"], "left")
    return with_columns(joined, leader=f"coalesce(_least, {value})").drop(
        "_salt", "_least", "_rows"
    )


def with_exclusive_prefix_sum(
    df: DataFrame, value: str, group: str, order: Sequence[str]
) -> DataFrame:
    """Add ``sum_before``, the sum of ``value`` over the preceding rows of the same ``group``, sorted by ``order``.

    Rows are range-partitioned and materialised so that retries cannot change the partition boundaries. Each
    partition is summed separately, so the group-level window processes only one subtotal per partition.
    ``df`` is read twice.
    """
    partitioned = with_columns(
        df, _group=f"named_struct('id', {group})"
    ).repartitionByRange("_group", *order)
    materialised = materialise(with_columns(partitioned, _range="spark_partition_id()"))
    totals = aggregate(materialised, ["_group", "_range"], _total=f"sum({value})")
    offset_expr = (
        "sum(_total) OVER (PARTITION BY _group ORDER BY _range) - _total AS _earlier"
    )
    joined = materialised.join(
        totals.selectExpr("_group", "_range", offset_expr), ["_group", "_range"]
    )
    local_sum = f"sum({value}) OVER (PARTITION BY _group, _range ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
    return with_columns(joined, sum_before=f"_earlier + {local_sum} - {value}").drop(
        "_group", "_range", "_earlier"
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``rank``. ``order`` must have no ties within a group.

    Rows are ranked within each partition first, so the group-level window processes at most ``limit`` rows
    per partition.
    """

    def take_top_n(candidates: DataFrame, *keys: str) -> DataFrame:
        rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
        return with_columns(candidates, rank=rank).filter(f"rank <= {limit}")

    return take_top_n(
        take_top_n(with_columns(df, _heat="spark_partition_id()"), *group, "_heat"),
        *group,
    ).drop("_heat")
