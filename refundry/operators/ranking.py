"""Ranking and sorting within groups that may be far too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from refundry.functions.sql import all_not_null
from refundry.operators.frames import with_columns, sort_by, aggregate
from refundry.sources.scratch import materialise


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, group: str = "''"
) -> DataFrame:
    """Number rows from 1 within each ``group``, ascending by ``order_by``, using a distributed sort.

    ``order_by`` must be unique within a group. Each range partition numbers its own rows, so the window
    function only has to sum the per-partition row counts.
    """
    sorted_df = sort_by(with_columns(df, _group=group), "_group", *order_by)
    indexed = materialise(
        with_columns(
            sorted_df,
            _range="spark_partition_id()",
            _row="monotonically_increasing_id()",
        )
    )
    partition_sizes = aggregate(
        indexed, ["_group", "_range"], _size="count(*)", _first="min(_row)"
    )
    preceding_rows = "sum(_size) OVER (PARTITION BY _group ORDER BY _range) - _size"
    offsets = partition_sizes.selectExpr(
        "_group", "_range", f"{preceding_rows} - _first + 1 AS _shift"
    )
    return indexed.join(offsets, ["_group", "_range"]).selectExpr(
        *df.columns, f"CAST(_row + _shift AS INT) AS {output_col}"
    )


def collect_sorted_chunks(df: DataFrame, key: str, item_expr: str) -> DataFrame:
    """Collect each key's items into sorted chunks (``piece``), ordered by ``piece_no``. Reads ``df`` twice."""
    partitioned = df.selectExpr(key, f"{item_expr} AS _item").repartitionByRange(
        key, "_item"
    )
    numbered = with_columns(partitioned, piece_no="spark_partition_id()")
    return aggregate(
        numbered, [key, "piece_no"], piece="sort_array(collect_list(_item))"
    )


def collect_sorted_lists(
    df: DataFrame, key: str, item_expr: str, output_col: str
) -> DataFrame:
    """Collect each key's items into an ascending array by concatenating the chunks from ``collect_sorted_chunks``.

    No task sorts a whole group, but each final array must fit in a single task's memory.
    """
    concat_expr = "flatten(sort_array(collect_list(struct(piece_no, piece))).piece)"
    return aggregate(
        collect_sorted_chunks(df, key, item_expr), [key], **{output_col: concat_expr}
    )


def lowest_two(df: DataFrame, keys: Sequence[str], member_col: str) -> DataFrame:
    """Return each group's ``members`` count and its ``lowest`` and ``second_lowest`` member, excluding null keys.

    This is enough to find the lowest other member for every row without a pairwise self-join. Members must be
    distinct. Each map task shuffles at most two rows and one count per group.
    """
    valid_df = df.select(*keys, member_col).filter(all_not_null(keys))
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {member_col})"
    )
    lowest_two = aggregate(
        with_columns(valid_df, _place=rank_expr).filter("_place <= 2"),
        keys,
        lowest=f"min({member_col})",
        second_lowest=f"max({member_col}) FILTER (WHERE _place = 2)",
    )
    return lowest_two.join(aggregate(valid_df, keys, members="count(*)"), list(keys))


def lowest_other_member(member_col: str) -> str:
    """Build SQL for the group's lowest member other than the current row. Requires a join to ``lowest_two``."""
    return f"IF({member_col} = lowest, second_lowest, lowest)"
