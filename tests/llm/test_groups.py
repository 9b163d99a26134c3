"""Tests for group minimums and prefix sums on skewed data, where one key has a third of the rows."""

import pytest

from refundry.llm.groups import with_group_min, with_exclusive_prefix_sum
from refundry.operators.frames import aggregate

NUM_ROWS = 30_000


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("operator", "window"),
    [
        (
            lambda df: with_group_min(df, "k", "-id", "id"),
            "min(-id) OVER (PARTITION BY k)",
        ),
        (
            lambda df: with_exclusive_prefix_sum(df, "id", "k", ["id"]),
            "sum(id) OVER (PARTITION BY k ORDER BY id) - id",
        ),
    ],
    ids=["leader", "sum before"],
)
def test_skewed_group_is_spread_across_partitions_and_matches_window_function(
    spark, configured, operator, window
):
    skewed_df = spark.range(NUM_ROWS).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 2) AS k", "id"
    )
    with configured(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    ):
        result_df = operator(skewed_df)
        with_partition_id_df = result_df.selectExpr("spark_partition_id() AS task", "*")
        partition_sizes_df = aggregate(
            with_partition_id_df, ["task"], n="count(*)", used="max(hash(*))"
        )
        assert (
            max(partition.n for partition in partition_sizes_df.collect())
            < NUM_ROWS / 4
        )
        assert sorted(result_df.collect()) == sorted(
            skewed_df.selectExpr("*", window).collect()
        )
