"""Tests for salting with precomputed key counts, which detects hot keys that make up a small share of all rows."""

from refundry.operators.joins import PrecountedHotKeys, lookup_join


def test_salting_most_frequent_keys_preserves_join_result(spark, configured):
    skewed_df = spark.range(9600).selectExpr("id", "IF(id < 3200, id % 64, id) AS key")
    counts_df = skewed_df.groupBy("key").count()
    hot_keys = PrecountedHotKeys(counts_df, "count")
    hashes = hot_keys.hashes(["key"])
    assert len(hashes) == 100
    assert {
        value for (value,) in spark.range(64).selectExpr("xxhash64(id)").collect()
    } <= set(hashes)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_rows = (
            lookup_join(
                skewed_df, counts_df, ["key"], scatter_by="id", keys_like=hot_keys
            )
            .select("id", "count")
            .collect()
        )
    assert sorted(map(tuple, joined_rows)) == [
        (row_id, 50 if row_id < 3200 else 1) for row_id in range(9600)
    ]
