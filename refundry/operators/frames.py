"""Helpers for common DataFrame operations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from refundry.functions.sql import literal

# Default Parquet row group size. A row group is the smallest unit that a task reads.
_ROW_GROUP_BYTES = 128 * 2**20

# Up to this size, processing a table in a single task is faster than setting up a shuffle.
_SMALL_TABLE_BYTES = 2 * 2**20


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return df.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )


def with_columns_once(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Predicate pushdown copies a projected expression into every filter pushed below the projection. Catalyst
    cannot push a filter below the generator that produces the filtered column.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in columns.items()
    )
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")


def aggregate(
    df: DataFrame, group_by: Sequence[str] = (), /, **measures: str
) -> DataFrame:
    """Aggregate by the ``group_by`` expressions. Returns exactly one row if there are none."""
    agg_exprs = [
        expr(f"{expression} AS `{name}`") for name, expression in measures.items()
    ]
    return df.groupBy(*map(expr, group_by)).agg(*agg_exprs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_single_rows(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames with at most one row each and disjoint column names into one row without a join."""
    combined = union_by_name(*dfs)
    return aggregate(combined, **{name: f"max(`{name}`)" for name in combined.columns})


def with_grand_totals(
    df: DataFrame, group_by: Sequence[str] = (), /, **measures: str
) -> DataFrame:
    """Add global or per-group aggregates to each row without shuffling the data into a single partition."""
    totals = aggregate(df, group_by, **measures)
    if group_by:
        return df.join(totals, list(group_by))
    with_totals = df.withColumn("_totals", totals.selectExpr("struct(*)").scalar())
    return with_totals.selectExpr("* EXCEPT (_totals)", "_totals.*")


def store_with_metrics(
    df: DataFrame, store: Callable[[DataFrame], DataFrame], /, **measures: str
) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Materialise a DataFrame and return it with a function that fetches one row of metrics observed during the write.

    ``store`` must not shuffle the rows: Spark counts final-stage tasks exactly once, even when they are retried.
    """
    observation = Observation()
    materialised = store(
        df.observe(
            observation, *(expr(f"{sql} AS `{name}`") for name, sql in measures.items())
        )
    )

    def get_metrics() -> DataFrame:
        metrics = observation.get
        return constant_rows(
            df.sparkSession, list(metrics), [list(metrics.values())]
        ).coalesce(1)

    return materialised, get_metrics


def sort_by(df: DataFrame, *order: str) -> DataFrame:
    """Sort ascending by SQL expressions."""
    return df.orderBy(*map(expr, order))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for a DataFrame. For a table, this is its total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_input_bytes(df: DataFrame) -> int:
    """Return the size of a DataFrame's input files. Unlike ``estimate_size_bytes``, it is not inflated by joins."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    return sum(
        source.stats().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table across all cores if it is small enough that a single task might read all of it."""
    if estimate_size_bytes(df) > _ROW_GROUP_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small materialised table to one partition to avoid downstream shuffles. Larger tables are unchanged."""
    return df.coalesce(1) if estimate_size_bytes(df) <= _SMALL_TABLE_BYTES else df


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType
) -> DataFrame:
    """Create a DataFrame of known size from a small local list. Uses Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def constant_rows(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame from a few literal rows. Union it with fact rows to include empty groups in a report."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"VALUES {values} AS constants({', '.join(columns)})")
