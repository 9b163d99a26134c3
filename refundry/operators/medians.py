"""Exact medians of groups of any size. Spark's ``median`` holds a whole group's values in one task's memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from refundry.functions.sql import all_not_null
from refundry.operators.frames import with_columns, aggregate
from refundry.sources.scratch import Store, materialise

# Order-preserving log-scale bands with a relative width of about 0.025%. The largest amounts need 150,000 bands.
_BAND = "CAST(signum(value) * log1p(abs(CAST(value AS DOUBLE))) * 4096 AS INT)"


def value_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value_expr: str,
    weight: str = "1L",
    store: Store = materialise,
) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``value`` per group and store the result. Nulls are excluded."""
    values = df.selectExpr(
        *group_cols, f"{value_expr} AS value", f"{weight} AS weight"
    ).filter(all_not_null([*group_cols, "value"]))
    return store(aggregate(values, [*group_cols, "value"], occurrences="sum(weight)"))


def exact_medians(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's ``median`` from ``value_counts``, averaging the two middle values for an even count.

    Cumulative band sizes identify the one or two bands containing the median, so only their values are sorted.
    """
    partition_by = ", ".join(group_cols)
    banded = with_columns(counts, band=_BAND)
    bands = with_columns(
        aggregate(banded, [*group_cols, "band"], band_size="sum(occurrences)"),
        below=f"sum(band_size) OVER (PARTITION BY {partition_by} ORDER BY band) - band_size",
        group_size=f"sum(band_size) OVER (PARTITION BY {partition_by})",
    )
    median_bands = bands.filter(
        "2 * below <= group_size AND 2 * (below + band_size) >= group_size"
    )
    candidates = with_columns(
        banded.join(median_bands, [*group_cols, "band"]),
        reached=f"min(below) OVER (PARTITION BY {partition_by}) + sum(occurrences) OVER (PARTITION BY {partition_by} ORDER BY value)",
    )
    lower = "min(value) FILTER (WHERE 2 * reached >= group_size)"
    upper = "min(value) FILTER (WHERE 2 * reached > group_size)"
    return aggregate(
        candidates, group_cols, median=f"CAST({lower} + {upper} AS DOUBLE) / 2"
    )
