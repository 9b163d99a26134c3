"""Refund aggregations by period, reason and other dimensions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from refundry.functions.sql import (
    explode_rows,
    is_in,
    literal,
    percent,
    safe_divide,
    sum_counts,
    total,
)
from refundry.operators.frames import with_columns, aggregate, with_grand_totals
from refundry.operators.medians import exact_medians, value_counts
from refundry.operators.ranking import add_row_numbers
from refundry.plans.summary import GLOBAL_SCOPE, Scope, with_measures, choose_store
from refundry.policy import Policy

# Aggregate expressions over tickets; tickets without a refund do not contribute.
COUNT_AND_VALUE = {
    "refund_count": "count(refund_amount_norm)",
    "refund_value": total("refund_amount_norm"),
}
AVERAGE_REFUND = safe_divide("refund_value", "refund_count")

_GRAINS = [["'month'", "month"], ["'quarter'", "quarter"]]
_PERIOD_COLUMNS = ["grain", "period"]

# A rank error of 1/2000 for quantiles, and a standard error of 0.4% for distinct counts.
_QUANTILE_ACCURACY = 2000
_SKETCH_BITS = 16


def _explode_grains(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", explode_rows(_PERIOD_COLUMNS, _GRAINS))


def totals(refunds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute refund count, value and mean per group, or overall if ``by`` is empty."""
    sums = aggregate(
        with_measures(refunds),
        by,
        **COUNT_AND_VALUE | {"refund_count": sum_counts("refunds")},
    )
    return with_columns(sums, average_refund=AVERAGE_REFUND)


def summarise_by_period(refunds: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Compute ``totals`` for each month and each quarter that has a refund."""
    return totals(_explode_grains(refunds), [*scope.keys, *_PERIOD_COLUMNS])


def summarise_by_reason(refunds: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Compute count, value, mean, exact median and percentages per reason code, excluding null codes."""
    keys = [*scope.keys, "refund_reason_code"]
    amount_counts = value_counts(
        with_measures(refunds),
        keys,
        "amount",
        weight="refunds",
        store=choose_store(refunds),
    )
    count_expr = "sum(occurrences)"
    value_expr = total("value * CAST(occurrences AS DECIMAL(18,0))")
    by_reason = aggregate(
        amount_counts, keys, refund_count=count_expr, refund_value=value_expr
    )
    with_totals = with_grand_totals(
        by_reason,
        scope.keys,
        all_count="sum(refund_count)",
        all_value="sum(refund_value)",
    )
    return with_totals.join(
        exact_medians(amount_counts, keys), keys, "left"
    ).selectExpr(
        *by_reason.columns,
        f"{AVERAGE_REFUND} AS average_refund",
        "median AS median_refund",
        f"{percent('refund_count', 'all_count')} AS pct_of_count",
        f"{percent('refund_value', 'all_value')} AS pct_of_value",
    )


def reason_pivot(refunds: DataFrame, policy: Policy) -> DataFrame:
    """Pivot each period's refunds by reason code. The schema depends on the policy's codes, never on the data."""
    conditions = {
        re.sub(r"\W", "_", code.lower()): f"refund_reason_code = {literal(code)}"
        for code in policy.reason_codes
    }
    conditions["unlisted"] = f"NOT {is_in('refund_reason_code', policy.reason_codes)}"
    with_reason = refunds.filter("refund_reason_code IS NOT NULL")
    return aggregate(
        _explode_grains(
            aggregate(
                with_reason,
                ["month", "quarter", "refund_reason_code"],
                **COUNT_AND_VALUE,
            )
        ),
        _PERIOD_COLUMNS,
        **{
            f"count_{name}": sum_counts(f"IF({condition}, refund_count, 0)")
            for name, condition in conditions.items()
        },
        **{
            f"value_{name}": total("refund_value", condition)
            for name, condition in conditions.items()
        },
    )


def compute_refund_rates(tickets: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the refund rate of attended tickets for each value of each dimension."""
    keys = ["dimension", "dimension_value"]
    unpivot_expr = explode_rows(
        keys, [[literal(name), f"string({name})"] for name in dimensions]
    )
    counts = aggregate(
        tickets.filter("is_attended")
        .selectExpr("refund_amount_norm", unpivot_expr)
        .filter("dimension_value IS NOT NULL"),
        keys,
        tickets="count(*)",
        refunds="count(refund_amount_norm)",
        refund_value=total("refund_amount_norm"),
    )
    return with_columns(
        counts,
        refund_rate=safe_divide("refunds", "tickets"),
        avg_refund=safe_divide("refund_value", "refunds"),
    )


def cube(refunds: DataFrame) -> DataFrame:
    """Cube refunds by month, reason and agent. Null dimension values become ``unknown`` so subtotals reconcile."""
    dimensions = {"month": "month", "reason": "refund_reason_code", "agent": "agent_id"}
    filled = with_columns(
        refunds,
        **{column: f"coalesce({column}, 'unknown')" for column in dimensions.values()},
    )
    cubed = filled.cube(*dimensions.values()).agg(
        *(expr(f"{sql} AS {name}") for name, sql in COUNT_AND_VALUE.items())
    )
    grouping_labels = ", ".join(
        f"IF({column} IS NULL, NULL, '{name}')" for name, column in dimensions.items()
    )
    return cubed.selectExpr(
        f"coalesce(nullif(concat_ws('+', {grouping_labels}), ''), 'total') AS grouped_by",
        *(f"coalesce({column}, 'ALL') AS {column}" for column in dimensions.values()),
        *COUNT_AND_VALUE,
    )


def volume_trend(tickets: DataFrame) -> DataFrame:
    """Compute ticket volume, refund rate and refund value per month and quarter, excluding undated tickets."""
    monthly = aggregate(
        tickets,
        ["month", "quarter"],
        tickets="count(created_at)",
        attended="count_if(is_attended)",
        attended_refunds="count_if(is_attended AND has_refund)",
        refund_value=total("refund_amount_norm"),
    )
    by_period = aggregate(
        _explode_grains(monthly.filter("tickets > 0")),
        _PERIOD_COLUMNS,
        **{
            name: f"sum({name})" for name in ("tickets", "attended", "attended_refunds")
        },
        refund_rate=safe_divide("sum(attended_refunds)", "sum(attended)"),
        refund_value=total("refund_value"),
    )
    return with_columns(
        by_period, mean_tickets="avg(tickets) OVER (PARTITION BY grain)"
    )


@dataclass(frozen=True)
class RefundFilter:
    """Allowed values for each facet of a refund. An empty list allows all values, including nulls."""

    month: Sequence[str] = ()
    refund_reason_code: Sequence[str] = ()
    agent_team: Sequence[str] = ()
    agent_tier: Sequence[int] = ()
    agent_name: Sequence[str] = ()
    source_system: Sequence[str] = ()
    order_channel: Sequence[str] = ()

    def apply(self, refunds: DataFrame) -> DataFrame:
        """Return the refunds that match every facet filter."""
        conditions = [
            is_in(facet, allowed) for facet, allowed in asdict(self).items() if allowed
        ]
        return refunds.filter(" AND ".join(conditions) or "true")


def list_facet_values(refunds: DataFrame) -> DataFrame:
    """Return the distinct non-null values of each ``RefundFilter`` facet, numbered in display order."""
    unpivot_expr = explode_rows(
        ["facet", "facet_value"],
        [[literal(f.name), f"string({f.name})"] for f in fields(RefundFilter)],
    )
    facet_values = (
        refunds.selectExpr(unpivot_expr).filter("facet_value IS NOT NULL").distinct()
    )
    sort_keys = [
        "IF(facet = 'agent_tier', try_cast(facet_value AS INT), NULL)",
        "facet_value",
    ]
    return add_row_numbers(facet_values, sort_keys, "sort_no", group="facet")


def approximate_quantiles(refunds: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 refund amounts per reason code, by quarter and across ``ALL`` quarters."""
    amounts = refunds.filter("refund_reason_code IS NOT NULL").selectExpr(
        "refund_reason_code",
        "explode(array(quarter, 'ALL')) AS quarter",
        "double(refund_amount_norm) AS amount",
    )
    estimates = aggregate(
        amounts,
        ["refund_reason_code", "quarter"],
        refund_count="count(*)",
        q=f"percentile_approx(amount, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    )
    return estimates.selectExpr(
        "* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def approximate_reach(refunds: DataFrame) -> DataFrame:
    """Estimate distinct refunded customers and orders, merging monthly HyperLogLog sketches for longer periods."""
    id_columns = {"refunded_customers": "customer_id", "refunded_orders": "order_id"}
    # Hash IDs first because the sketch would skip empty strings, which are valid IDs.
    sketches = {
        name: f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_SKETCH_BITS})"
        for name, column in id_columns.items()
    }
    monthly = aggregate(
        refunds, ["month", "quarter"], refund_count="count(*)", **sketches
    )
    return aggregate(
        monthly.selectExpr(
            "*", explode_rows(_PERIOD_COLUMNS, [*_GRAINS, ["'all'", "'all'"]])
        ),
        _PERIOD_COLUMNS,
        refund_count="sum(refund_count)",
        **{name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in id_columns},
    )
