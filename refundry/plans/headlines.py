"""Headline metrics, each derived from a final report so that it can be traced back to that report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from refundry.functions.sql import (
    explode_rows,
    is_in,
    literal,
    safe_divide,
    sum_counts,
    total,
)
from refundry.operators.frames import (
    constant_rows,
    with_columns,
    merge_single_rows,
    union_by_name,
    aggregate,
)
from refundry.plans.business import ASSUMPTION, AVOIDABLE_COST
from refundry.plans.checks import RECOMPUTATION_CHECKS
from refundry.plans.exceptions import class_counts
from refundry.policy import Policy

_IS_CALENDAR_QUARTER = "quarter NOT IN ('TOTAL', 'unknown')"


def _total_row_value(column: str) -> str:
    return f"max({column}) FILTER (WHERE quarter = 'TOTAL')"


def _summarise_bridge(
    bridge: DataFrame, quarter_filter: str, **extra_aggs: str
) -> DataFrame:
    return aggregate(
        bridge,
        raw_total=_total_row_value("raw_export_inr"),
        canonical_total=_total_row_value("canonical_inr"),
        refund_count=_total_row_value("canonical_refund_rows"),
        **extra_aggs,
        quarters=f"count_if({quarter_filter})",
        quarterly_average=safe_divide(
            _total_row_value("canonical_inr"), f"count_if({quarter_filter})"
        ),
        latest_quarter=f"max(quarter) FILTER (WHERE {quarter_filter})",
        latest_quarter_value=f"max_by(canonical_inr, quarter) FILTER (WHERE {quarter_filter})",
    )


def board_pack(
    *,
    bridge: DataFrame,
    graded: DataFrame,
    catchall: DataFrame,
    case: DataFrame,
    scenarios: DataFrame,
    checks: DataFrame,
) -> DataFrame:
    """Return a single-row summary of refund totals, control issues, avoidable cost and reconciliation status."""
    return merge_single_rows(
        _summarise_bridge(
            bridge, f"{_IS_CALENDAR_QUARTER} AND canonical_refund_rows > 0"
        ),
        aggregate(graded, **class_counts(), flagged="count_if(case_no > 0)"),
        catchall.select("gw_over_cap", "gw_over_cap_value"),
        case.select("current_rate", "avoidable_per_quarter"),
        aggregate(
            scenarios.filter(f"basis = {literal(ASSUMPTION)}"),
            avoidable_low=f"min({AVOIDABLE_COST})",
            avoidable_high=f"max({AVOIDABLE_COST})",
        ),
        aggregate(
            checks, checks_passed="count_if(passed)", reconciled="bool_and(passed)"
        ),
    )


def public_headlines(
    *,
    bridge: DataFrame,
    reasons: DataFrame,
    agents: DataFrame,
    scenarios: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Return a single-row summary of the four published aggregates, which contain no ticket-level data."""
    target_filter = f"basis = {literal(ASSUMPTION)} AND residual_rate = {literal(float(policy.target_rate))}"
    return merge_single_rows(
        _summarise_bridge(
            bridge,
            _IS_CALENDAR_QUARTER,
            bridge_check_inr=_total_row_value("bridge_check_inr"),
        ),
        reasons.filter(
            f"refund_reason_code = {literal(policy.catchall_code)}"
        ).selectExpr(
            "refund_count AS gw_refunds",
            "refund_value AS gw_value",
            "pct_of_value AS gw_pct_of_value",
        ),
        aggregate(
            agents,
            teams="count(DISTINCT team)",
            outliers="count_if(outside_normal_range_for_team)",
        ),
        scenarios.filter(target_filter).selectExpr(
            f"{AVOIDABLE_COST} AS avoidable_at_target"
        ),
    )


def reason_rollup(reasons: DataFrame) -> DataFrame:
    """Roll up the reason summary per code and for ``All``. Medians cannot be aggregated across codes."""
    keys = ["choice", "is_all"]
    exploded = reasons.selectExpr(
        "*", explode_rows(keys, [["refund_reason_code", "false"], ["'All'", "true"]])
    )
    return aggregate(
        union_by_name(
            exploded, constant_rows(reasons.sparkSession, keys, [["All", True]])
        ),
        keys,
        refund_count=sum_counts("refund_count"),
        refund_value=total("refund_value"),
        pct_of_value=sum_counts("pct_of_value"),
        average_refund=f"coalesce({safe_divide('sum(refund_value)', 'sum(refund_count)')}, 0D)",
        median_refund="IF(count(refund_count) = 1, max(median_refund), NULL)",
    )


def combine_validation_metrics(
    *,
    checks: DataFrame,
    unit_evidence: DataFrame,
    samples: DataFrame,
    sheets: DataFrame,
) -> DataFrame:
    """Union all validation metrics in long format. Validation types test different things, so they are not pooled."""
    tagged = with_columns(
        checks,
        kind=f"IF({is_in('check_name', RECOMPUTATION_CHECKS)}, 'recomputation', 'structural')",
    )
    check_counts = aggregate(
        tagged, ["kind"], checks="count(*)", failing="count_if(NOT passed)"
    )
    return union_by_name(
        _unpivot_metrics(check_counts, "kind", "'all'", ["checks", "failing"]),
        _unpivot_metrics(
            unit_evidence, "'unit_evidence'", "'all'", unit_evidence.columns
        ),
        _unpivot_metrics(
            samples,
            "'samples'",
            "sample_name",
            ["n", "tp", "fp", "fn", "tn", "precision", "recall"],
        ),
        _unpivot_metrics(
            sheets,
            "'review'",
            "sheet_id",
            ["reviewed", "correct", "accuracy", "ci_low", "ci_high", "fp", "fn"],
        ),
    )


def _unpivot_metrics(
    df: DataFrame, section_expr: str, subject_expr: str, metrics: Sequence[str]
) -> DataFrame:
    unpivot_expr = explode_rows(
        ["metric", "value"], [[literal(name), f"double(`{name}`)"] for name in metrics]
    )
    return df.selectExpr(
        f"{section_expr} AS section", f"string({subject_expr}) AS subject", unpivot_expr
    )
