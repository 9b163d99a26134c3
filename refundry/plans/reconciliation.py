"""Reconcile raw export refund totals to canonical totals: duplicates, mixed units and late-arriving rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from refundry.functions.parsing import quarter_label
from refundry.functions.sql import (
    TOTAL_TYPE,
    explode_rows,
    literal,
    recode,
    sum_counts,
    total,
)
from refundry.operators.frames import with_columns, union_by_name, aggregate
from refundry.plans import tickets as ticket_plans
from refundry.plans.summary import GLOBAL_SCOPE, Scope, with_measures
from refundry.policy import Policy

# Ticket columns required by the bridge and the ledger.
BRIDGE_INPUTS = ("quarter", "has_refund", "refund_amount_raw", "refund_amount_norm")
LEDGER_INPUTS = (
    *BRIDGE_INPUTS,
    "source_system",
    "month",
    "refund_reason_code",
    "agent_id",
)

AGENT_SECTION = "G_agent_canonical"

# Ledger sections that break down the canonical total, keyed by grouping column.
_SECTION_BY_DIMENSION = {
    "source_system": "C_source_system_canonical",
    "month": "D_monthly_canonical",
    "quarter": "E_quarterly_canonical",
    "refund_reason_code": "F_reason_canonical",
    "agent_id": AGENT_SECTION,
}

# The steps of the bridge, in order.
STEP_NOTES = {
    "raw": "All exported amounts as they stand, paise and rupees mixed.",
    "duplicates": "Copies of tickets that deduplication dropped, in their own units.",
    "deduplicated": "One line per ticket, units still mixed.",
    "scaling": "Effect of converting the remaining legacy amounts to rupees.",
    "canonical": "One line per ticket, in rupees: the figure to report.",
}


def _cast_money(expression: str) -> str:
    return f"CAST({expression} AS {TOTAL_TYPE})"


def sum_export_lines(lines: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Sum all cleaned export lines by each line's own quarter, giving the bridge's pre-deduplication totals."""
    return aggregate(
        lines,
        [*scope.keys, "quarter"],
        all_rows="count(refund_amount_raw)",
        all_raw="sum(refund_amount_raw)",
        all_rupees="sum(refund_amount_norm)",
    )


def sum_by_quarter(
    export_sums: DataFrame, tickets: DataFrame, scope: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Combine ``sum_export_lines`` output with deduplicated ticket totals to form the bridge input.

    Returns one row per quarter with an export line, plus a ``TOTAL`` row. Dropped duplicates are derived as the
    difference between the two sets of totals, which avoids ranking the full export.
    """
    ticket_sums = aggregate(
        with_measures(tickets),
        [*scope.keys, "quarter"],
        kept_rows="sum(refunds)",
        kept_raw="sum(refund_amount_raw)",
        kept_rupees="sum(refund_amount_norm)",
        kept_scaling="sum(refund_amount_norm - refund_amount_raw)",
    )
    exploded = union_by_name(export_sums, ticket_sums).selectExpr(
        "* EXCEPT (quarter)", "explode(array(quarter, 'TOTAL')) AS quarter"
    )
    return aggregate(
        union_by_name(
            exploded, scope.each(export_sums.sparkSession, quarter="'TOTAL'")
        ),
        [*scope.keys, "quarter"],
        **{name: sum_counts(name) for name in ("all_rows", "kept_rows")},
        **{
            name: total(name)
            for name in (
                "all_raw",
                "all_rupees",
                "kept_raw",
                "kept_rupees",
                "kept_scaling",
            )
        },
    )


def build_bridge(sums: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Bridge raw to canonical totals via duplicate and scaling adjustments, with a check column that must be zero."""
    steps = sums.selectExpr(
        *scope.keys,
        "quarter",
        "all_rows AS raw_refund_rows",
        "all_raw AS raw_export_inr",
        "all_rows - kept_rows AS duplicate_refund_rows_removed",
        f"{_cast_money('kept_raw - all_raw')} AS less_reimport_duplicates_inr",
        "kept_raw AS after_dedupe_inr",
        "kept_scaling AS less_legacy_paise_scaling_inr",
        "kept_rows AS canonical_refund_rows",
        "kept_rupees AS canonical_inr",
    )
    residual = "raw_export_inr + less_reimport_duplicates_inr + less_legacy_paise_scaling_inr - canonical_inr"
    return with_columns(steps, bridge_check_inr=_cast_money(residual))


def sum_dropped_lines(
    dropped_lines: DataFrame, scope: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Sum the raw amounts of dropped duplicate lines by quarter."""
    quarter = f"{quarter_label('created_at')} AS quarter"
    return aggregate(
        dropped_lines,
        [*scope.keys, quarter],
        refund_amount_raw="sum(refund_amount_raw)",
    )


def check_bridge_closes(
    bridge: DataFrame,
    tickets: DataFrame,
    dropped_sums: DataFrame,
    scope: Scope = GLOBAL_SCOPE,
) -> DataFrame:
    """Check per quarter that the bridge reconciles with the deduplicated tickets and ``sum_dropped_lines`` output."""
    combined = union_by_name(
        bridge.filter("quarter != 'TOTAL'"),
        tickets.selectExpr(
            *scope.keys, "quarter", "refund_amount_raw", "refund_amount_norm"
        ),
        dropped_sums,
    )
    checks = (
        f"{total('raw_export_inr')} = {total('refund_amount_raw')}",
        f"{total('canonical_inr')} = {total('refund_amount_norm')}",
        f"{total('abs(bridge_check_inr)')} = 0",
    )
    return aggregate(combined, [*scope.keys, "quarter"], closes=" AND ".join(checks))


def build_waterfall(sums: DataFrame) -> DataFrame:
    """Build a four-step waterfall for both orderings of the bridge adjustments."""
    steps_by_order = {
        "dedupe_first": {
            "raw": "all_raw",
            "duplicates": "kept_raw",
            "scaling": "kept_rupees",
        },
        "scale_first": {
            "raw": "all_raw",
            "scaling": "all_rupees",
            "duplicates": "kept_rupees",
        },
    }
    rows = []
    for order, steps in steps_by_order.items():
        previous = "0"
        for step_no, (step, balance) in enumerate(steps.items(), start=1):
            rows.append(
                [
                    literal(order),
                    str(step_no),
                    literal(step),
                    _cast_money(f"{balance} - {previous}"),
                    balance,
                ]
            )
            previous = balance
        rows.append([literal(order), "4", "'canonical'", "kept_rupees", "kept_rupees"])
    return sums.selectExpr(
        "quarter",
        explode_rows(
            ["step_order", "step_no", "step", "value_inr", "running_inr"], rows
        ),
    )


def build_ledger(sums: DataFrame, tickets: DataFrame) -> DataFrame:
    """Combine the overall and quarterly bridges with canonical totals by source, period, reason and agent."""
    return _bridge_entries(sums).unionByName(_dimension_entries(tickets))


def _bridge_entries(sums: DataFrame) -> DataFrame:
    steps = [
        ["'raw'", "all_rows", "all_raw"],
        ["'duplicates'", "kept_rows - all_rows", _cast_money("kept_raw - all_raw")],
        ["'deduplicated'", "kept_rows", "kept_raw"],
        ["'scaling'", "0L", "kept_scaling"],
        ["'canonical'", "kept_rows", "kept_rupees"],
    ]
    columns = ["item", "refund_count", "refund_value_inr"]
    entries = sums.selectExpr("quarter", explode_rows(columns, steps)).filter(
        "quarter = 'TOTAL' OR item != 'deduplicated'"
    )
    return entries.selectExpr(
        "IF(quarter = 'TOTAL', 'A_total_bridge', 'B_quarterly_bridge') AS section",
        "IF(quarter = 'TOTAL', 'all', quarter) AS period",
        *columns,
        f"{recode('item', STEP_NOTES)} AS note",
    )


def _dimension_entries(tickets: DataFrame) -> DataFrame:
    """Build ledger entries per dimension. Only sources and periods are listed when they have no refunds."""
    labels = explode_rows(
        ["split", "label"],
        [[literal(column), column] for column in _SECTION_BY_DIMENSION],
    )
    unpivoted = (
        with_measures(tickets)
        .selectExpr("refunds", "refund_amount_norm", labels)
        .filter("label IS NOT NULL")
    )
    measures = {
        "refund_count": sum_counts("refunds"),
        "refund_value_inr": total("refund_amount_norm"),
    }
    groups = aggregate(unpivoted, ["split", "label"], **measures)
    is_period = "split IN ('month', 'quarter')"
    return groups.filter(
        f"{is_period} OR split = 'source_system' OR refund_count > 0"
    ).selectExpr(
        f"{recode('split', _SECTION_BY_DIMENSION)} AS section",
        f"IF({is_period}, label, 'all') AS period",
        f"IF({is_period}, 'all reasons', label) AS item",
        *measures,
        "'Part of the canonical total, in rupees.' AS note",
    )


def source_split(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Summarise raw and canonical row counts and refund amounts per source system."""
    combined = union_by_name(
        lines.selectExpr(
            "source_system", "true AS exported", "refund_amount_raw AS raw"
        ),
        refunds.selectExpr("source_system", "refund_amount_norm AS canonical"),
    )
    return aggregate(
        combined,
        ["source_system"],
        export_rows="count(exported)",
        refund_rows="count(raw)",
        raw_value=total("raw"),
        refund_rows_canonical="count(canonical)",
        canonical_value=total("canonical"),
    )


def build_restatement(
    export: DataFrame, reported_at: datetime, policy: Policy
) -> DataFrame:
    """Compare monthly totals as of ``reported_at`` with current totals and break down the difference.

    A change is *late* when the ticket had not been exported yet, and *revised* when a higher-priority duplicate
    changed its amount or month.
    """
    before_cutoff = f"exported_at < {literal(reported_at)}"
    core = export.selectExpr(*ticket_plans.CORE_COLUMNS, "exported_at")
    reported = ticket_plans.refunds(core.filter(before_cutoff), policy)
    current = ticket_plans.deduplicate_tickets(
        core, policy, was_known=f"max({before_cutoff})"
    ).filter("has_refund")
    combined = union_by_name(
        reported.selectExpr("month", "refund_amount_norm AS reported"),
        current.selectExpr(
            "month",
            "refund_amount_norm AS current",
            "IF(was_known, NULL, refund_amount_norm) AS late",
        ),
    )
    measures = {}
    for column in ("reported", "current", "late"):
        measures |= {
            f"{column}_count": f"count({column})",
            f"{column}_value": total(column),
        }
    last_month = (reported_at - timedelta(microseconds=1)).isoformat()[:7]
    monthly = aggregate(combined, ["month"], **measures).filter(
        f"month != 'unknown' AND month <= {literal(last_month)}"
    )
    return with_columns(
        monthly,
        revised_value=_cast_money("current_value - reported_value - late_value"),
    )
