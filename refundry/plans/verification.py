"""Reconcile the stored outputs of an audit against the raw export and each other."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from refundry.functions.sql import TOTAL_TYPE, literal, total
from refundry.operators.frames import (
    with_columns,
    merge_single_rows,
    union_by_name,
    aggregate,
)
from refundry.sources.outputs import PRIVATE, PROCESSED

# The aggregate expression for each output's monetary total, where it has one.
_STORED_VALUES = {
    **dict.fromkeys(
        ("canonical_tickets", "exception_register"), total("refund_amount_norm")
    ),
    **dict.fromkeys(
        ("agent_monthly", "agent_totals", "reason_summary"), total("refund_value")
    ),
    "dropped_duplicates": total("refund_amount_raw"),
    "reconciliation_ledger": total(
        "refund_value_inr", "section = 'A_total_bridge' AND item = 'canonical'"
    ),
    "quarterly_bridge": total("canonical_inr", "quarter = 'TOTAL'"),
}


def reconcile_outputs(
    outputs: Mapping[tuple[str, str], DataFrame],
    independent_totals: DataFrame,
    checks: DataFrame,
) -> DataFrame:
    """Return each output's row count, stored total, expected total, and whether the totals match.

    Most outputs must match the canonical total recomputed from the raw text. The dropped duplicates must sum to
    the raw total minus that of the retained lines, and a register must match the stored tickets that it lists.
    """
    canonical = outputs[PROCESSED, "canonical_tickets"]
    register_tickets = canonical.filter("refund_amount_norm IS NOT NULL").join(
        outputs[PRIVATE, "exception_register"], "ticket_id", "left_semi"
    )
    recomputed = {
        name: total("value", f"measure = '{name}'")
        for name in ("canon_total", "raw_total")
    }
    control_totals = merge_single_rows(
        aggregate(independent_totals, **recomputed),
        aggregate(canonical, kept_raw=total("refund_amount_raw")),
        aggregate(register_tickets, listed_value=total("refund_amount_norm")),
        aggregate(checks, checks_passed="count_if(passed)"),
    )
    output_totals = union_by_name(
        *(
            aggregate(
                df,
                tier=literal(tier),
                result_name=literal(name),
                stored_rows="count(*)",
                stored_value=_STORED_VALUES.get(name, f"CAST(NULL AS {TOTAL_TYPE})"),
            )
            for (tier, name), df in outputs.items()
        )
    )
    expected = f"""CAST(CASE WHEN stored_value IS NULL THEN NULL
                             WHEN result_name = 'dropped_duplicates' THEN anchor.raw_total - anchor.kept_raw
                             WHEN result_name = 'exception_register' THEN anchor.listed_value
                             ELSE anchor.canon_total END AS {TOTAL_TYPE})"""
    comparison = with_columns(
        output_totals.withColumn(
            "anchor", control_totals.selectExpr("struct(*)").scalar()
        ),
        expected_value=expected,
    )
    return comparison.selectExpr(
        "* EXCEPT (anchor)",
        "stored_value = expected_value AS ties_out",
        "anchor.checks_passed",
    )
