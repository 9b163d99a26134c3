"""Data quality checks for a run. Checks run on actual results, and failures are returned as rows, never raised."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from refundry.functions.sql import (
    TOTAL_TYPE,
    explode_rows,
    is_in,
    literal,
    sum_counts,
    total,
)
from refundry.operators.frames import with_columns, union_by_name, aggregate
from refundry.plans import agents, exceptions, reconciliation
from refundry.plans.summary import GLOBAL_SCOPE, Scope
from refundry.plans.tickets import IS_REPLACED
from refundry.policy import Policy

CHECK_GROUPS = ("key_checks", "tie_out_checks", "domain_checks", "reference_checks")

# Ticket columns required by the tie-out results (TIE_OUT_INPUTS) and by all checks (INPUTS).
TIE_OUT_INPUTS = (*agents.INPUTS, *reconciliation.BRIDGE_INPUTS)
_RULE_INPUTS = (
    *(
        "source_system",
        "scale_divisor",
        "retail_price_inr",
        "replacement_issued",
        "ai_replacement_signal",
    ),
    *(
        "roster_match",
        "order_cust_mismatch",
        "order_sku_mismatch",
        "family",
        "care_plus",
    ),
)
INPUTS = (*TIE_OUT_INPUTS, *_RULE_INPUTS, "ticket_id", "order_id", "order_join")

# Maps each check name to two SQL aggregates: the number of rows examined and the number of violations.
Rules = Mapping[str, tuple[str, str]]

# Tie-out checks that compare the run with the independent recomputation.
RECOMPUTATION_CHECKS = (
    "unique_ids",
    "canon_count",
    "canon_total",
    "raw_total",
    "monthly_totals",
)
_TIE_OUT_CHECKS = (
    *RECOMPUTATION_CHECKS,
    "bridge_closes",
    "reason_value",
    "agent_month_value",
    "agent_month_count",
)
_TOLERANCE = "0.01BD"


def _build_rule_measures(rules: Rules) -> dict[str, str]:
    suffixes = ("examined", "violations")
    return {
        f"{name}_{suffix}": sql
        for name, rule in rules.items()
        for suffix, sql in zip(suffixes, rule, strict=True)
    }


def build_check_results(
    measures: DataFrame, check_names: Iterable[str], scope: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Unpivot the examined and violation counts in ``measures`` into one row per check, with a ``passed`` flag."""
    rows = [
        [literal(name), f"bigint({name}_examined)", f"bigint({name}_violations)"]
        for name in check_names
    ]
    counts = measures.selectExpr(
        *scope.keys, explode_rows(["check_name", "examined", "violations"], rows)
    )
    return counts.selectExpr("*", "violations = 0 AS passed")


def _evaluate_rules(
    df: DataFrame, rules: Rules, scope: Scope = GLOBAL_SCOPE
) -> DataFrame:
    return build_check_results(
        aggregate(df, scope.keys, **_build_rule_measures(rules)), rules, scope
    )


def _build_row_rule(violation: str, among: str = "true") -> tuple[str, str]:
    return f"count_if({among})", f"count_if(({among}) AND ({violation}))"


def run_key_checks(
    export: DataFrame,
    kept: DataFrame,
    dropped: DataFrame,
    cases: DataFrame,
    policy: Policy,
    scope: Scope = GLOBAL_SCOPE,
) -> DataFrame:
    """Check that deduplication accounts for every row, drops only legacy duplicates and leaves unique ids."""
    ticket_keys = [*scope.keys, "ticket_id"]
    occurrences = union_by_name(
        kept.selectExpr(*ticket_keys, "true AS kept"),
        dropped.selectExpr(
            *ticket_keys,
            f"source_system = {literal(policy.legacy_source)} AS dropped_legacy",
        ),
        cases.selectExpr(*ticket_keys, "true AS flagged"),
    )
    counts_by_id = aggregate(
        occurrences,
        ticket_keys,
        kept="count(kept)",
        dropped="count(dropped_legacy)",
        dropped_others="count_if(NOT dropped_legacy)",
        flagged="count(flagged)",
    )
    return _evaluate_rules(
        union_by_name(
            counts_by_id,
            aggregate(export, scope.keys, exported="count(*)"),
            scope.each(export.sparkSession),
        ),
        {
            "rows_add_up": (
                sum_counts("exported"),
                f"abs({sum_counts('exported')} - {sum_counts('kept + dropped')})",
            ),
            "kept_ids_unique": (
                sum_counts("kept"),
                f"{sum_counts('kept')} - count_if(kept > 0)",
            ),
            "dropped_ids_kept": (
                sum_counts("dropped"),
                sum_counts("IF(kept = 0, dropped, 0)"),
            ),
            "dropped_all_legacy": (sum_counts("dropped"), sum_counts("dropped_others")),
            "exception_ids_unique": (
                sum_counts("flagged"),
                f"{sum_counts('flagged')} - count_if(flagged > 0)",
            ),
        },
        scope,
    )


def domain_rules(policy: Policy) -> Rules:
    """Build the rules that validate refund amounts and reason codes against the policy."""
    has_code = "refund_reason_code IS NOT NULL"
    expected_divisor = f"""CASE source_system WHEN {literal(policy.legacy_source)} THEN {literal(policy.legacy_divisor)}
                                              WHEN {literal(policy.preferred_source)} THEN 1 END"""
    too_large = f"refund_amount_norm > {literal(policy.plausible_price_multiple)} * retail_price_inr"
    return {
        "amount_code_together": _build_row_rule(
            f"(refund_amount_raw IS NOT NULL) != ({has_code})"
        ),
        "code_needs_refund": _build_row_rule(f"{has_code} AND NOT has_refund"),
        "code_in_list": _build_row_rule(
            f"{has_code} AND NOT {is_in('refund_reason_code', policy.reason_codes)}"
        ),
        "divisor_fits_source": _build_row_rule(f"scale_divisor != {expected_divisor}"),
        "amount_positive": _build_row_rule(
            "refund_amount_norm <= 0", among="has_refund"
        ),
        "amount_plausible": _build_row_rule(too_large, among="has_refund"),
        "confirmed_consistent": _build_row_rule(
            f"refund_amount_norm <= 0 OR NOT {IS_REPLACED}",
            among=f"has_refund AND {exceptions.SINGLE_TICKET_GRADE} = 'confirmed'",
        ),
    }


# Referential integrity: each ticket's agent, order, product and customer must resolve and be consistent with it.
LOOKUP_RULES = {
    "agent_in_window": _build_row_rule("roster_match != 'in_window'"),
    "order_customer_agrees": _build_row_rule("order_cust_mismatch"),
    "order_sku_agrees": _build_row_rule("order_sku_mismatch"),
    "product_found": _build_row_rule("family IS NULL"),
    "customer_found": _build_row_rule("care_plus IS NULL"),
}


def domain_checks(tickets: DataFrame, policy: Policy) -> DataFrame:
    """Evaluate only ``domain_rules``. ``tickets`` must include the retail price and replacement signal."""
    return _evaluate_rules(tickets, domain_rules(policy))


def run_lookup_checks(canonical_tickets: DataFrame) -> DataFrame:
    """Evaluate only ``LOOKUP_RULES``."""
    return _evaluate_rules(canonical_tickets, LOOKUP_RULES)


def ticket_measures(
    policy: Policy, columns: Collection[str] = INPUTS
) -> dict[str, str]:
    """Return the ticket aggregates for the checks: three totals, plus both rule sets if ``columns`` has their inputs."""
    totals = {
        "ids": "count(*)",
        "refunds": "count_if(has_refund)",
        "value": total("refund_amount_norm"),
    }
    return totals | (
        _build_rule_measures({**domain_rules(policy), **LOOKUP_RULES})
        if set(_RULE_INPUTS) <= set(columns)
        else {}
    )


def tie_out_checks(
    *,
    measures: DataFrame,
    kept: DataFrame,
    dropped: DataFrame,
    independent: DataFrame,
    bridge: DataFrame,
    periods: DataFrame,
    reasons: DataFrame,
    agent_months: DataFrame,
    scope: Scope = GLOBAL_SCOPE,
) -> DataFrame:
    """Reconcile the run with the independent recomputation, and the reports with the overall totals.

    ``measures`` holds the ``ticket_measures``. Each result contributes to the left and right sides of its checks,
    and a single aggregation sums the contributions. ``independent`` is read twice.
    """

    def build_contributions(df: DataFrame, **checks: tuple[str, str]) -> DataFrame:
        rows = [
            [literal(name), *(f"CAST({side} AS {TOTAL_TYPE})" for side in sides)]
            for name, sides in checks.items()
        ]
        return df.selectExpr(
            *scope.keys, explode_rows(["check_name", "left_part", "right_part"], rows)
        )

    period_keys = [*scope.keys, "period"]
    monthly_comparison = aggregate(
        union_by_name(
            periods.filter("grain = 'month'").selectExpr(
                *period_keys, "refund_value AS ours"
            ),
            independent.filter("measure = 'month_total'").selectExpr(
                *period_keys, "value AS theirs"
            ),
        ),
        period_keys,
        agrees=f"abs(sum(ours) - sum(theirs)) < {_TOLERANCE}",
    )
    ticket_contributions = {
        **dict.fromkeys(_TIE_OUT_CHECKS, ("0", "0")),
        "unique_ids": ("ids", "0"),
        "canon_count": ("refunds", "0"),
        "canon_total": ("value", "0"),
        "reason_value": ("0", "value"),
        "agent_month_value": ("0", "value"),
        "agent_month_count": ("0", "refunds"),
    }
    recomputed = independent.filter(is_in("measure", RECOMPUTATION_CHECKS))
    contributions = union_by_name(
        build_contributions(measures, **ticket_contributions),
        recomputed.selectExpr(
            *scope.keys, "measure AS check_name", "value AS right_part"
        ),
        build_contributions(
            monthly_comparison, monthly_totals=("1", "IF(agrees, 1, 0)")
        ),
        build_contributions(
            bridge.filter("quarter = 'TOTAL'"), raw_total=("raw_export_inr", "0")
        ),
        build_contributions(
            reconciliation.check_bridge_closes(bridge, kept, dropped, scope),
            bridge_closes=("1", "IF(closes, 1, 0)"),
        ),
        build_contributions(reasons, reason_value=("refund_value", "0")),
        build_contributions(
            agent_months,
            agent_month_value=("refund_value", "0"),
            agent_month_count=("refund_count", "0"),
        ),
    )
    sum_exprs = {"left_value": total("left_part"), "right_value": total("right_part")}
    sides = aggregate(contributions, [*scope.keys, "check_name"], **sum_exprs)
    return with_columns(sides, passed=f"abs(left_value - right_value) < {_TOLERANCE}")


def combine_check_results(
    groups: Mapping[str, DataFrame], scope: Scope = GLOBAL_SCOPE
) -> DataFrame:
    """Union the results of all check groups, adding a ``detail`` message to each check."""
    violation_detail = "format_string('%d of %d rows violate it', violations, examined)"
    comparison_detail = (
        "concat(left_value, IF(passed, ' equals ', ' differs from '), right_value)"
    )
    combined = union_by_name(
        *(
            checks.selectExpr(
                *scope.keys,
                "check_name",
                f"{literal(group)} AS check_group",
                "passed",
                f"{violation_detail if 'violations' in checks.columns else comparison_detail} AS detail",
            )
            for group, checks in groups.items()
        )
    )
    return combined if scope.keys else combined.coalesce(1)
