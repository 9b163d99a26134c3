"""The business case for ending double remedies: current run-rate cost, potential savings and review workload."""

from __future__ import annotations

from pyspark.sql import DataFrame

from refundry.functions.sql import (
    explode_rows,
    is_in,
    literal,
    percent,
    safe_divide,
    sum_counts,
    total,
)
from refundry.operators.frames import with_columns, merge_single_rows, aggregate
from refundry.plans.exceptions import replacement_cost
from refundry.plans.summary import with_measures
from refundry.policy import Policy

# Ticket columns required by the business case.
INPUTS = (
    "quarter",
    "has_refund",
    "refund_amount_norm",
    "replacement_issued",
    "ai_replacement_signal",
    "unit_cost_inr",
)

ASSUMPTION = "PLANNING ASSUMPTION"
AVOIDABLE_COST = "avoidable_replacement_cost_per_quarter_inr"


def _filter_run_rate_quarters(df: DataFrame, policy: Policy) -> DataFrame:
    return df.filter(is_in("quarter", policy.run_rate_quarters))


def business_case(classified_df: DataFrame, policy: Policy) -> DataFrame:
    """Summarise the run-rate quarters in one row. Savings cover confirmed cases; likely cases are reported separately."""

    def count_refunds(condition: str = "true") -> str:
        return sum_counts(f"IF({condition}, refunds, 0)")

    num_quarters = str(len(policy.run_rate_quarters))
    cost = f"{replacement_cost(policy)} * CAST(refunds AS DECIMAL(18,0))"
    is_confirmed = "exception_class = 'confirmed'"
    current_rate = safe_divide(count_refunds(is_confirmed), count_refunds())
    target_rate = literal(float(policy.target_rate))
    confirmed_cost = safe_divide(total(cost, is_confirmed), num_quarters)
    return aggregate(
        _filter_run_rate_quarters(with_measures(classified_df), policy),
        refund_tickets=count_refunds(),
        confirmed_tickets=count_refunds(is_confirmed),
        refund_tickets_per_quarter=safe_divide(count_refunds(), num_quarters),
        refund_value_per_quarter=safe_divide(total("refund_amount_norm"), num_quarters),
        current_rate=current_rate,
        target_rate=target_rate,
        confirmed_replacement_cost_per_quarter=confirmed_cost,
        avoidable_per_quarter=f"{confirmed_cost} * (1 - {safe_divide(target_rate, current_rate)})",
        likely_cost_per_quarter=safe_divide(
            total(cost, "exception_class = 'likely'"), num_quarters
        ),
        avg_replacement_cost_confirmed=safe_divide(
            total(cost, is_confirmed),
            count_refunds(f"{is_confirmed} AND {cost} IS NOT NULL"),
        ),
    )


def with_run_rate_quarters(business_case_df: DataFrame, policy: Policy) -> DataFrame:
    """Add a ``quarters`` array listing the quarters that the business case covers."""
    return with_columns(
        business_case_df,
        quarters=f"array({', '.join(map(literal, policy.run_rate_quarters))})",
    )


def build_sensitivity_table(business_case_df: DataFrame, policy: Policy) -> DataFrame:
    """Build one row for the observed rate and one per planning scenario. Rates above the current rate save nothing."""
    observed_cases = safe_divide(
        "confirmed_tickets", str(len(policy.run_rate_quarters))
    )
    rows = [
        ["'Current (observed)'", "'FACT'", "current_rate", observed_cases, "0D", "0D"]
    ]
    for rate in policy.scenario_rates:
        name = f"Residual {rate * 100:g}%" + (
            " (illustrative target)" if rate == policy.target_rate else ""
        )
        assumed_rate = literal(float(rate))
        effective_rate = (
            f"IF({assumed_rate} < current_rate, {assumed_rate}, current_rate)"
        )
        rows.append(
            [
                literal(name),
                literal(ASSUMPTION),
                assumed_rate,
                f"refund_tickets_per_quarter * {effective_rate}",
                f"refund_tickets_per_quarter * (current_rate - {effective_rate})",
                f"confirmed_replacement_cost_per_quarter * (1 - {safe_divide(effective_rate, 'current_rate')})",
            ]
        )
    metric_cols = [
        "residual_rate",
        "confirmed_tickets_per_quarter",
        "avoided_tickets_per_quarter",
        AVOIDABLE_COST,
    ]
    scenarios = business_case_df.selectExpr(
        explode_rows(["scenario", "basis", *metric_cols], rows),
        "refund_value_per_quarter",
    )
    avoidable_pct = percent(AVOIDABLE_COST, "refund_value_per_quarter")
    return with_columns(scenarios, pct_of_quarterly_refund_value=avoidable_pct).drop(
        "refund_value_per_quarter"
    )


def review_workload(
    tickets: DataFrame, classified_df: DataFrame, policy: Policy
) -> DataFrame:
    """Apply the run-rate quarters' share of flagged tickets to the planned monthly volume. Returns one row."""
    counts = merge_single_rows(
        aggregate(
            _filter_run_rate_quarters(tickets, policy),
            tickets="count(*)",
            refunds="count_if(has_refund)",
        ),
        aggregate(
            _filter_run_rate_quarters(classified_df, policy),
            flagged="count_if(case_no > 0)",
        ),
    )
    monthly_volume = literal(float(policy.tickets_per_week * policy.weeks_per_month))
    flagged_share = safe_divide("flagged", "tickets")
    review_hours = (
        f"{monthly_volume} * {flagged_share} * {literal(policy.minutes_per_case)} / 60"
    )
    return with_columns(
        counts,
        flagged_share=flagged_share,
        refunds_per_month=f"{monthly_volume} * {safe_divide('refunds', 'tickets')}",
        cases_per_month=f"{monthly_volume} * {flagged_share}",
        hours_per_month=review_hours,
        cost_per_month_inr=f"{review_hours} * {literal(policy.review_cost_per_hour)}",
    )
