"""Refunds by agent and team. Teams handle different work, so agents are only compared within their own team.

Every ticket counts in exactly one row: an agent who changes team, tier or site gets separate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from refundry.functions.sql import all_not_null, literal, safe_divide, sum_counts, total
from refundry.functions.stats import proportion_z
from refundry.operators.frames import with_columns, aggregate, with_grand_totals
from refundry.operators.joins import lookup_join
from refundry.operators.margins import fit_rates
from refundry.operators.ranking import add_row_numbers
from refundry.plans.refunds import AVERAGE_REFUND
from refundry.plans.summary import GLOBAL_SCOPE, Scope, with_measures, choose_store
from refundry.policy import Policy
from refundry.sources.scratch import materialise

# Ticket columns required by ``summarise_monthly`` and ``compare_to_team``.
INPUTS = (
    "agent_id",
    "agent_name",
    "agent_team",
    "agent_tier",
    "agent_site",
    "month",
    "is_attended",
    "has_refund",
    "refund_amount_norm",
    "refund_reason_code",
)

_ASSIGNMENT_COLUMNS = ["agent_id", "agent_name", "team", "tier", "site"]
_WORKLOAD_MEASURES = {
    "attended": sum_counts("attended"),
    "refund_count": sum_counts("refunds"),
    "refund_value": total("refund_amount_norm"),
    "refund_attended": sum_counts("attended_refunds"),
}


def _filter_fully_assigned(tickets: DataFrame) -> DataFrame:
    renamed = with_measures(tickets).withColumnsRenamed(
        {"agent_team": "team", "agent_tier": "tier", "agent_site": "site"}
    )
    return renamed.filter(all_not_null(_ASSIGNMENT_COLUMNS))


def summarise_monthly(tickets: DataFrame, scope: Scope = GLOBAL_SCOPE) -> DataFrame:
    """Summarise workload, refunds, rates and the top reason code by month and assignment. Ties use the lowest code."""
    grain = [*scope.keys, "month", *_ASSIGNMENT_COLUMNS]
    top_reason = "min(struct(-refund_count, refund_reason_code AS code))"
    counts = aggregate(
        aggregate(
            _filter_fully_assigned(tickets),
            [*grain, "refund_reason_code"],
            **_WORKLOAD_MEASURES,
        ),
        grain,
        resolved_ticket_count=sum_counts("attended"),
        refund_count=sum_counts("refund_count"),
        refund_value=total("refund_value"),
        refund_count_attended=sum_counts("refund_attended"),
        top_reason_code=f"({top_reason} FILTER (WHERE refund_count > 0 AND refund_reason_code IS NOT NULL)).code",
    )
    return with_columns(
        counts,
        refund_rate=safe_divide("refund_count_attended", "resolved_ticket_count"),
        refund_value_per_resolved_ticket=safe_divide(
            "refund_value", "resolved_ticket_count"
        ),
        average_refund=AVERAGE_REFUND,
    )


def compare_to_team(tickets: DataFrame, policy: Policy) -> DataFrame:
    """Compute each assignment's refund rate and its z-score against the team's pooled rate."""
    agent_totals = choose_store(tickets)(
        aggregate(
            _filter_fully_assigned(tickets), _ASSIGNMENT_COLUMNS, **_WORKLOAD_MEASURES
        )
    )
    agent_rates = with_columns(
        agent_totals,
        refund_rate=safe_divide("refund_attended", "attended"),
        avg_refund=AVERAGE_REFUND,
        value_per_ticket=safe_divide("refund_value", "attended"),
    )
    team_totals = aggregate(
        agent_totals,
        ["team"],
        team_att="sum(attended)",
        team_ref="sum(refund_attended)",
    )
    z_score = proportion_z("refund_rate", "team_rate", "attended")
    return with_columns(
        lookup_join(
            agent_rates,
            with_columns(team_totals, team_rate=safe_divide("team_ref", "team_att")),
            ["team"],
        ),
        z_vs_team=z_score,
        outside_normal_range_for_team=f"coalesce(abs({z_score}) > {literal(policy.outlier_z)}, false)",
    )


def team_drilldown(comparison: DataFrame, team: str | None = None) -> DataFrame:
    """Return one team's ``compare_to_team`` rows (the first team by default), numbered by id to avoid ranking agents."""
    overview = with_grand_totals(
        comparison,
        first_team="min(team)",
        outliers_all_teams="count_if(outside_normal_range_for_team)",
        max_abs_z_all_teams="max(abs(z_vs_team))",
    )
    order_by = ["agent_id", "agent_name", "tier", "site"]
    metric_cols = [
        "attended",
        "refund_count",
        "refund_value",
        "refund_rate",
        "team_rate",
        "z_vs_team",
    ]
    columns = [
        "team",
        *order_by,
        *metric_cols,
        "outliers_all_teams",
        "max_abs_z_all_teams",
    ]
    members = overview.filter(
        f"team = {'first_team' if team is None else literal(team)}"
    ).selectExpr(*columns)
    return add_row_numbers(members, order_by, "list_no").selectExpr("list_no", *columns)


def summarise_by_team(tickets: DataFrame) -> DataFrame:
    """Summarise refunds by team and tier, including each one's share of refunds across all rostered teams."""
    counts = aggregate(
        with_measures(tickets).filter("agent_team IS NOT NULL"),
        ["agent_team", "agent_tier"],
        attended=sum_counts("attended"),
        refunds=sum_counts("refunds"),
        refund_value=total("refund_amount_norm"),
        attended_refunds=sum_counts("attended_refunds"),
    )
    return with_columns(
        with_grand_totals(
            choose_store(tickets)(counts),
            all_refunds="sum(refunds)",
            all_value="sum(refund_value)",
        ),
        refund_rate=safe_divide("refunds", "attended"),
        attended_refund_rate=safe_divide("attended_refunds", "attended"),
        avg_refund=safe_divide("refund_value", "refunds"),
        share_of_refunds=safe_divide("refunds", "all_refunds"),
        share_of_refund_value=safe_divide("refund_value", "all_value"),
    ).drop("attended_refunds", "all_refunds", "all_value")


def reason_mix(refunds: DataFrame, policy: Policy) -> DataFrame:
    """Compare each agent's catch-all share to the unweighted team mean, among agents meeting the minimum refund count."""
    keys = ["agent_team", "agent_id", "agent_name"]
    shares = aggregate(
        refunds.filter(all_not_null(keys)),
        keys,
        refund_count="count(*)",
        gw_share=safe_divide(
            f"count_if(refund_reason_code = {literal(policy.catchall_code)})",
            "count(*)",
        ),
    )
    eligible_agents = materialise(
        shares.filter(f"refund_count >= {literal(policy.min_agent_refunds)}")
    )
    team_means = aggregate(
        eligible_agents, ["agent_team"], team_gw_share="avg(gw_share)"
    )
    return with_columns(
        lookup_join(eligible_agents, team_means, ["agent_team"]),
        gw_delta_vs_team="gw_share - team_gw_share",
    )


def case_mix_rates(tickets: DataFrame) -> DataFrame:
    """Compare each agent's observed refunds to those expected for their mix of team, family and channel."""
    # Treat a null family or channel as its own level. The prefix prevents collisions with real values.
    level_exprs = {
        name: f"coalesce(concat('=', {name}), 'missing')"
        for name in ("family", "order_channel")
    }
    factors = ["agent_team", *level_exprs]
    attended = with_columns(
        tickets.filter("is_attended AND agent_team IS NOT NULL"), **level_exprs
    )
    workload = materialise(
        aggregate(
            attended,
            ["agent_id", *factors],
            exposure="count(*)",
            observed="count_if(has_refund)",
        )
    )
    rates = fit_rates(
        aggregate(
            workload, factors, exposure="sum(exposure)", observed="sum(observed)"
        ),
        factors,
    )
    agent_totals = aggregate(
        lookup_join(workload, rates, factors),
        ["agent_id", "agent_team"],
        attended="sum(exposure)",
        observed="sum(observed)",
        expected="sum(exposure * rate)",
    )
    return with_columns(
        agent_totals,
        observed_to_expected=f"IF(observed = 0, 0D, {safe_divide('observed', 'expected')})",
    )
