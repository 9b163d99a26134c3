"""Tests for refund and agent reports: boundary cases, parameters, and results with no exact SQL reference."""

import math
from collections import Counter, defaultdict

import pytest

from refundry.jobs import agents, refunds, text
from refundry.plans.refunds import RefundFilter
from tests.awkward import generate_edge_case_tables
from tests.comparison import ReferenceResults
from tests.rows import make_assignment, collect_by_key, make_export_line


def make_agent_tickets(agent, tickets, refund_count, **fields):
    return [
        make_export_line(
            f"{agent}-{n}", "10" if n < refund_count else None, agent_id=agent, **fields
        )
        for n in range(tickets)
    ]


@pytest.fixture(params=["sample", "awkward"])
def folder(request, tables, medium_tables):
    return (
        medium_tables
        if request.param == "sample"
        else tables(**generate_edge_case_tables(seed=3))
    )


def test_reason_summary_excludes_null_reason_codes(spark, tables):
    amounts = [("A", "1.00"), ("A", "1.01"), ("B", "6.03"), (None, "1000")]
    folder = tables(
        ticket_export=[
            make_export_line(amount, amount, refund_reason_code=code)
            for code, amount in amounts
        ]
    )
    summary = collect_by_key(
        refunds.reason_summary(spark, folder),
        "refund_reason_code",
        "median_refund",
        "pct_of_value",
    )
    assert summary == {"A": pytest.approx((1.005, 25)), "B": pytest.approx((6.03, 75))}


def test_over_cap_threshold_is_in_rupees_and_exclusive(spark, tables):
    cases = [
        ("500", "helpdesk"),
        ("500.01", "helpdesk"),
        ("50000", "legacy_fd"),
        ("50001", "legacy_fd"),
    ]
    folder = tables(
        ticket_export=[
            make_export_line(amount, amount, source, refund_reason_code="GW-OTHER")
            for amount, source in cases
        ]
    )
    assert set(collect_by_key(text.over_cap_refunds(spark, folder), "ticket_id")) == {
        "500.01",
        "50001",
    }


def test_filters_apply_after_deduplication_and_empty_filters_keep_nulls(spark, tables):
    export = [
        make_export_line("pair", "900", "legacy_fd"),
        make_export_line("pair", "9"),
        make_export_line("old", "400", "legacy_fd", agent_id="A"),
    ]
    folder = tables(
        ticket_export=export, agent_roster=[make_assignment("A", name="O'Neil")]
    )

    def get_ticket_ids(**filters):
        return set(
            collect_by_key(
                refunds.refund_explorer(
                    spark, folder, selection=RefundFilter(**filters)
                ),
                "ticket_id",
            )
        )

    assert get_ticket_ids() == {"pair", "old"}
    assert (
        get_ticket_ids(source_system=["legacy_fd"])
        == get_ticket_ids(agent_name=["O'Neil"], agent_tier=[1, 2])
        == {"old"}
    )


def test_agent_z_scores_use_team_baseline(spark, tables):
    export = (
        make_agent_tickets("A", 194, 19)
        + make_agent_tickets("B", 2910, 347)
        + make_agent_tickets("C", 50, 40)
        + make_agent_tickets("D", 900, 90)
    )
    export += make_agent_tickets("E", 5, 0) + make_agent_tickets(
        "F", 2, 2, status="open"
    )
    teams = {
        "A": "Chat",
        "B": "Chat",
        "C": "Mail",
        "D": "Mail",
        "E": "Quiet",
        "F": "Quiet",
    }
    folder = tables(
        ticket_export=export,
        agent_roster=[
            make_assignment(agent, team=team) for agent, team in teams.items()
        ],
    )
    totals = collect_by_key(agents.agent_totals(spark, folder), "agent_id")
    assert totals["A"].z_vs_team == pytest.approx(-0.862651317359117)
    # C raises the team's pooled refund rate enough to put D 3.2 standard errors below it.
    assert {
        agent for agent, row in totals.items() if row.outside_normal_range_for_team
    } == {"C", "D"}
    assert (
        totals["E"].z_vs_team is None
        and totals["F"].refund_rate is None
        and totals["F"].refund_count == 2
    )
    drilldown_df = agents.team_drilldown(spark, folder, team="Quiet")
    assert collect_by_key(
        drilldown_df, "list_no", "agent_id", "outliers_all_teams"
    ) == {1: ("E", 2), 2: ("F", 2)}


def test_reason_mix_requires_fifteen_refunds_and_weights_agents_equally(spark, tables):
    catchall = {"refund_reason_code": "GW-OTHER"}
    export = (
        make_agent_tickets("few", 14, 14, **catchall)
        + make_agent_tickets("all", 15, 15, **catchall)
        + make_agent_tickets("none", 60, 60)
    )
    folder = tables(
        ticket_export=export,
        agent_roster=[make_assignment(agent) for agent in ("few", "all", "none")],
    )
    assert collect_by_key(
        agents.agent_reason_mix(spark, folder), "agent_id", "gw_delta_vs_team"
    ) == {"all": 0.5, "none": -0.5}


def test_mid_month_reassignment_splits_agent_tickets_by_site(spark, tables):
    roster = [
        make_assignment("A", end="2026-01-15", site="North"),
        make_assignment("A", "2026-01-16", site="South"),
    ]
    export = [
        make_export_line(code, "1", agent_id="A", refund_reason_code=code)
        for code in ("b", "Z")
    ]
    export.append(
        make_export_line("after", "1", agent_id="A", created_at="2026-01-16 00:00")
    )
    monthly_df = agents.agent_monthly(
        spark, tables(ticket_export=export, agent_roster=roster)
    )
    assert collect_by_key(monthly_df, "site", "refund_count", "top_reason_code") == {
        "North": (2, "Z"),
        "South": (1, None),
    }


def test_case_mix_rates_match_iterative_proportional_fitting(spark, folder):
    tickets = [
        t
        for t in ReferenceResults(folder).rows("canonical_tickets")
        if t["is_attended"] and t["agent_team"] is not None
    ]
    expected = [1.0] * len(tickets)
    for factor in ["agent_team", "family", "order_channel"] * 30:
        observed, fitted = Counter(), Counter()
        for ticket, value in zip(tickets, expected, strict=True):
            observed[ticket[factor]] += ticket["has_refund"]
            fitted[ticket[factor]] += value
        expected = [
            value and value * observed[t[factor]] / fitted[t[factor]]
            for t, value in zip(tickets, expected, strict=True)
        ]
    expected_by_agent = Counter()
    for ticket, value in zip(tickets, expected, strict=True):
        expected_by_agent[ticket["agent_id"], ticket["agent_team"]] += value
    result = {
        (row.agent_id, row.agent_team): row.expected
        for row in agents.case_mix_agent_rates(spark, folder).collect()
    }
    assert result == pytest.approx(dict(expected_by_agent), rel=1e-8)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, folder):
    amounts = defaultdict(list)
    for refund in ReferenceResults(folder).rows("refund_lines"):
        if refund["refund_reason_code"] is not None:
            for quarter in (refund["quarter"], "ALL"):
                amounts[refund["refund_reason_code"], quarter].append(
                    float(refund["refund_amount_norm"])
                )
    rows = refunds.approx_refund_quantiles(spark, folder).collect()
    assert len(rows) == len(amounts)
    for row in rows:
        values = sorted(amounts[row.refund_reason_code, row.quarter])
        assert row.refund_count == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = math.floor((quantile - 0.005) * len(values))
            max_rank = math.ceil((quantile + 0.005) * len(values))
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, len(values)) - 1]
            )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    tickets_by_period = defaultdict(list)
    for ticket in ReferenceResults(folder).rows("canonical_tickets"):
        if ticket["has_refund"]:
            for key in (
                ("month", ticket["month"]),
                ("quarter", ticket["quarter"]),
                ("all", "all"),
            ):
                tickets_by_period[key].append(ticket)
    rows = refunds.approx_refunded_customers(spark, folder).collect()
    assert len(rows) == len(tickets_by_period)
    for row in rows:
        tickets = tickets_by_period[row.grain, row.period]
        assert row.refund_count == len(tickets)
        for estimate, column in (
            (row.refunded_customers, "customer_id"),
            (row.refunded_orders, "order_id"),
        ):
            assert estimate == pytest.approx(
                len({ticket[column] for ticket in tickets} - {None}), rel=0.05, abs=2
            )


def test_approx_distinct_counts_ignore_nulls_and_include_empty_strings(spark, tables):
    counts_df = refunds.approx_refunded_customers(
        spark, tables(ticket_export=[make_export_line("t", "1", order_id="")])
    )
    assert collect_by_key(counts_df, "grain", "refunded_customers", "refunded_orders")[
        "all"
    ] == (0, 1)
