"""Refund metrics by agent and team. Outliers are flagged for review and are not a performance ranking."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from refundry.desk import Desk
from refundry.plans import agents, trials
from refundry.plans.presentation import sort_report
from refundry.policy import DEFAULT_POLICY, Policy


def agent_monthly(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarise each agent's monthly workload, refunds, rates and most frequent reason code."""
    report = agents.summarise_monthly(Desk(spark, data_dir, policy).tickets("agent"))
    return sort_report("agent_monthly", report)


def agent_totals(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each agent's refund rate with their team's and flag statistical outliers."""
    report = agents.compare_to_team(
        Desk(spark, data_dir, policy).tickets("agent"), policy
    )
    return sort_report("agent_totals", report)


def team_summary(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate refunds by team and tier, with each group's share of refund tickets and refund value."""
    report = agents.summarise_by_team(Desk(spark, data_dir, policy).tickets("agent"))
    return sort_report("team_summary", report)


def agent_reason_mix(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find agents who use the catch-all reason code more or less often than their teammates."""
    report = agents.reason_mix(Desk(spark, data_dir, policy).refunds("agent"), policy)
    return sort_report("agent_reason_mix", report)


def team_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    team: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """List one team's agents, unranked, with the outlier count across all teams."""
    comparison = agents.compare_to_team(
        Desk(spark, data_dir, policy).tickets("agent"), policy
    )
    report = agents.team_drilldown(comparison, team)
    return sort_report("team_drilldown", report)


def case_mix_agent_rates(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare agents with their team, adjusting for case mix by product family and channel."""
    return agents.case_mix_rates(
        Desk(spark, data_dir, policy).tickets("order_id", "order", "agent", "product")
    )


def policy_change_effect(
    spark: SparkSession,
    data_dir: str,
    *,
    changed_on: date = date(2025, 10, 1),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare refund rates and customer satisfaction before and after a policy change, overall and per team."""
    report = trials.compare_before_after(
        Desk(spark, data_dir, policy).tickets("agent"), changed_on
    )
    return sort_report("policy_change_effect", report)
