"""Refund summaries by period, reason and product, and a filterable refund listing.

With ``run_dir``, the listing and its totals are read from a stored audit, so the input tables are not needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from refundry.desk import Desk
from refundry.explorer import RunExplorer
from refundry.plans import exploring, lookups, refunds
from refundry.plans.presentation import sort_report
from refundry.plans.refunds import RefundFilter
from refundry.policy import DEFAULT_POLICY, Policy

# The explorer's default filter: tier 1 online refunds in Q1 2026 for the top three reason codes.
DEFAULT_REFUND_FILTER = RefundFilter(
    month=("2026-01", "2026-02", "2026-03"),
    refund_reason_code=("GW-OTHER", "RETURN-QC-OK", "DUP-PAYMENT"),
    agent_tier=(1,),
    source_system=("helpdesk",),
    order_channel=("web", "app", "marketplace"),
)


def period_refunds(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the refund count, total and mean by month and by quarter."""
    report_df = refunds.summarise_by_period(Desk(spark, data_dir, policy).refunds())
    return sort_report("period_refunds", report_df)


def reason_summary(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the refund count, total, mean, exact median and shares by recorded reason code."""
    report_df = refunds.summarise_by_reason(Desk(spark, data_dir, policy).refunds())
    return sort_report("reason_summary", report_df)


def reason_period_pivot(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Pivot refund counts and totals, with periods as rows and reason codes as columns."""
    report_df = refunds.reason_pivot(Desk(spark, data_dir, policy).refunds(), policy)
    return sort_report("reason_period_pivot", report_df)


def refund_incidence(
    spark: SparkSession,
    data_dir: str,
    *,
    dimensions: Sequence[str] = ("family", "order_channel", "care_plus", "product_sku"),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the refund rate of attended tickets by each canonical fact table column in ``dimensions``."""
    desk = Desk(spark, data_dir, policy)
    report_df = refunds.compute_refund_rates(
        desk.tickets(*lookups.get_required_lookups(dimensions)), dimensions
    )
    return sort_report("refund_incidence", report_df)


def refund_cube(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build a refund cube by month, reason and agent, with every subtotal reconciled to the canonical total."""
    return refunds.cube(Desk(spark, data_dir, policy).refunds())


def volume_rate_trend(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare the trend in refund value with ticket volume and refund rate, by month and by quarter."""
    report_df = refunds.volume_trend(Desk(spark, data_dir, policy).tickets())
    return sort_report("volume_rate_trend", report_df)


def _load_refund_details(
    desk: Desk, run_dir: str | None, *also: lookups.Lookup
) -> DataFrame:
    if run_dir:
        return RunExplorer(desk.tables.spark, run_dir).all_refunds
    return desk.refunds("order_id", "order", "agent", *also)


def refund_explorer(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dir: str | None = None,
    selection: RefundFilter = DEFAULT_REFUND_FILTER,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """List refunds filtered by month, reason, team, tier, agent, source and order channel."""
    filtered_df = selection.apply(
        _load_refund_details(Desk(spark, data_dir, policy), run_dir, "product")
    )
    return filtered_df.select(*exploring.REFUND_LISTING_COLUMNS)


def refund_selection_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dir: str | None = None,
    selection: RefundFilter = DEFAULT_REFUND_FILTER,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the count, total and mean of the refunds listed by ``refund_explorer``."""
    return refunds.totals(
        selection.apply(_load_refund_details(Desk(spark, data_dir, policy), run_dir))
    )


def refund_selection_by_month(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dir: str | None = None,
    selection: RefundFilter = DEFAULT_REFUND_FILTER,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate the refunds listed by ``refund_explorer`` per month and reason."""
    filtered_df = selection.apply(
        _load_refund_details(Desk(spark, data_dir, policy), run_dir)
    )
    return refunds.totals(filtered_df, ["month", "refund_reason_code"])


def facet_values(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """List the available values for each ``refund_explorer`` filter, in display order."""
    report_df = refunds.list_facet_values(
        _load_refund_details(Desk(spark, data_dir, policy), run_dir)
    )
    return sort_report("facet_values", report_df)


def approx_refund_quantiles(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute approximate refund amount quantiles by reason and quarter in a single pass."""
    return refunds.approximate_quantiles(Desk(spark, data_dir, policy).refunds())


def approx_refunded_customers(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute approximate distinct counts of refunded customers and orders per month, per quarter and overall."""
    return refunds.approximate_reach(Desk(spark, data_dir, policy).refunds("order_id"))
