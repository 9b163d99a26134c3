"""Count and value of refunds recorded under the catch-all reason code, and of those above the goodwill cap."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from refundry.functions.sql import (
    explode_rows,
    literal,
    percent,
    rounded_percent,
    sum_counts,
    total,
)
from refundry.operators.frames import with_columns, aggregate
from refundry.plans.summary import with_measures
from refundry.policy import Policy

_NOTE = "A prompt for review, not a finding. Topics are inferred from free text and may be wrong."


def filter_above_cap(refunds: DataFrame, policy: Policy) -> DataFrame:
    """Return catch-all refunds strictly above the goodwill cap."""
    return refunds.filter(
        f"{is_catchall(policy)} AND {_is_above_cap('refund_amount_norm', policy)}"
    )


def is_catchall(policy: Policy) -> str:
    """Build a SQL predicate for rows whose reason code exactly matches the catch-all code."""
    return f"refund_reason_code = {literal(policy.catchall_code)}"


def _is_above_cap(amount_col: str, policy: Policy) -> str:
    return f"{amount_col} > {literal(policy.goodwill_cap)}"


def summarise_by_topic(refunds: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate total refund value, plus the count and value of catch-all and above-cap refunds, by ``ai_topic``."""
    catchall = is_catchall(policy)
    above_cap = f"{catchall} AND {_is_above_cap('amount', policy)}"
    return aggregate(
        with_measures(refunds),
        ["ai_topic"],
        all_value=total("refund_amount_norm"),
        catchall_count=sum_counts(f"IF({catchall}, refunds, 0)"),
        catchall_value=total("refund_amount_norm", catchall),
        excessive_count=sum_counts(f"IF({above_cap}, refunds, 0)"),
        excessive_value=total("refund_amount_norm", above_cap),
    )


def compute_metrics(
    topic_summary: DataFrame,
    policy: Policy,
    percent_fn: Callable[[str, str], str] = percent,
) -> DataFrame:
    """Compute one row of headline metrics from the output of ``summarise_by_topic``."""

    def count_above_cap(condition: str) -> str:
        return sum_counts(f"IF({condition}, excessive_count, 0)")

    return aggregate(
        topic_summary,
        gw_refunds=sum_counts("catchall_count"),
        gw_value=total("catchall_value"),
        gw_pct_of_total_value=percent_fn(total("catchall_value"), total("all_value")),
        cap=literal(policy.goodwill_cap),
        gw_over_cap=sum_counts("excessive_count"),
        gw_over_cap_value=total("excessive_value"),
        gw_over_cap_pct_of_gw=percent_fn("sum(excessive_count)", "sum(catchall_count)"),
        gw_over_cap_pct_of_total_value=percent_fn(
            total("excessive_value"), total("all_value")
        ),
        over_cap_text_names_other_reason=count_above_cap(
            "ai_topic NOT IN ('goodwill', 'unknown')"
        ),
        over_cap_text_says_goodwill=count_above_cap("ai_topic = 'goodwill'"),
        over_cap_text_uninformative=count_above_cap("ai_topic = 'unknown'"),
    )


def build_review_table(topic_summary: DataFrame, policy: Policy) -> DataFrame:
    """Build the long-format report of ``compute_metrics`` output and per-topic counts. Reads ``topic_summary`` twice."""
    columns = ["section", "metric", "value"]
    metrics = compute_metrics(topic_summary, policy, rounded_percent).drop("cap")
    metric_rows = [
        [
            (
                "'over_cap_text_signal'"
                if name.startswith("over_cap_text_")
                else "'headline'"
            ),
            literal(name),
            f"double({name})",
        ]
        for name in metrics.columns
    ]
    count_rows = [
        ["'text_derived_category_all_gw_other'", "ai_topic", "double(catchall_count)"],
        ["'text_derived_category_above_cap'", "ai_topic", "double(excessive_count)"],
    ]
    topic_counts = topic_summary.filter("catchall_count > 0").selectExpr(
        explode_rows(columns, count_rows)
    )
    return with_columns(
        metrics.selectExpr(explode_rows(columns, metric_rows)).unionByName(
            topic_counts
        ),
        note=literal(_NOTE),
    )
