"""Evaluate order inference, refund policy changes and alternative text classifiers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from refundry.functions.sql import (
    all_not_null,
    explode_rows,
    is_in,
    literal,
    safe_divide,
    total,
)
from refundry.operators.frames import (
    constant_rows,
    with_columns,
    merge_single_rows,
    union_by_name,
    aggregate,
)
from refundry.operators.joins import latest_as_of, lookup_join_stored
from refundry.plans import business, checks, exceptions

# The ticket columns required to compute a classifier's checks, board metrics and exception register.
CLASSIFIER_INPUTS = frozenset(
    (*checks.INPUTS, *business.INPUTS, *exceptions.REGISTER_FACT_COLUMNS)
)

_CANDIDATE_BANDS = ("0", "1", "2", "3+")


def inference_accuracy(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute inference accuracy against quoted orders, and the number of inferred orders, by candidate count.

    ``tickets`` must be materialised, with orders resolved, and ready for grading. Orders are pre-aggregated by
    customer, product and day, so a window partition has at most one row per day even for a shared guest account.
    """
    partition_keys = ["customer_id", "product_sku"]
    join_keys = ["customer_id", "product_sku", "day"]
    resolved = with_columns(
        tickets.filter(is_in("order_join", ["order_id", "fallback_cust_sku"])),
        day="CAST(created_at AS DATE)",
    )
    flagged = (
        exceptions.grade(resolved)
        .filter("case_no = 5 AND order_inferred")
        .selectExpr(*join_keys, "true AS flag")
    )

    purchases = orders.selectExpr(
        "customer_id", "sku AS product_sku", "order_date AS day", "order_id"
    )
    daily_orders = aggregate(
        purchases.filter(all_not_null(partition_keys)),
        join_keys,
        orders="count(*)",
        latest="max(order_id)",
    )
    running_total = (
        f"sum(orders) OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY day)"
    )
    history = with_columns(
        daily_orders,
        state=f"named_struct('candidates', {running_total}, 'latest', latest)",
    )
    probe_rows = union_by_name(
        resolved.select(*join_keys, "ticket_id", "order_id", "order_inferred"), flagged
    )
    joined = lookup_join_stored(
        probe_rows,
        latest_as_of(resolved, history, partition_keys, "day", "state"),
        join_keys,
        "ticket_id",
    )

    band_expr = "IF(state.candidates >= 3, '3+', string(coalesce(state.candidates, 0)))"
    bands = constant_rows(
        tickets.sparkSession, ["candidates"], [[name] for name in _CANDIDATE_BANDS]
    )
    recovered = "count_if(NOT order_inferred AND state.latest = order_id)"
    counts = aggregate(
        union_by_name(with_columns(joined, candidates=band_expr), bands),
        ["candidates"],
        tested="count_if(NOT order_inferred)",
        recovered=recovered,
        accuracy=safe_divide(recovered, "count_if(NOT order_inferred)"),
        inferred="count_if(order_inferred)",
        inferred_cross_ticket_flags="count(flag)",
    )
    return with_columns(counts, expected_wrong="inferred * (1 - accuracy)")


def compare_before_after(tickets: DataFrame, change_date: date) -> DataFrame:
    """Compare the refund rate and CSAT of attended tickets before and after a date, per team and overall."""
    labelled = tickets.filter("is_attended AND created_at IS NOT NULL").selectExpr(
        f"CAST(created_at AS DATE) >= {literal(change_date)} AS is_after",
        "has_refund",
        "csat_score",
        explode_rows(
            ["scope", "agent_team"],
            [["'team'", "coalesce(agent_team, 'unknown')"], ["'all'", "'all'"]],
        ),
    )
    measures = {}
    for period, in_period in (("before", "NOT is_after"), ("after", "is_after")):
        score = f"IF({in_period}, csat_score, NULL)"
        measures |= {
            f"attended_{period}": f"count_if({in_period})",
            f"rate_{period}": safe_divide(
                f"count_if({in_period} AND has_refund)", f"count_if({in_period})"
            ),
            f"scored_{period}": f"count({score})",
            f"csat_{period}": f"avg({score})",
            f"noise_{period}": safe_divide(f"var_samp({score})", f"count({score})"),
        }
    overall = constant_rows(
        tickets.sparkSession, ["scope", "agent_team"], [["all", "all"]]
    )
    pooled_rate = safe_divide("count_if(has_refund)", "count(is_after)")
    period_stats = aggregate(
        union_by_name(labelled, overall),
        ["scope", "agent_team"],
        pooled=pooled_rate,
        **measures,
    )
    standard_error = f"sqrt(pooled * (1 - pooled) * ({safe_divide('1', 'attended_before')} + {safe_divide('1', 'attended_after')}))"
    return period_stats.selectExpr(
        "scope",
        "agent_team",
        *("attended_before", "attended_after", "rate_before", "rate_after"),
        f"{safe_divide('rate_after - rate_before', standard_error)} AS rate_z",
        *("scored_before", "scored_after", "csat_before", "csat_after"),
        "csat_after - csat_before AS csat_change",
        "sqrt(noise_before + noise_after) AS csat_change_se",
    )


def compute_classifier_metrics(
    name: str,
    *,
    board: DataFrame,
    case: DataFrame,
    catchall: DataFrame,
    graded: DataFrame,
    baseline: DataFrame,
) -> DataFrame:
    """Return one row of classifier-dependent metrics, including differences from the baseline's refunds."""
    baseline_labels = baseline.selectExpr(
        "ticket_id", "ai_topic AS former_topic", "exception_class AS former_class"
    )
    return merge_single_rows(
        board.selectExpr(
            f"{literal(name)} AS classifier",
            "confirmed",
            "likely",
            "ambiguous",
            "checks_passed",
        ),
        case.select("current_rate", "avoidable_per_quarter", "likely_cost_per_quarter"),
        catchall.select("over_cap_text_names_other_reason"),
        aggregate(
            graded.join(baseline_labels, "ticket_id"),
            needs_review="count_if(ai_needs_review)",
            topic_changed="count_if(NOT ai_topic <=> former_topic)",
            regraded="count_if(exception_class != former_class)",
            regraded_value=total(
                "refund_amount_norm", "exception_class != former_class"
            ),
        ),
    )
