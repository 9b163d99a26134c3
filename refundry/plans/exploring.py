"""Faceted search: totals for the current selection and for each alternative value of a single filter."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from refundry.functions.sql import explode_rows, is_in, literal, sum_counts, total
from refundry.operators.frames import (
    constant_rows,
    with_columns,
    union_by_name,
    aggregate,
)
from refundry.plans.refunds import AVERAGE_REFUND

# Columns displayed in refund and case listings.
REFUND_LISTING_COLUMNS = (
    *(
        "ticket_id",
        "created_at",
        "refund_amount_norm",
        "refund_amount_raw",
        "refund_reason_code",
        "replacement_issued",
    ),
    *(
        "agent_name",
        "agent_team",
        "agent_tier",
        "product_name",
        "order_channel",
        "source_system",
        "agent_notes",
    ),
)
CASE_LISTING_COLUMNS = (
    *(
        "ticket_id",
        "customer_id",
        "order_id",
        "refund_amount_norm",
        "refund_reason_code",
        "replacement_issued",
    ),
    *(
        "agent_id",
        "agent_name",
        "created_at",
        "confidence",
        "evidence_source",
        "order_id_basis",
    ),
)
CASE_EVIDENCE_COLUMNS = (
    "ticket_id",
    "exception_class",
    "evidence_source",
    "customer_message",
    "agent_notes",
)


def facet_totals(
    refunds: DataFrame, filters: Mapping[str, Sequence[object] | None]
) -> DataFrame:
    """Compute refund count, total and mean for the current selection (facet ``all``) and for each facet value.

    ``filters`` maps each facet to its allowed values, or None to allow all. Each value's row describes the selection
    with that facet's filter set to that value alone. A refund counts towards its own value of a facet if it passes
    the filters on all other facets, so every value is computed in a single pass.
    """
    predicates = {
        facet: "true" if allowed is None else is_in(facet, allowed)
        for facet, allowed in filters.items()
    }

    def build_filter_excluding(facet: str | None) -> str:
        return (
            " AND ".join(
                predicate for other, predicate in predicates.items() if other != facet
            )
            or "true"
        )

    rows = [["'all'", "'all'", "true", build_filter_excluding(None)]]
    for facet, allowed in filters.items():
        rows.append(
            [
                literal(facet),
                f"string({facet})",
                is_in(facet, allowed or ()),
                build_filter_excluding(facet),
            ]
        )
    group_keys = ["facet", "facet_value", "chosen"]
    exploded = refunds.selectExpr(
        "refund_amount_norm", explode_rows([*group_keys, "counts"], rows)
    )
    default_rows = constant_rows(
        refunds.sparkSession, group_keys, [["all", "all", True]]
    )
    totals = aggregate(
        union_by_name(exploded.filter("facet_value IS NOT NULL"), default_rows),
        group_keys,
        refund_count=sum_counts("int(counts)"),
        refund_value=total("refund_amount_norm", "counts"),
    )
    return with_columns(totals, average_refund=AVERAGE_REFUND)
