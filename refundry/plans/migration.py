"""Evidence for two cleaning assumptions: legacy amounts are in paise, and repeated tickets are true duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from refundry.functions.parsing import parse_amount
from refundry.functions.sql import explode_rows, is_in, literal, safe_divide
from refundry.functions.text import quoted_amounts
from refundry.operators.dedupe import keep_first
from refundry.operators.frames import (
    with_columns,
    with_columns_once,
    merge_single_rows,
    union_by_name,
    aggregate,
)
from refundry.operators.joins import lookup_join_stored
from refundry.operators.medians import exact_medians, value_counts
from refundry.plans import tickets
from refundry.policy import Policy
from refundry.sources.schemas import TICKET_COLUMNS
from refundry.sources.scratch import materialise


def unit_scale_evidence(
    lines: DataFrame, refunds: DataFrame, policy: Policy
) -> DataFrame:
    """Return a single row of re-imported pair metrics and median amount-to-price ratios before and after scaling.

    Both the cleaned export ``lines`` and ``refunds`` must include ``retail_price_inr``.
    """
    sources = {"helpdesk": policy.preferred_source, "legacy": policy.legacy_source}
    return merge_single_rows(
        _pair_evidence(lines, sources, policy.legacy_divisor),
        _price_evidence(lines, refunds, sources),
    )


def _pair_evidence(
    lines: DataFrame, sources: dict[str, str], divisor: int
) -> DataFrame:
    first_amounts = {
        name: f"""min_by(refund_amount_raw, export_seq)
                  FILTER (WHERE refund_amount_raw IS NOT NULL AND source_system = {literal(source)})"""
        for name, source in sources.items()
    }
    per_ticket = aggregate(
        lines,
        ["xxhash64(ticket_id)", "ticket_id"],
        is_pair=f"{tickets.IS_REIMPORTED} AND count(refund_amount_raw) > 0",
        **first_amounts,
    )
    return aggregate(
        per_ticket.filter("is_pair"),
        pairs_with_refund="count(*)",
        pairs_exact_x100=safe_divide(
            f"count_if(legacy = helpdesk * {literal(divisor)})", "count(*)"
        ),
    )


def _price_evidence(
    lines: DataFrame, refunds: DataFrame, sources: dict[str, str]
) -> DataFrame:
    stages = {
        "raw": (lines, "refund_amount_raw"),
        "scaled": (refunds, "refund_amount_norm"),
    }
    ratios = union_by_name(
        *(
            df.selectExpr(
                f"'{stage}' AS stage",
                "source_system",
                f"{safe_divide(amount, 'retail_price_inr')} AS ratio",
            )
            for stage, (df, amount) in stages.items()
        )
    )
    group_keys = ["stage", "source_system"]
    counts = value_counts(
        ratios.filter(is_in("source_system", sources.values())), group_keys, "ratio"
    )
    agg_exprs = {}
    for stage in stages:
        for name, source in sources.items():
            group_filter = f"stage = '{stage}' AND source_system = {literal(source)}"
            agg_exprs[f"median_{stage}_ratio_{name}"] = (
                f"max(median) FILTER (WHERE {group_filter})"
            )
    return aggregate(exact_medians(counts, group_keys), **agg_exprs)


def compare_note_amounts(refunds: DataFrame) -> DataFrame:
    """Return refunds whose note quotes amounts, flagging whether any is within one rupee of the refund amount."""
    with_amounts = with_columns_once(
        refunds, quoted_amounts=quoted_amounts("agent_notes")
    ).filter("size(quoted_amounts) > 0")
    return with_amounts.selectExpr(
        "ticket_id",
        "source_system",
        "refund_amount_norm",
        "quoted_amounts",
        "exists(quoted_amounts, quoted -> abs(quoted - refund_amount_norm) < 1) AS agrees",
    )


def note_amount_counts(comparisons: DataFrame) -> DataFrame:
    """Return a single row counting the notes from ``compare_note_amounts`` and how many match the refund amount."""
    return aggregate(
        comparisons, notes_quoting="count(*)", notes_agreeing="count_if(agrees)"
    )


def compare_duplicate_fields(export: DataFrame, policy: Policy) -> DataFrame:
    """Count per-field mismatches between dropped duplicates and the retained row, for same- and cross-source pairs."""
    raw_fields = [
        name for name in TICKET_COLUMNS if name not in tickets.IDENTITY_COLUMNS
    ]
    fields = [*raw_fields, "refund_amount_norm"]
    with_amounts = with_columns(
        tickets.copies(export), refund_amount_raw=parse_amount("refund_amount_inr")
    )
    columns = [*tickets.IDENTITY_COLUMNS, *fields]
    distinct = materialise(
        aggregate(
            tickets.normalise_to_rupees(with_amounts, policy),
            columns,
            repeats="count(*)",
        )
    )
    deduped = keep_first(
        distinct, "ticket_id", tickets.dedupe_order(policy)
    ).selectExpr("ticket_id", "struct(*) AS kept")
    paired = with_columns(
        lookup_join_stored(distinct, deduped, ["ticket_id"], scatter_by="export_seq"),
        dropped="repeats - IF(export_seq = kept.export_seq, 1, 0)",
    )
    counts = aggregate(
        paired.filter("dropped > 0"),
        [
            "IF(source_system = kept.source_system, 'same_source', 'cross_source') AS pair_kind"
        ],
        pairs="sum(dropped)",
        **{
            f"{name}_differs": f"sum(IF({name} <=> kept.{name}, 0, dropped))"
            for name in fields
        },
    )
    rows = [[literal(name), "pairs", f"{name}_differs"] for name in fields]
    return counts.selectExpr(
        "pair_kind", explode_rows(["field_name", "pairs", "differing"], rows)
    )


def cutover_profile(lines: DataFrame, policy: Policy) -> DataFrame:
    """Count lines, tickets, re-imports and dropped duplicates per source, before and after the helpdesk cutover.

    Each ticket's lines are pre-aggregated to one row per source and era before they are compared.
    """
    era = f"CASE WHEN created_at < {literal(policy.cutover)} THEN 'before' WHEN created_at IS NOT NULL THEN 'after' END"
    grouped = aggregate(
        lines,
        [
            "xxhash64(ticket_id) AS ticket_hash",
            "ticket_id",
            "source_system",
            f"coalesce({era}, 'unknown') AS era",
        ],
        lines="count(*)",
        export_seq="min(export_seq)",
        earliest="min(created_at)",
        latest="max(created_at)",
    )
    window_spec = f"PARTITION BY ticket_hash, ticket_id ORDER BY {', '.join(tickets.dedupe_order(policy))}"
    unbounded_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    flagged = with_columns(
        grouped,
        holds_kept_line=f"row_number() OVER ({window_spec}) = 1",
        reimported=f"min(source_system) {unbounded_window} != max(source_system) {unbounded_window}",
    )
    return aggregate(
        flagged,
        ["source_system", "era"],
        export_rows="sum(lines)",
        tickets="count(*)",
        reimport_rows="sum(IF(reimported, lines, 0))",
        dropped_rows="sum(lines) - count_if(holds_kept_line)",
        first_created="min(earliest)",
        last_created="max(latest)",
    )
