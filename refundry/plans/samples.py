"""Sample refunds for manual labelling and build the review sheets."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from refundry.functions.sql import literal
from refundry.operators.frames import with_columns, union_by_name
from refundry.operators.joins import lookup_join, lookup_join_stored
from refundry.operators.ranking import add_row_numbers, collect_sorted_lists
from refundry.operators.sampling import sample_stratified, random_sort_keys
from refundry.plans.lookups import ORDER_BASIS
from refundry.policy import FLAGGED_CLASSES, Policy
from refundry.sources.schemas import SHEET_REVIEWER_COLUMNS, SHEET_LAYOUT
from refundry.sources.scratch import materialise


class RuleSample(NamedTuple):
    """Configuration for a rule development sample: its seed and ticket quotas for flagged and random groups."""

    name: str
    seed: int
    per_flagged_group: int
    per_random_group: int

    @property
    def quotas(self) -> dict[str, int]:
        """Number of tickets to draw per sample group."""
        flagged_quotas = {
            f"exc_{exception_class}": self.per_flagged_group
            for exception_class in FLAGGED_CLASSES
        }
        return flagged_quotas | dict.fromkeys(
            ("random_catchall", "random_coded"), self.per_random_group
        )


RULE_SAMPLES = (RuleSample("dev", 7, 10, 15), RuleSample("holdout", 99, 6, 11))


def draw_review_sample(
    graded: DataFrame, existing_labels: DataFrame, policy: Policy
) -> DataFrame:
    """Sample unlabelled refunds, stratified by predicted class using the policy's quotas."""
    predictions = graded.selectExpr(
        "ticket_id", "exception_class AS existing_prediction"
    )
    pool = materialise(
        predictions.join(
            existing_labels.select("ticket_id").distinct(), "ticket_id", "left_anti"
        )
    )
    sampled = sample_stratified(
        pool,
        "existing_prediction",
        "ticket_id",
        policy.review_quotas,
        policy.review_seed,
    )
    return sampled.select("existing_prediction", "draw_no", "ticket_id", "pool_size")


def draw_rule_samples(graded: DataFrame, policy: Policy) -> DataFrame:
    """Draw each of ``RULE_SAMPLES`` in order, excluding refunds selected by earlier samples."""
    group_expr = f"""CASE WHEN case_no > 0 THEN concat('exc_', exception_class)
                     WHEN refund_reason_code = {literal(policy.catchall_code)} THEN 'random_catchall'
                     ELSE 'random_coded' END"""
    pool = materialise(graded.selectExpr("ticket_id", f"{group_expr} AS sample_group"))
    samples = []
    for sample in RULE_SAMPLES:
        sampled = materialise(
            sample_stratified(
                pool, "sample_group", "ticket_id", sample.quotas, sample.seed
            )
        )
        samples.append(with_columns(sampled, sample_name=literal(sample.name)))
        pool = pool.join(sampled, "ticket_id", "left_anti")
    return union_by_name(*samples).select(
        "sample_name", "sample_group", "draw_no", "ticket_id", "pool_size"
    )


def get_tickets_for_orders(review_tickets: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return all stored ``tickets`` whose order appears in ``review_tickets``, one row per ticket."""
    order_ids = review_tickets.select("order_id").distinct()
    return lookup_join_stored(
        tickets, order_ids, ["order_id"], scatter_by="ticket_id", how="inner"
    )


def add_sibling_tickets(review_tickets: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add a count and a delimited list of the other tickets on each review ticket's order.

    The list is merged from sorted chunks once per order, and only for orders under review. It is a single value, so
    it must fit in one task's memory; ``get_tickets_for_orders`` returns the same data as rows for orders of any size.
    """
    entry = """concat(ticket_id, ' (refund=', IF(has_refund, 'Y', 'N'),
                      ', replacement_issued=', coalesce(replacement_issued, ''), ')')"""
    order_tickets = materialise(
        get_tickets_for_orders(review_tickets, tickets).selectExpr(
            "order_id", "ticket_id", f"{entry} AS entry"
        )
    )
    ticket_lists = collect_sorted_lists(
        order_tickets, "order_id", "struct(ticket_id AS id, entry)", "_listed"
    )
    return with_columns(
        lookup_join(
            review_tickets,
            ticket_lists,
            ["order_id"],
            scatter_by="ticket_id",
            keys_like=order_tickets,
        ),
        siblings="IF(_listed IS NULL, 0L, size(_listed) - 1L)",
        other_tickets_same_order="concat_ws('; ', filter(_listed, other -> other.id != ticket_id).entry)",
    ).drop("_listed")


def shuffle_sheet_lines(sampled: DataFrame, sheet_id: int, seed: int) -> DataFrame:
    """Assign sampled tickets to sheet rows in random order, so position does not reveal the predicted class."""
    lines = sampled.selectExpr(
        f"{literal(sheet_id)} AS sheet_id", "ticket_id", "existing_prediction"
    )
    return add_row_numbers(
        lines, random_sort_keys("ticket_id", f"sheet {seed}"), "sheet_row"
    )


def number_existing_sheet_lines(review_labels: DataFrame) -> DataFrame:
    """Number the lines within each existing sheet in ``review_line`` order."""
    return add_row_numbers(
        review_labels, ["review_line"], "sheet_row", group="sheet_id"
    )


def build_blank_sheets(lines: DataFrame, evidence: DataFrame) -> DataFrame:
    """Build blind review sheets, each with a ``file_name``, from stored ``lines``. Unmatched tickets get no evidence."""
    formatted_evidence = with_columns(
        evidence,
        refund_amount_inr="refund_amount_norm",
        created_at="left(string(created_at), 16)",
        order_id_basis=ORDER_BASIS,
    )
    enriched = lookup_join_stored(
        lines,
        formatted_evidence,
        ["ticket_id"],
        scatter_by="struct(sheet_id, sheet_row)",
    )
    blank_sheets = with_columns(enriched, **dict.fromkeys(SHEET_REVIEWER_COLUMNS, "''"))
    return blank_sheets.selectExpr(
        "concat('sheet-', sheet_id, '.csv') AS file_name", *SHEET_LAYOUT
    )
