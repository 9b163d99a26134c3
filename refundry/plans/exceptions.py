"""Policy exceptions: refunds where the customer may also have received a replacement.

Grading is deliberately conservative. A case is confirmed only when two system fields agree, and an agent note alone
makes it likely. Contradictory or circumstantial cases are ambiguous and excluded from leakage cost totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from refundry.functions.sql import (
    AMOUNT_TYPE,
    explode_rows,
    case_when,
    is_in,
    literal,
    safe_divide,
    recode,
    total,
)
from refundry.functions.stats import wilson_interval
from refundry.operators.frames import (
    constant_rows,
    with_columns,
    union_by_name,
    aggregate,
)
from refundry.operators.joins import fits_broadcast, lookup_join_stored
from refundry.operators.membership import bloom_might_contain
from refundry.operators.ranking import lowest_other_member, lowest_two
from refundry.plans.classification import (
    BOTH_STATED,
    DECLINED,
    MENTIONED,
    TextClassifier,
)
from refundry.plans.lookups import ORDER_BASIS
from refundry.plans.tickets import IS_REPLACED
from refundry.policy import FLAGGED_CLASSES, Policy

_CORROBORATED = is_in("ai_replacement_signal", [BOTH_STATED, MENTIONED])


@dataclass(frozen=True)
class _ExceptionRule:
    """A rule that flags an exception. ``condition`` and ``evidence_source`` are SQL; the other strings are plain text."""

    number: int
    grade: str
    condition: str
    evidence_source: str
    title: str
    evidence: str


# Rules are evaluated in order, and the first match wins.
_SINGLE_TICKET_RULES = (
    _ExceptionRule(
        1,
        "confirmed",
        f"{IS_REPLACED} AND ai_replacement_signal != '{DECLINED}'",
        f"IF({_CORROBORATED}, 'structured field + agent note', 'structured field')",
        "Both remedies on record",
        "The ticket carries a refund amount and is flagged as replaced.",
    ),
    _ExceptionRule(
        2,
        "ambiguous",
        IS_REPLACED,
        "'structured field vs agent note (contradiction)'",
        "Flag and note conflict",
        "The ticket is flagged as replaced, yet the agent wrote that no replacement was given.",
    ),
    _ExceptionRule(
        3,
        "likely",
        f"ai_replacement_signal = '{BOTH_STATED}'",
        "'agent note'",
        "Both remedies in the note",
        "The agent wrote that a replacement went out too, though the ticket is not flagged.",
    ),
    _ExceptionRule(
        4,
        "ambiguous",
        f"ai_replacement_signal = '{MENTIONED}'",
        "'agent note'",
        "Replacement discussed",
        "The note brings up a replacement without saying that one was sent.",
    ),
)
_CROSS_TICKET_RULE = _ExceptionRule(
    5,
    "ambiguous",
    "_partner IS NOT NULL",
    """IF(order_inferred,
          'cross-ticket/order evidence (order inferred from customer+SKU)',
          'cross-ticket/order evidence (order_id quoted on ticket)')""",
    "Replacement on a related ticket",
    "Another ticket of the same order is flagged as replaced; it may concern a different incident.",
)
_EXCEPTION_RULES = (*_SINGLE_TICKET_RULES, _CROSS_TICKET_RULE)


def _grade_expr(rules: Sequence[_ExceptionRule]) -> str:
    return case_when(
        ((rule.condition, literal(rule.grade)) for rule in rules), "'not_confirmed'"
    )


# SQL expression for the exception class that ``grade_single_ticket`` assigns to a refund.
SINGLE_TICKET_GRADE = _grade_expr(_SINGLE_TICKET_RULES)

# Grading input columns, grading output columns, and descriptive columns reported with each case.
GRADING_INPUTS = (
    "ticket_id",
    "has_refund",
    "replacement_issued",
    "order_id",
    "order_inferred",
    "ai_replacement_signal",
)
GRADE_COLUMNS = (
    "case_no",
    "exception_class",
    "evidence_source",
    "cross_ticket_partner",
)
CASE_FACT_COLUMNS = (
    "created_at",
    "customer_id",
    "product_sku",
    "agent_id",
    "refund_amount_norm",
    "refund_reason_code",
)

CONFIDENCE = recode(
    "exception_class", {grade: grade.capitalize() for grade in FLAGGED_CLASSES}
)

REGISTER_FACT_COLUMNS = (
    "ticket_id",
    "created_at",
    "month",
    "quarter",
    "customer_id",
    "order_id",
    "order_join",
    "refund_amount_norm",
    "refund_reason_code",
    "replacement_issued",
    "product_sku",
    "product_name",
    "agent_id",
    "agent_name",
    "agent_team",
    "assigned_team",
    "source_system",
    "customer_message",
    "agent_notes",
)


def replacement_cost(policy: Policy) -> str:
    """Return a SQL expression for unit cost plus the handling surcharge; null when the unit cost is unknown."""
    return f"try_cast(unit_cost_inr + {literal(policy.replacement_surcharge)} AS {AMOUNT_TYPE})"


def _apply_exception_rules(
    refunds: DataFrame, rules: Sequence[_ExceptionRule]
) -> DataFrame:
    return with_columns(
        refunds,
        case_no=case_when(((rule.condition, str(rule.number)) for rule in rules), "0"),
        exception_class=_grade_expr(rules),
        evidence_source=case_when(
            (rule.condition, rule.evidence_source) for rule in rules
        ),
    )


def grade_single_ticket(refunds: DataFrame) -> DataFrame:
    """Grade each refund using only its own replacement flag and signal. This finds all confirmed and likely cases."""
    return _apply_exception_rules(refunds, _SINGLE_TICKET_RULES)


def grade(tickets: DataFrame) -> DataFrame:
    """Return the refunds in ``tickets`` with ``GRADE_COLUMNS`` added.

    ``tickets`` is read twice and must include every replaced ticket for the refunds' orders. The cross-ticket rule
    applies only to refunds that are not themselves flagged as replaced, so the order's lowest replaced ticket id
    always belongs to another ticket, and the join needs only one row per order.
    """
    replacements = aggregate(
        tickets.filter(f"{IS_REPLACED} AND order_id IS NOT NULL"),
        ["order_id"],
        _partner="min(ticket_id)",
    )
    graded = _apply_exception_rules(
        lookup_join_stored(
            tickets.filter("has_refund"), replacements, ["order_id"], "ticket_id"
        ),
        _EXCEPTION_RULES,
    )
    partner_expr = f"IF(case_no = {_CROSS_TICKET_RULE.number}, _partner, NULL)"
    return with_columns(graded, cross_ticket_partner=partner_expr).drop("_partner")


def select_exception_candidates(tickets: DataFrame) -> DataFrame:
    """Prefilter the stored ``tickets`` so that ``grade`` finds every exception without shuffling all refunds.

    A refund that matches no single-ticket rule can be an exception only if its order has a replacement.
    """
    if fits_broadcast(tickets):
        return tickets
    on_replaced_order = bloom_might_contain(
        "order_id", tickets.filter(IS_REPLACED).select("order_id").dropna()
    )
    return tickets.filter(
        expr(f"{SINGLE_TICKET_GRADE} != 'not_confirmed'") | on_replaced_order
    )


def find_cross_ticket_replacements(tickets: DataFrame) -> DataFrame:
    """Return refunds whose order has a replacement on another ticket, with the lowest id and count of those tickets."""
    replacements = lowest_two(tickets.filter(IS_REPLACED), ["order_id"], "ticket_id")
    return with_columns(
        lookup_join_stored(
            tickets.filter("has_refund"),
            replacements,
            ["order_id"],
            "ticket_id",
            how="inner",
        ),
        cross_ticket_partner=lowest_other_member("ticket_id"),
        partner_count=f"members - IF({IS_REPLACED}, 1, 0)",
    ).filter("partner_count > 0")


def repeat_refunds(refunds: DataFrame) -> DataFrame:
    """Return refunds that have the same order and amount as a refund on another ticket."""
    join_keys = ["order_id", "refund_amount_norm"]
    duplicate_groups = lowest_two(refunds, join_keys, "ticket_id").filter("members > 1")
    return with_columns(
        lookup_join_stored(
            refunds, duplicate_groups, join_keys, "ticket_id", how="inner"
        ),
        same_amount_tickets="members",
        other_ticket_id=lowest_other_member("ticket_id"),
    )


def register(
    graded: DataFrame,
    classifier: TextClassifier,
    policy: Policy,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return flagged refunds with their evidence and cost. ``graded`` must include order, product and agent columns."""
    return graded.filter("case_no > 0").selectExpr(
        *passthrough_columns,
        *REGISTER_FACT_COLUMNS,
        "exception_class",
        f"{CONFIDENCE} AS confidence",
        f"{recode('case_no', {rule.number: rule.title for rule in _EXCEPTION_RULES})} AS classification",
        f"{recode('case_no', {rule.number: rule.evidence for rule in _EXCEPTION_RULES})} AS evidence",
        "evidence_source",
        f"{classifier.mentions_replacement('customer_message')} AS customer_message_mentions_replacement",
        f"{ORDER_BASIS} AS order_id_basis",
        f"{_CORROBORATED} AS text_corroborated",
        "cross_ticket_partner",
        f"{replacement_cost(policy)} AS repl_cost_inr",
    )


def select_cases(
    cases: DataFrame, classes: Sequence[str], evidence_sources: Sequence[str]
) -> DataFrame:
    """Filter cases by class and source. Empty ``classes`` matches nothing; empty ``evidence_sources`` allows any source."""
    filtered = cases.filter(is_in("exception_class", classes))
    return (
        filtered.filter(is_in("evidence_source", evidence_sources))
        if evidence_sources
        else filtered
    )


def build_breakdown(graded: DataFrame) -> DataFrame:
    """Aggregate case count and refund value by class, by tier (confirmed), and by order basis and reason (cross-ticket)."""
    is_cross_ticket = "cross_ticket_partner IS NOT NULL"
    buckets = [
        ["'class'", "exception_class"],
        ["'class'", "'total'"],
        [
            "'confirmed_by_tier'",
            "IF(exception_class = 'confirmed', coalesce(string(agent_tier), 'unknown'), NULL)",
        ],
        ["'cross_ticket_by_basis'", f"IF({is_cross_ticket}, {ORDER_BASIS}, NULL)"],
        [
            "'cross_ticket_by_reason'",
            f"IF({is_cross_ticket}, coalesce(refund_reason_code, 'unknown'), NULL)",
        ],
    ]
    group_keys = ["breakdown", "bucket"]
    cases = graded.filter("case_no > 0").selectExpr(
        "refund_amount_norm", explode_rows(group_keys, buckets)
    )
    default_rows = constant_rows(
        graded.sparkSession,
        group_keys,
        [("class", grade) for grade in (*FLAGGED_CLASSES, "total")],
    )
    return aggregate(
        union_by_name(cases.filter("bucket IS NOT NULL"), default_rows),
        group_keys,
        cases="count(refund_amount_norm)",
        refund_value=total("refund_amount_norm"),
    )


def class_counts() -> dict[str, str]:
    """Return a count expression for each flagged class, keyed by class name."""
    return {
        grade: f"count_if(exception_class = '{grade}')" for grade in FLAGGED_CLASSES
    }


def monthly_leakage(graded: DataFrame, policy: Policy) -> DataFrame:
    """Compute class counts, the confirmed rate with its Wilson interval, and replacement cost by month and team."""
    cost_expr = replacement_cost(policy)
    counts = aggregate(
        with_columns(graded, agent_team="coalesce(agent_team, 'unknown')"),
        ["month", "agent_team"],
        refunds="count(*)",
        **class_counts(),
        confirmed_cost_inr=total(cost_expr, "exception_class = 'confirmed'"),
        likely_cost_inr=total(cost_expr, "exception_class = 'likely'"),
    )
    with_rates = with_columns(
        counts,
        confirmed_rate=safe_divide("confirmed", "refunds"),
        **wilson_interval("confirmed", "refunds"),
    )
    return with_rates.selectExpr(
        "* EXCEPT (confirmed_cost_inr, likely_cost_inr)",
        "confirmed_cost_inr",
        "likely_cost_inr",
    )
