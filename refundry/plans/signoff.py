"""Join human review verdicts to cases. Verdicts determine a case's sign-off status but never change its class."""

from __future__ import annotations

from pyspark.sql import DataFrame

from refundry.functions.sql import is_in, total
from refundry.functions.text import normalise_label
from refundry.operators.frames import aggregate
from refundry.plans.exceptions import replacement_cost
from refundry.plans.reviews import filter_reviewed_rows
from refundry.policy import POSITIVE_CLASSES, Policy

_HUMAN_REVIEWER_KINDS = ("independent", "author")
_SIGNOFF_STATUS = """CASE WHEN verdicts IS NULL THEN 'pending'
                    WHEN verdicts = positive_verdicts THEN 'upheld'
                    WHEN verdicts = clearing_verdicts THEN 'cleared'
                    ELSE 'unresolved' END"""


def cases(graded: DataFrame, sheets: DataFrame, policy: Policy) -> DataFrame:
    """Return refunds flagged by the rules or a human, with verdict counts across all sheets and ``signoff`` status.

    Verdicts are aggregated per ticket before the join, so a ticket on multiple sheets does not duplicate rows.
    """
    reviewer_type = normalise_label("reviewer_type")
    count_exprs = {
        "verdicts": "count(*)",
        "positive_verdicts": f"count_if({is_in('label', POSITIVE_CLASSES)})",
        "independent_verdicts": f"count_if({reviewer_type} = 'independent')",
    }
    human_reviews = filter_reviewed_rows(sheets).filter(
        is_in(reviewer_type, _HUMAN_REVIEWER_KINDS)
    )
    verdicts = aggregate(
        human_reviews,
        ["ticket_id"],
        **count_exprs,
        clearing_verdicts="count_if(label = 'not_confirmed')",
    )
    flagged = graded.join(verdicts, "ticket_id", "left").filter(
        "case_no > 0 OR positive_verdicts > 0"
    )
    return flagged.selectExpr(
        "ticket_id",
        "exception_class",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        f"{_SIGNOFF_STATUS} AS signoff",
        "refund_amount_norm",
        f"{replacement_cost(policy)} AS repl_cost_inr",
    )


def totals(signoff_cases: DataFrame) -> DataFrame:
    """Compute the count, refund value and known replacement cost of ``cases`` by class and sign-off status."""
    amount_exprs = {
        "refund_value": total("refund_amount_norm"),
        "repl_cost_inr": total("repl_cost_inr"),
    }
    return aggregate(
        signoff_cases, ["exception_class", "signoff"], cases="count(*)", **amount_exprs
    )
