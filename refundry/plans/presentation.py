"""Display sort order for each report. Sorting is applied last to avoid sorting intermediate results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from refundry.functions.sql import recode
from refundry.operators.frames import sort_by
from refundry.plans.reconciliation import STEP_NOTES
from refundry.policy import FLAGGED_CLASSES, REVIEW_CLASSES


def _sort_key_from_values(column: str, values: Iterable[str]) -> str:
    return recode(column, {value: index for index, value in enumerate(values)})


_PERIOD_SORT_KEYS = ("grain", "period")
_QUARTER_SORT_KEYS = ("quarter = 'TOTAL'", "quarter")
_SIGNOFF_SORT_KEYS = (
    _sort_key_from_values("exception_class", REVIEW_CLASSES),
    "signoff",
)
_AGENT_SORT_KEYS = ("team", "agent_id", "tier", "site")

_REPORT_SORT_KEYS = {
    "quarterly_bridge": _QUARTER_SORT_KEYS,
    "bridge_waterfall": (*_QUARTER_SORT_KEYS, "step_order", "step_no"),
    "reconciliation_ledger": (
        "section",
        "period",
        _sort_key_from_values("item", STEP_NOTES),
        "item",
    ),
    "period_restatement": ("month",),
    "period_refunds": _PERIOD_SORT_KEYS,
    "reason_period_pivot": _PERIOD_SORT_KEYS,
    "volume_rate_trend": _PERIOD_SORT_KEYS,
    "reason_summary": ("-refund_value", "refund_reason_code"),
    "refund_incidence": ("dimension", "-refund_value", "dimension_value"),
    "facet_values": ("facet", "sort_no"),
    "agent_monthly": ("month", *_AGENT_SORT_KEYS),
    "agent_totals": _AGENT_SORT_KEYS,
    "team_drilldown": ("list_no",),
    "team_summary": ("-refund_value", "agent_team", "agent_tier"),
    "agent_reason_mix": ("-gw_delta_vs_team", "agent_id"),
    "exception_register": (
        _sort_key_from_values("exception_class", FLAGGED_CLASSES),
        "created_at IS NULL",
        "created_at",
        "ticket_id",
    ),
    "exception_signoff": (*_SIGNOFF_SORT_KEYS, "ticket_id"),
    "exception_signoff_totals": _SIGNOFF_SORT_KEYS,
    "monthly_leakage": ("month", "agent_team"),
    "target_sensitivity": ("basis", "-residual_rate"),
    "catchall_review_table": ("section", "metric"),
    "quality_checks": ("check_group", "check_name"),
    "validation_figures": (
        "section",
        "try_cast(subject AS BIGINT)",
        "subject",
        "metric",
    ),
    "run_verification": ("tier", "result_name"),
    "board_pack": ("raw_total",),
    "policy_change_effect": ("scope", "agent_team"),
    "review_summary": ("sheet_id",),
    "review_disagreements": ("sheet_id", "review_line"),
    "rule_gap_discovery": (
        "-unexplained_notes",
        "wording",
        "-spelling_notes",
        "spelling",
    ),
}


def sort_report(name: str, report: DataFrame) -> DataFrame:
    """Sort the named report. Anonymise first: sorting by real ids would allow pseudonyms to be re-identified."""
    return sort_by(report, *_REPORT_SORT_KEYS[name])
