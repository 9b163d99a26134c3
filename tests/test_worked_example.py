"""Test reports on six synthetic tickets against hand-calculated expected values.

T1  re-imported; refund of 500, exactly at the cap; created one minute before the cutover; no order can be inferred
T2  legacy only; refund of 500.01, just over the cap; created at the cutover; product price is zero
T3  exact duplicate; refund of 300 plus a replacement, so a confirmed exception; note contradicts the reason code
T4  open; refund of 300 with no reason code; inferred order is the same as T3's; agent assignment has expired
T5  no refund; references another customer's order
T6  invalid timestamp; refund of -100 with an unlisted code; no foreign key matches; note makes it a likely exception
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from refundry.jobs import reconciliation, text
from refundry.jobs.catalogue import all_jobs
from refundry.plans.refunds import RefundFilter
from tests.comparison import assert_same_rows
from tests.rows import (
    make_assignment,
    collect_by_key,
    make_export_line,
    make_order,
    make_product,
    sheet_row,
    write_tables,
)

UNTRIMMED_NAME = " Bo  de-Wit "
FIELDS = (
    "created_at",
    "refund_reason_code",
    "customer_id",
    "product_sku",
    "order_id",
    "agent_id",
    "csat_score",
)


def make_ticket(ticket_id, amount, source, *values, **overrides):
    return make_export_line(
        ticket_id, amount, source, **dict(zip(FIELDS, values, strict=True)), **overrides
    )


def sample(name, group, ticket_id, classes=(None, None), topics=(None, None)):
    columns = (
        "predicted_class",
        "reviewer_exception_class",
        "predicted_topic",
        "reviewer_topic",
    )
    labels = dict(zip(columns, (*classes, *topics), strict=True))
    return {
        "sample_name": name,
        "sample_group": group,
        "ticket_id": ticket_id,
        **labels,
    }


FIRST_TICKET_VALUES = ("2025-09-13 23:59", "GW-OTHER", "C1", "S1", None, "A1", "2")
THIRD_TICKET_VALUES = ("2026-01-15 10:00", "CANCEL", "C1", "S1", "O1", "A1", "5")
TABLES = {
    "ticket_export": [
        make_ticket(
            "T1",
            "50000",
            "legacy_fd",
            *FIRST_TICKET_VALUES,
            agent_notes="goodwill rs 500",
        ),
        make_ticket(
            "T1", "500", "helpdesk", *FIRST_TICKET_VALUES, agent_notes="goodwill rs 500"
        ),
        make_ticket(
            "T2",
            "50001",
            "legacy_fd",
            "2025-09-14 00:00",
            "GW-OTHER",
            "C2",
            "S2",
            "O2",
            "A2",
            "4",
        )
        | {"agent_notes": "cancel (499)"},
        *[
            make_ticket(
                "T3",
                "300",
                "helpdesk",
                *THIRD_TICKET_VALUES,
                replacement_issued="Y",
                agent_notes="courier",
            )
        ]
        * 2,
        make_ticket(
            "T4",
            "300",
            "helpdesk",
            "2026-01-15 10:00",
            None,
            "C1",
            "S1",
            None,
            "A2",
            "1",
            status="open",
        ),
        make_ticket(
            "T5",
            None,
            "helpdesk",
            "2026-02-01 00:00",
            None,
            "C2",
            "S1",
            "O1",
            "A1",
            "3",
        ),
        make_ticket(
            "T6",
            "-100",
            "helpdesk",
            "soon",
            "cancel",
            "C9",
            None,
            "O9",
            None,
            None,
            agent_notes="also shipped",
        ),
    ],
    "shop_orders": [
        make_order("O1", channel="web"),
        make_order("O2", "2025-09-01", "C2", "S2", channel="app"),
    ],
    "shop_customers": [{"customer_id": "C1", "care_plus": "Y"}, {"customer_id": "C2"}],
    "products": [make_product("S1", family="Audio"), make_product("S2", "0.00", None)],
    "agent_roster": [
        make_assignment("A1", name="Asha Rao", tier=2),
        make_assignment(
            "A2", end="2025-12-31", name=UNTRIMMED_NAME, team="Voice", tier=10
        ),
    ],
    "review_labels": [
        sheet_row(
            "confirmed", " Confirmed\t", ticket_id="T3", reviewer_type="independent"
        ),
        sheet_row(
            "likely",
            "ambiguous",
            ticket_id="T3",
            reviewer_type="Author ",
            reasoning="unclear",
        ),
        sheet_row("junk", "likely"),
        sheet_row("likely", "maybe"),
        sheet_row("likely", "likely", 2, ticket_id="T1", reviewer_type="ai_assistant"),
        sheet_row("likely", None, 3),
    ],
    "sample_labels": [
        *[
            sample(
                "dev",
                "exc_confirmed",
                "T3",
                ("confirmed", "confirmed"),
                ("cancel", "lost_transit"),
            )
        ]
        * 2,
        sample("dev", "exc_likely", "T6", ("likely", "not_confirmed")),
        sample(
            "dev",
            "random_catchall",
            "T1",
            ("not_confirmed", "likely"),
            ("unknown", "unknown"),
        ),
        sample("holdout", None, "T2", topics=("cancel", "cancel")),
        sample("holdout", "random_coded", "T5", ("not_confirmed", "not_confirmed")),
    ],
}

# Replacing S1 costs 400 + 340, averaged over three quarters. The Wilson interval bounds are for a single trial.
COST = 740 / 3
ONE_OF_ONE_LOW = 1 / 4.8416
NONE_OF_ONE_HIGH = 3.8416 / 4.8416
MONTHLY_CASES = 2814.5 * 2 / 3
VOICE_FILTER_OPTIONS = {"selection": RefundFilter(agent_tier=[10])}
OPTIONS = {
    "refund_selection_totals": VOICE_FILTER_OPTIONS,
    "refund_selection_by_month": VOICE_FILTER_OPTIONS,
}


def nonzero_cells(rows):
    return [
        (row.period, column, value)
        for row in rows
        for column, value in list(row.asDict().items())[2:]
        if value != 0
    ]


# For reports that are long or contain free text, select the subset of the output to compare.
VIEWS = {
    "reason_period_pivot": nonzero_cells,
    "bridge_waterfall": lambda rows: [row[1:] for row in rows if row.quarter == "TOTAL"]
    + [(len(rows),)],
    "catchall_review_table": lambda rows: [
        (row.section.removeprefix("text_derived_"), *row[1:3]) for row in rows
    ],
    "review_disagreements": lambda rows: [row[1:8] for row in rows],
    "data_profile": lambda rows: [
        row for row in rows if row.column_name in ("created_at", "order_id", "to_date")
    ],
    "duplicate_field_diff": lambda rows: [row for row in rows if row[2:] != (1, 0)]
    + [(len(rows),)],
    "refund_cube": lambda rows: [
        row for row in rows if row.grouped_by in ("total", "agent", "month+reason")
    ],
}

EXPECTED = {
    "period_refunds": [
        (grain, period, *metrics)
        for month, quarter, *metrics in (
            ("2025-09", "2025Q3", 2, 1000.01, 500.005),
            ("2026-01", "2026Q1", 2, 600, 300),
            ("unknown", "unknown", 1, -100, -100),
        )
        for grain, period in (("month", month), ("quarter", quarter))
    ],
    "recode_queue": [
        (
            "T2",
            "gw_specific_reason",
            "GW-OTHER",
            "cancel",
            "CANCEL",
            500.01,
            UNTRIMMED_NAME,
            "cancel (499)",
        ),
        (
            "T3",
            "code_mismatch",
            "CANCEL",
            "lost_transit",
            "LOST-TRANSIT",
            300,
            "Asha Rao",
            "courier",
        ),
    ],
    "recode_queue_counts": [
        ("gw_specific_reason", 1, 500.01),
        ("code_mismatch", 1, 300),
    ],
    "reason_period_pivot": [
        (period, f"{measure}_{code}", measure_value)
        for periods, code, count, value in (
            (("2025-09", "2025Q3"), "gw_other", 2, 1000.01),
            (("2026-01", "2026Q1"), "cancel", 1, 300),
            (("unknown", "unknown"), "unlisted", 1, -100),
        )
        for period in periods
        for measure, measure_value in (("count", count), ("value", value))
    ],
    "refund_incidence": [
        ("family", "Audio", 3, 2, 800, 2 / 3, 400),
        ("order_channel", "app", 1, 1, 500.01, 1, 500.01),
        ("order_channel", "web", 2, 1, 300, 0.5, 300),
        ("care_plus", "Y", 2, 2, 800, 1, 400),
        ("product_sku", "S1", 3, 2, 800, 2 / 3, 400),
        ("product_sku", "S2", 1, 1, 500.01, 1, 500.01),
    ],
    "team_summary": [
        ("Chat", 2, 3, 2, 800, 2 / 3, 2 / 3, 400, 0.5, 800 / 1600.01),
        ("Voice", 10, 1, 2, 800.01, 2, 1, 400.005, 0.5, 800.01 / 1600.01),
    ],
    "board_pack": [
        (101301, 1500.01, 5, 2, 750.005, "2026Q1", 600, 1, 1, 1, 3, 1, 500.01)
        + (0.5, COST * 0.98, COST * 0.9, COST, 4 + 5 + 3 + 1, False)
    ],
    "exception_breakdown": [
        ("class", "confirmed", 1, 300),
        ("class", "likely", 1, -100),
        ("class", "ambiguous", 1, 300),
        ("class", "total", 3, 500),
        ("confirmed_by_tier", "2", 1, 300),
        ("cross_ticket_by_basis", "inferred (customer+SKU)", 1, 300),
        ("cross_ticket_by_reason", "unknown", 1, 300),
    ],
    "published_reason_rollup": [
        ("GW-OTHER", False, 2, 1000.01, 100001 / 1200.01, 500.005, 500.005),
        ("CANCEL", False, 1, 300, 30000 / 1200.01, 300, 300),
        ("cancel", False, 1, -100, -10000 / 1200.01, -100, -100),
        ("All", True, 4, 1200.01, 100, 300.0025, None),
    ],
    "facet_values": [
        (facet, value, position)
        for facet, values in {
            "month": ("2025-09", "2026-01", "unknown"),
            "refund_reason_code": ("CANCEL", "GW-OTHER", "cancel"),
            "agent_team": ("Chat", "Voice"),
            "agent_tier": ("2", "10"),
            "agent_name": (UNTRIMMED_NAME, "Asha Rao"),
            "source_system": ("helpdesk", "legacy_fd"),
            "order_channel": ("app", "web"),
        }.items()
        for position, value in enumerate(values, start=1)
    ],
    "unit_scale_evidence": [(1, 1, 0.3, 50, 0.3, None)],
    "source_split": [
        ("helpdesk", 6, 5, 1300, 4, 1000),
        ("legacy_fd", 2, 2, 100001, 1, 500.01),
    ],
    "bridge_waterfall": [
        ("dedupe_first", 1, "raw", 101301, 101301),
        ("dedupe_first", 2, "duplicates", -50300, 51001),
        ("dedupe_first", 3, "scaling", -49500.99, 1500.01),
        ("dedupe_first", 4, "canonical", 1500.01, 1500.01),
        ("scale_first", 1, "raw", 101301, 101301),
        ("scale_first", 2, "scaling", -99000.99, 2300.01),
        ("scale_first", 3, "duplicates", -800, 1500.01),
        ("scale_first", 4, "canonical", 1500.01, 1500.01),
        (4 * 8,),
    ],
    "catchall_metrics": [
        (2, 1000.01, 100001 / 1500.01, 500, 1, 500.01, 50, 50001 / 1500.01, 1, 0, 0)
    ],
    "catchall_review_table": [
        ("headline", "gw_refunds", 2),
        ("headline", "gw_value", 1000.01),
        ("headline", "gw_pct_of_total_value", 66.67),
        ("headline", "gw_over_cap", 1),
        ("headline", "gw_over_cap_value", 500.01),
        ("headline", "gw_over_cap_pct_of_gw", 50),
        ("headline", "gw_over_cap_pct_of_total_value", 33.33),
        ("over_cap_text_signal", "over_cap_text_names_other_reason", 1),
        ("over_cap_text_signal", "over_cap_text_says_goodwill", 0),
        ("over_cap_text_signal", "over_cap_text_uninformative", 0),
        ("category_all_gw_other", "goodwill", 1),
        ("category_all_gw_other", "cancel", 1),
        ("category_above_cap", "goodwill", 0),
        ("category_above_cap", "cancel", 1),
    ],
    "reference_checks": [
        ("agent_in_window", 6, 2, False),
        ("order_customer_agrees", 6, 1, False),
        ("order_sku_agrees", 6, 0, True),
        ("product_found", 6, 2, False),
        ("customer_found", 6, 3, False),
    ],
    "review_by_class": [
        (1, "confirmed", 1, 1, 1),
        (1, "likely", 1, 1, 0),
        (1, "ambiguous", 0, 1, 0),
        (1, "not_confirmed", 0, 0, 0),
        (2, "likely", 1, 1, 1),
        *(
            (2, exception_class, 0, 0, 0)
            for exception_class in ("confirmed", "ambiguous", "not_confirmed")
        ),
    ],
    "reviewer_provenance": [
        (1, 3, 1, 1, 0, 1, 2, "mixed", False),
        (2, 1, 0, 0, 1, 0, 0, "ai", False),
    ],
    "review_disagreements": [
        (1, "T3", "likely", "ambiguous", "unclear", "", True),
        (1, "", "junk", "likely", "", "", False),
        (1, "", "likely", "maybe", "", "", False),
    ],
    "holdout_metrics": [
        ("dev", 4, 2, 1, 1, 0, 2 / 3, 2 / 3, 3, 2, 1, 1, 0, 0, 1),
        ("holdout", 2, 0, 0, 0, 2, None, None, 0, 0, 2, 0, 1, 1, 0),
    ],
    "rule_backtest": [
        ("dev", "class", 4, 2, 2, 0, 0),
        ("dev", "topic", 3, 1, 2, 2, 1),
        ("holdout", "topic", 1, 1, 1, 0, 0),
    ],
    "name_dictionary": [
        ("Bo  de-Wit", 10, 1),
        ("Asha Rao", 8, 2),
        ("de-Wit", 6, 3),
        ("Asha", 4, 4),
        ("Rao", 3, 5),
    ],
    "data_profile": [
        ("ticket_export", "created_at", 8, 0, date(2025, 9, 13), date(2026, 2, 1)),
        ("ticket_export", "order_id", 8, 3, None, None),
        ("shop_orders", "order_id", 2, 0, None, None),
        ("agent_roster", "to_date", 2, 1, date(2025, 12, 31), date(2025, 12, 31)),
    ],
    "duplicate_field_diff": [("cross_source", "refund_amount_inr", 1, 1), (2 * 20,)],
    "cutover_profile": [
        ("legacy_fd", "before", 1, 1, 1, 1, *[datetime(2025, 9, 13, 23, 59)] * 2),
        ("helpdesk", "before", 1, 1, 1, 0, *[datetime(2025, 9, 13, 23, 59)] * 2),
        ("legacy_fd", "after", 1, 1, 0, 0, *[datetime(2025, 9, 14)] * 2),
        (
            "helpdesk",
            "after",
            4,
            3,
            0,
            1,
            datetime(2026, 1, 15, 10),
            datetime(2026, 2, 1),
        ),
        ("helpdesk", "unknown", 1, 1, 0, 0, None, None),
    ],
    "join_coverage": [
        (lookup, outcome, count, count / 6)
        for lookup, outcomes in {
            "order": {
                "order_id": 3,
                "order_id_not_found": 1,
                "fallback_cust_sku": 1,
                "unmatched": 1,
            },
            "roster": {"in_window": 4, "outside_window": 1, "agent_not_in_roster": 1},
            "product": {"found": 5, "not_found": 1},
            "customer": {"found": 5, "not_found": 1},
        }.items()
        for outcome, count in outcomes.items()
    ],
    "volume_rate_trend": [
        ("month", "2025-09", 2, 2, 2, 1, 1000.01, 5 / 3),
        ("month", "2026-01", 2, 1, 1, 1, 600, 5 / 3),
        ("month", "2026-02", 1, 1, 0, 0, 0, 5 / 3),
        ("quarter", "2025Q3", 2, 2, 2, 1, 1000.01, 2.5),
        ("quarter", "2026Q1", 3, 2, 1, 0.5, 600, 2.5),
    ],
    "review_workload": [
        (
            3,
            2,
            2,
            2 / 3,
            MONTHLY_CASES,
            MONTHLY_CASES,
            MONTHLY_CASES / 20,
            MONTHLY_CASES / 20 * 165,
        )
    ],
    "repeat_refunds": [
        ("T3", "O1", "order_id", 300, 2, "T4"),
        ("T4", "O1", "fallback_cust_sku", 300, 2, "T3"),
    ],
    "refund_cube": [
        ("total", "ALL", "ALL", "ALL", 5, 1500.01),
        ("agent", "ALL", "ALL", "A1", 2, 800),
        ("agent", "ALL", "ALL", "A2", 2, 800.01),
        ("agent", "ALL", "ALL", "unknown", 1, -100),
        ("month+reason", "2025-09", "GW-OTHER", "ALL", 2, 1000.01),
        ("month+reason", "2026-01", "CANCEL", "ALL", 1, 300),
        ("month+reason", "2026-01", "unknown", "ALL", 1, 300),
        ("month+reason", "unknown", "cancel", "ALL", 1, -100),
    ],
    "monthly_leakage": [
        ("2025-09", "Chat", 1, 0, 0, 0, 0, 0, NONE_OF_ONE_HIGH, 0, 0),
        ("2025-09", "Voice", 1, 0, 0, 0, 0, 0, NONE_OF_ONE_HIGH, 0, 0),
        ("2026-01", "Chat", 1, 1, 0, 0, 1, ONE_OF_ONE_LOW, 1, 740, 0),
        ("2026-01", "Voice", 1, 0, 0, 1, 0, 0, NONE_OF_ONE_HIGH, 0, 0),
        ("unknown", "unknown", 1, 0, 1, 0, 0, 0, NONE_OF_ONE_HIGH, 0, 0),
    ],
    "note_amount_summary": [(2, 1)],
    "refund_selection_totals": [(2, 800.01, 400.005)],
    "refund_selection_by_month": [
        ("2025-09", "GW-OTHER", 1, 500.01, 500.01),
        ("2026-01", None, 1, 300, 300),
    ],
    "reviewed_order_tickets": [
        ("O1", "T3", True, "Y"),
        ("O1", "T4", True, "N"),
        ("O1", "T5", False, "N"),
    ],
    "order_inference_accuracy": [
        ("0", 1, 0, 0, 0, 0, 0),
        ("1", 2, 2, 1, 1, 1, 0),
        ("2", 0, 0, None, 0, 0, None),
        ("3+", 0, 0, None, 0, 0, None),
    ],
    "policy_change_effect": [
        (
            "all",
            "all",
            2,
            2,
            1,
            0.5,
            -0.5 / math.sqrt(3 / 16),
            2,
            2,
            3,
            4,
            1,
            math.sqrt(2),
        ),
        ("team", "Chat", 1, 2, 1, 0.5, -0.5 / math.sqrt(1 / 3), 1, 2, 2, 4, 2, None),
        ("team", "Voice", 1, 0, 1, None, None, 1, 0, 4, None, None, None),
    ],
}


def to_floats(rows):
    return [
        tuple(float(cell) if type(cell) in (int, Decimal) else cell for cell in row)
        for row in rows
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)
    jobs = all_jobs()

    def run_job(name):
        return jobs[name](spark, input_dir, **OPTIONS.get(name, {})).collect()

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_job, name)
            for name in ("validation_report", "stored_run_verification", *EXPECTED)
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_values(results, name):
    assert_same_rows(
        to_floats(VIEWS.get(name, list)(results[name].result())),
        to_floats(EXPECTED[name]),
    )


def test_validation_report_groups_metrics_by_evidence_type(results):
    actual = {row[:3]: row.value for row in results["validation_report"].result()}
    expected = {
        ("recomputation", "all"): {"checks": 5, "failing": 1},
        ("structural", "all"): {"checks": 21, "failing": 12},
        ("unit_evidence", "all"): {
            "pairs_exact_x100": 1,
            "median_scaled_ratio_legacy": None,
            "notes_quoting": 2,
        },
        ("samples", "dev"): {"n": 4, "tp": 2, "recall": 2 / 3},
        ("samples", "holdout"): {"tn": 2, "precision": None},
        ("review", "1"): {"reviewed": 3, "correct": 1, "fp": 1, "fn": 1},
        ("review", "3"): {"reviewed": 0, "accuracy": None},
    }
    assert len(actual) == 2 + 2 + 8 + 2 * 7 + 3 * 7
    assert {
        group: {name: actual[*group, name] for name in metrics}
        for group, metrics in expected.items()
    } == expected


def test_stored_outputs_reconcile_except_for_uncoded_refunds_and_unrostered_agents(
    results,
):
    reconciled_totals = (1500.01, 1500.01, True)
    register_totals = (3, 500, 500, True)
    rostered_totals = (1600.01, 1500.01, False)
    null_totals = (None, None, None)
    expected = [
        ("processed", "canonical_tickets", 6, *reconciled_totals),
        ("processed", "dropped_duplicates", 2, 50300, 50300, True),
        ("processed", "business_case", 1, *null_totals),
        *(
            (tier, "exception_register", *register_totals)
            for tier in ("private", "public")
        ),
        *(
            (tier, "agent_monthly", 5, *rostered_totals)
            for tier in ("private", "public")
        ),
        *(
            (tier, "agent_totals", 2, *rostered_totals)
            for tier in ("private", "public")
        ),
        ("public", "reason_summary", 3, 1200.01, 1500.01, False),
        (
            "public",
            "reconciliation_ledger",
            5 + 3 * 4 + 2 + 4 + 3 + 3 + 2,
            *reconciled_totals,
        ),
        ("public", "quarterly_bridge", 4, *reconciled_totals),
        ("public", "target_sensitivity", 6, *null_totals),
        ("public", "catchall_review_table", 14, *null_totals),
    ]
    assert_same_rows(
        to_floats(results["stored_run_verification"].result()),
        to_floats((*row, 13) for row in expected),
    )


def test_unit_scale_evidence_counts_pair_with_null_amount_as_mismatch_and_interpolates_median(
    spark, tables
):
    line_args = [
        ("a", "10000", "legacy_fd"),
        ("a", None),
        ("a", "100"),
        ("b", None, "legacy_fd"),
        ("b", "400"),
    ]
    input_dir = tables(
        ticket_export=[make_export_line(*args, product_sku="S1") for args in line_args],
        products=[make_product("S1")],
    )
    assert reconciliation.unit_scale_evidence(spark, input_dir).first() == (
        2,
        0.5,
        0.25,
        10,
        0.4,
        None,
    )


@pytest.mark.parametrize(
    ("catchall", "other", "percentage"),
    [("128.02", "3968.62", 3.13), ("-128.02", "4224.66", -3.13), ("5", "-5", None)],
)
def test_published_percentage_rounds_half_away_from_zero(
    spark, tables, catchall, other, percentage
):
    input_dir = tables(
        ticket_export=[
            make_export_line("a", catchall, refund_reason_code="GW-OTHER"),
            make_export_line("b", other),
        ]
    )
    headline_df = text.catchall_review_table(spark, input_dir).filter(
        "section = 'headline'"
    )
    assert (
        collect_by_key(headline_df, "metric", "value")["gw_pct_of_total_value"]
        == percentage
    )
