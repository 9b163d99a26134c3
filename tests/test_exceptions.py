"""Tests for text rules, exception grading and the business case. All notes and messages are synthetic."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from refundry import Desk, Policy
from refundry.jobs import exceptions, text
from refundry.operators.frames import with_columns
from refundry.sources.tables import MissingInputError
from tests.rows import (
    collect_by_key,
    make_export_line,
    make_order,
    make_product,
    read_csv,
    read_json,
    make_rule,
    write_table,
)

NOTES = {
    "declined": "replacement declined",
    "both": "refund + replacement",
    "mention": "asked for a reship",
    "none": None,
}


def test_topic_rules_prefer_agent_notes_over_customer_message(spark, tables):
    cases = {
        ("courier says PKP \n missed", None): ("return_qc", "notes"),
        ("goodwill", "charged twice"): ("goodwill", "notes"),
        ("cx ok", "blah " * 20_000 + "duplicate txn"): ("dup_payment", "message"),
        ("please cancel", None): ("cancel", "notes"),
        ("colis ÉGARÉ", None): ("lost_transit", "notes"),
        ("incident filed", "hello"): ("unknown", "none"),
    }
    export = [
        make_export_line(note, agent_notes=note, customer_message=message)
        for note, message in cases
    ]
    topics = collect_by_key(
        text.ticket_topics(spark, tables(ticket_export=export)),
        "ticket_id",
        "ai_topic",
        "ai_topic_source",
    )
    assert topics == {note: expected for (note, _), expected in cases.items()}


def test_starter_rules_apply_only_when_enabled_in_policy(spark, tmp_path):
    cases = {
        "customer was charged twice, reversed Rs 900": ("dup_payment", "none"),
        "saw a duplicate txn": ("dup_payment", "none"),
        "order cancelled at the warehouse": ("cancel", "none"),
        "promo missing at checkout": ("price_adj", "none"),
        "return received, item passed inspection": ("return_qc", "none"),
        "courier says pkp missed": ("return_qc", "none"),
        "box arrived  CRUSHED": ("damaged_wrong", "none"),
        "parcel undelivered after two weeks": ("lost_transit", "none"),
        "unit beyond repair": ("warranty", "none"),
        "courtesy credit approved": ("goodwill", "none"),
        "neutral feedback, incident filed, no bother": ("unknown", "none"),
        "gave both the money and a spare": ("unknown", "both_remedies_stated"),
        "okayed refund + replacement": ("unknown", "both_remedies_stated"),
        "paid out, a unit was also shipped": ("unknown", "both_remedies_stated"),
        "replacement declined, money sent": ("unknown", "declined_or_not_given"),
        "offered a replacement first": ("unknown", "declined_or_not_given"),
        "wanted rplc, told rfnd only": ("unknown", "declined_or_not_given"),
        "asked about a reship": ("unknown", "replacement_mentioned"),
    }
    export = [make_export_line(note, "1", agent_notes=note) for note in cases]
    write_table(tmp_path / "ticket_export.parquet", "ticket_export", export)
    with pytest.raises(MissingInputError, match="text_rules"):
        text.classified_refunds(spark, str(tmp_path))
    classified_df = text.classified_refunds(
        spark, str(tmp_path), policy=Policy(starter_rules=True)
    )
    assert (
        collect_by_key(classified_df, "ticket_id", "ai_topic", "ai_replacement_signal")
        == cases
    )


def test_large_rulebook_is_not_truncated(spark, tables):
    rules = [
        make_rule("topic", f"topic{number}", f"cue{number}") for number in range(5001)
    ]
    assert len(Desk(spark, tables(text_rules=rules)).rulebook.topics) == 5001


def test_exception_evidence_materialises_only_requested_ticket_text(spark, tables):
    folder = tables(
        ticket_export=[
            make_export_line(ticket_id, "1", agent_notes=f"reship for {ticket_id}")
            for ticket_id in ("mine", "other")
        ]
    )
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(scratch_dir.rglob("*.parquet"))
    evidence_df = exceptions.exception_evidence(spark, folder, ticket_id="mine")
    assert collect_by_key(evidence_df, "ticket_id", "agent_notes") == {
        "mine": "reship for mine"
    }
    stored_rows = [
        pq.read_table(path).to_pylist()
        for path in set(scratch_dir.rglob("*.parquet")) - existing_files
    ]
    assert stored_rows and "for other" not in str(stored_rows)


def test_reason_codes_are_validated_against_text(spark, tables):
    cases = {
        "fits": (
            "DOA-REPL",
            "crushed",
            ("DOA-REPL|LOST-TRANSIT", True, False, False, False),
        ),
        "misfit": (
            "CANCEL",
            "crushed",
            ("DOA-REPL|LOST-TRANSIT", False, False, True, True),
        ),
        "uncoded": (None, "cancel", ("CANCEL", False, False, True, True)),
        "hidden_reason": ("GW-OTHER", "cancel", ("CANCEL", False, True, False, True)),
        "real_goodwill": (
            "GW-OTHER",
            "good will",
            ("GW-OTHER", True, False, False, False),
        ),
        "only_both": ("CANCEL", "also shipped", ("", None, False, False, True)),
    }
    export = [
        make_export_line(name, "1", refund_reason_code=code, agent_notes=note)
        for name, (code, note, _) in cases.items()
    ]
    flags = [
        "ai_suggested_codes",
        "ai_code_matches_text",
        "ai_gw_specific_reason",
        "ai_code_mismatch",
        "ai_needs_review",
    ]
    result = collect_by_key(
        text.classified_refunds(spark, tables(ticket_export=export)),
        "ticket_id",
        *flags,
    )
    assert result == {name: expected for name, (_, _, expected) in cases.items()}


def test_invalid_rule_pattern_raises(spark, tables):
    with pytest.raises(ValueError, match="'broken' is invalid"):
        text.ticket_topics(
            spark, tables(text_rules=[make_rule("topic", "broken", "(unclosed")])
        )


def test_custom_classifier_overrides_rules(spark, tables):
    class AlwaysCancelClassifier:
        def add_topics(self, tickets):
            return with_columns(
                tickets,
                ai_topic="'cancel'",
                ai_topic_source="'guess'",
                acceptable_codes="array('CANCEL')",
            )

        def add_signals(self, tickets):
            return with_columns(
                tickets, ai_replacement_signal="'none'", ai_low_info_note="false"
            )

    folder = tables(
        ticket_export=[
            make_export_line(
                "t", "1", refund_reason_code="DOA-REPL", agent_notes="crushed"
            )
        ]
    )
    row = text.classified_refunds(
        spark, folder, classifier=AlwaysCancelClassifier()
    ).first()
    assert (row.ai_topic_source, row.ai_suggested_codes, row.ai_code_mismatch) == (
        "guess",
        "CANCEL",
        True,
    )


def test_replacement_flag_and_text_signal_determine_grade(spark, tables):
    export = [
        make_export_line(
            f"{flag}/{signal}",
            "1",
            replacement_issued=flag,
            agent_notes=note,
            customer_message="refund + replacement",
        )
        for flag in ("Y", "N", "y", None)
        for signal, note in NOTES.items()
    ]
    expected = {f"Y/{signal}": (1, "confirmed") for signal in NOTES} | {
        "Y/declined": (2, "ambiguous")
    }
    for flag in ("N", "y", None):
        expected |= {f"{flag}/{signal}": (0, "not_confirmed") for signal in NOTES}
        expected |= {f"{flag}/both": (3, "likely"), f"{flag}/mention": (4, "ambiguous")}
    grades_df = exceptions.exception_grades(spark, tables(ticket_export=export))
    assert (
        collect_by_key(grades_df, "ticket_id", "case_no", "exception_class") == expected
    )


def test_cross_ticket_replacements_match_deduplicated_tickets_on_same_order(
    spark, tables
):
    replaced = {"replacement_issued": "Y"}
    export = [
        make_export_line("a", "1", order_id="O1", **replaced),
        make_export_line("b", None, order_id="O1", **replaced),
        make_export_line(
            "inferred",
            "1",
            customer_id="C1",
            product_sku="S1",
            agent_notes=NOTES["declined"],
        ),
        make_export_line("alone", "1", order_id="O404", **replaced),
        make_export_line("unknown_order", "1", order_id="O404"),
        *(
            make_export_line("dropped", None, "legacy_fd", order_id="O3", **replaced),
            make_export_line("dropped", None, order_id="O3"),
        ),
        make_export_line("clear", "1", order_id="O3"),
        *(
            make_export_line("no_order", "1"),
            make_export_line("no_order_either", None, **replaced),
        ),
    ]
    folder = tables(ticket_export=export, shop_orders=[make_order("O1")])
    matches_df = exceptions.replacement_partners(spark, folder)
    assert collect_by_key(
        matches_df, "ticket_id", "cross_ticket_partner", "partner_count", "order_join"
    ) == {
        "a": ("b", 1, "order_id"),
        "inferred": ("a", 2, "fallback_cust_sku"),
        "unknown_order": ("alone", 1, "order_id_not_found"),
    }
    cross_ticket_df = exceptions.exception_grades(spark, folder).filter("case_no = 5")
    assert collect_by_key(cross_ticket_df, "ticket_id", "evidence_source") == {
        "inferred": "cross-ticket/order evidence (order inferred from customer+SKU)",
        "unknown_order": "cross-ticket/order evidence (order_id quoted on ticket)",
    }


@pytest.fixture
def four_cases(tables):
    export = [
        make_export_line(
            "vague", "1", agent_notes=NOTES["mention"], created_at="2025-01-01 10:00"
        ),
        make_export_line(
            "noted",
            "1",
            agent_notes=NOTES["both"],
            customer_message="a new one,\r\nplease",
        ),
        make_export_line(
            "newer", "1", replacement_issued="Y", created_at="2026-03-01 10:00"
        ),
        make_export_line("older", "1", replacement_issued="Y"),
    ]
    return tables(ticket_export=export)


def test_exception_register_is_sorted_by_confidence_then_oldest_first(
    spark, four_cases, tmp_path
):
    exceptions.exception_register(spark, four_cases, out_dir=str(tmp_path))
    written_rows = read_csv(tmp_path / "private/exception_register")
    assert [row["ticket_id"] for row in written_rows] == [
        "older",
        "newer",
        "noted",
        "vague",
    ]
    assert written_rows[2]["customer_message"] == "a new one,\r\nplease"


def test_exceptions_can_be_filtered_and_looked_up_by_ticket_id(spark, four_cases):
    def get_ticket_ids(**filters):
        return set(
            collect_by_key(
                exceptions.exception_explorer(spark, four_cases, **filters), "ticket_id"
            )
        )

    assert get_ticket_ids(classes=[]) == set()
    assert get_ticket_ids(
        classes=["confirmed", "ambiguous"], evidence_sources=["agent note"]
    ) == {"vague"}
    evidence_df = exceptions.exception_evidence(spark, four_cases, ticket_id="noted")
    assert collect_by_key(
        evidence_df, "ticket_id", "evidence_source", "agent_notes"
    ) == {"noted": ("agent note", NOTES["both"])}


def test_savings_scale_with_gap_between_current_and_target_rate(
    spark, tables, tmp_path
):
    # 109 of 1,470 refunds are confirmed exceptions, with a total replacement cost of 193,930.
    export = [
        make_export_line(
            f"t{n}",
            "1",
            replacement_issued="YN"[n >= 109],
            product_sku="dear" if n == 0 else "S1",
        )
        for n in range(1470)
    ]
    export.append(
        make_export_line(
            "before_the_window",
            "1",
            replacement_issued="Y",
            created_at="2025-09-30 23:59",
        )
    )
    folder = tables(
        ticket_export=export,
        products=[make_product("S1", cost="1410"), make_product("dear", cost="4590")],
    )
    business_case = exceptions.business_case(
        spark, folder, out_dir=str(tmp_path)
    ).first()
    assert business_case.avoidable_per_quarter == pytest.approx(55_925.37920489297)
    assert read_json(tmp_path / "processed/business_case") == [
        business_case.asDict()
        | {
            "quarters": [
                "2025Q4",
                "2026Q1",
                "2026Q2",
            ]
        }
    ]
    scenarios_df = exceptions.target_sensitivity(
        spark, folder, policy=Policy(scenario_rates=[0.5, 0.01, 0])
    )
    assert collect_by_key(
        scenarios_df, "scenario", "avoidable_replacement_cost_per_quarter_inr"
    ) == pytest.approx(
        {
            "Current (observed)": 0,
            "Residual 50%": 0,
            "Residual 1% (illustrative target)": business_case.avoidable_per_quarter,
            "Residual 0%": 193_930 / 3,
        }
    )


def test_savings_are_null_without_confirmed_cases(spark, tables):
    business_case = exceptions.business_case(
        spark, tables(ticket_export=[make_export_line("t", "3")])
    ).first()
    assert (
        business_case.current_rate,
        business_case.refund_value_per_quarter,
        business_case.avoidable_per_quarter,
    ) == (0, 1, None)


def test_accounts_are_grouped_transitively_by_quoted_orders(spark, tables):
    orders = [make_order(f"O{n}", customer_id=f"C{n}") for n in range(5)]
    export = [
        make_export_line(f"link{n}", customer_id=f"C{n + 1}", order_id=f"O{n}")
        for n in range(3)
    ]
    export += [
        make_export_line("own", "5", customer_id="C4", order_id="O4"),
        make_export_line("refund", "2.50", customer_id="C0"),
    ]
    groups_df = exceptions.linked_account_groups(
        spark, tables(ticket_export=export, shop_orders=orders)
    )
    expected = {f"C{n}": ("C0", 4, 1, Decimal("2.50")) for n in range(4)}
    assert (
        collect_by_key(
            groups_df,
            "customer_id",
            "group_id",
            "group_size",
            "group_refunds",
            "group_refund_value",
        )
        == expected
    )
