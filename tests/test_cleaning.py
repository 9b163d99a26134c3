"""Test deduplication, unit normalization, lookups and reconciliation against hand-computed expected values."""

from datetime import datetime
from decimal import Decimal

import pytest

from refundry import Desk, Policy
from refundry.jobs import cleaning, quality, reconciliation
from refundry.plans import lookups
from refundry.plans.profiling import DuplicateKeyError
from tests.awkward import generate_edge_case_tables
from tests.comparison import ReferenceResults
from tests.rows import (
    make_assignment,
    collect_by_key,
    make_export_line,
    make_order,
    make_product,
)


def test_deduplication_keeps_earliest_record_from_preferred_source(spark, tables):
    repeated_line = make_export_line("repeated", "5")
    export = [
        *(
            make_export_line("pair", "75000", "legacy_fd"),
            make_export_line("pair", "750"),
        ),
        *(make_export_line("same", "1"), make_export_line("same", "2")),
        *(
            make_export_line("refund_lost", "900", "legacy_fd"),
            make_export_line("refund_lost", None),
        ),
        *(
            make_export_line("spelling", "150", "legacy_fd"),
            make_export_line("spelling", "7", "Helpdesk"),
        ),
        make_export_line("half", "-0.5", "legacy_fd"),
        *(repeated_line, repeated_line, repeated_line),
    ]
    input_dir = tables(ticket_export=export[::-1])
    assert collect_by_key(
        cleaning.kept_tickets(spark, input_dir),
        "ticket_id",
        "refund_amount_norm",
        "in_reimport_pair",
    ) == {
        "pair": (750, True),
        "same": (1, False),
        "refund_lost": (None, True),
        "spelling": (Decimal("1.50"), True),
        "half": (Decimal("-0.01"), False),
        "repeated": (5, False),
    }
    dropped = sorted(
        (row.ticket_id, row.refund_amount_raw)
        for row in cleaning.dropped_duplicates(spark, input_dir).collect()
    )
    assert dropped == [
        ("pair", 75000),
        ("refund_lost", 900),
        ("repeated", 5),
        ("repeated", 5),
        ("same", 2),
        ("spelling", 7),
    ]
    assert "refund_lost" not in collect_by_key(
        Desk(spark, input_dir).refunds(), "ticket_id"
    )


def test_policy_sets_preferred_source_and_legacy_divisor(spark, tables):
    input_dir = tables(
        ticket_export=[
            make_export_line("t", "5"),
            make_export_line("t", "7000", "old's"),
        ]
    )
    policy = Policy(
        preferred_source="old's", legacy_source="old's", legacy_divisor=1000
    )
    assert (
        cleaning.kept_tickets(spark, input_dir, policy=policy)
        .first()
        .refund_amount_norm
        == 7
    )
    independent_totals_df = reconciliation.independent_totals(
        spark, input_dir, policy=policy
    )
    assert collect_by_key(independent_totals_df, "measure", "value")["canon_total"] == 7


def test_resolves_orders_by_id_or_falls_back_to_latest_prior_order(spark, tables):
    def make_customer_line(ticket_id, day="2026-01-10", **fields):
        return make_export_line(
            ticket_id,
            **{"created_at": f"{day} 00:00", "customer_id": "C1", "product_sku": "S1"}
            | fields,
        )

    orders = [
        make_order("O1", "2020-01-01"),
        make_order("O2", "2026-01-10"),
        make_order("O3", "2026-01-10"),
        make_order("O0", "2026-01-11"),
    ]
    export = [
        *(
            make_customer_line("same_day"),
            make_customer_line("old", "2026-01-09"),
            make_customer_line("too_early", "2019-12-31"),
            make_customer_line("undated", "someday"),
        ),
        *(
            make_customer_line("no_customer", customer_id=None),
            make_customer_line("unknown", order_id="O404"),
            make_customer_line("quoted", order_id="O1"),
        ),
        *(
            make_customer_line("foreign", order_id="O1", customer_id="C2"),
            make_customer_line("both_null", order_id="O9", customer_id=None),
        ),
    ]
    input_dir = tables(
        ticket_export=export, shop_orders=[*orders, make_order("O9", customer_id=None)]
    )
    resolved_df = cleaning.order_resolution(spark, input_dir)
    assert collect_by_key(
        resolved_df, "ticket_id", "order_id", "order_join", "order_cust_mismatch"
    ) == {
        "same_day": ("O3", "fallback_cust_sku", False),
        "old": ("O1", "fallback_cust_sku", False),
        "too_early": (None, "unmatched", False),
        "undated": (None, "unmatched", False),
        "no_customer": (None, "unmatched", False),
        "unknown": ("O404", "order_id_not_found", False),
        "quoted": ("O1", "order_id", False),
        "foreign": ("O1", "order_id", True),
        "both_null": ("O9", "order_id", True),
    }


def test_tickets_match_roster_assignment_effective_on_creation_date(spark, tables):
    roster = [
        make_assignment("A", "2025-01-01", "2025-03-31", team="first"),
        make_assignment("A", "2025-02-01", "2025-02-10", team="loan"),
        make_assignment("A", "2025-06-01", team="entered_early"),
        make_assignment("A", "2025-06-01", team="latest"),
    ]
    expected = {
        "2025-02-10 23:59": ("loan", "in_window"),
        "2025-02-11 00:00": ("first", "in_window"),
        "2025-04-01 00:00": ("latest", "outside_window"),
        "2024-12-31 23:59": ("latest", "outside_window"),
        "2030-01-01 00:00": ("latest", "in_window"),
        "no time": ("latest", "outside_window"),
    }
    export = [
        make_export_line(timestamp, agent_id="A", created_at=timestamp)
        for timestamp in expected
    ] + [make_export_line("stranger", agent_id="Z")]
    result_df = cleaning.roster_assignment(
        spark, tables(ticket_export=export, agent_roster=roster)
    )
    assert collect_by_key(
        result_df, "ticket_id", "agent_team", "roster_match"
    ) == expected | {
        "stranger": (
            None,
            "agent_not_in_roster",
        )
    }


def test_fact_table_matches_reference_with_broadcast_joins_disabled(
    spark, tables, configured
):
    input_dir = tables(**generate_edge_case_tables(seed=2))
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        desk = Desk(spark, input_dir)
        fact_df = desk.canonical(desk.ticket_keys())
        ReferenceResults(input_dir).assert_equal(
            "canonical_tickets", fact_df.dtypes, fact_df.collect()
        )


def test_filtering_orders_to_batch_preserves_lookup_results(spark, tables):
    desk = Desk(spark, tables(**generate_edge_case_tables(tickets=30)))
    orders_df = desk.tables["shop_orders"]
    filtered_orders_df = lookups.filter_relevant_orders(orders_df, desk.export)
    key_stats = lookups.LookupKeyStats(desk.lines())
    inferred_df = lookups.infer_orders(desk.tickets(), filtered_orders_df, key_stats)
    resolved_df = lookups.add_order_details(inferred_df, filtered_orders_df, key_stats)
    assert filtered_orders_df.count() < orders_df.count()
    assert collect_by_key(resolved_df, "ticket_id") == collect_by_key(
        desk.tickets("order_id", "order"), "ticket_id"
    )


def test_rerun_overwrites_fact_table_and_audit_trail(spark, tables, tmp_path):
    first_input_dir = tables(
        ticket_export=[
            make_export_line("a", created_at="2025-01-01 10:00"),
            make_export_line("a"),
            make_export_line("a"),
        ]
    )
    second_input_dir = tables(
        ticket_export=[
            make_export_line("b"),
            make_export_line("b", created_at="never", agent_notes="copy"),
        ]
    )
    for input_dir in (first_input_dir, second_input_dir):
        cleaning.canonical_tickets(spark, input_dir, out_dir=str(tmp_path))
    fact_df = spark.read.parquet(f"{tmp_path}/processed/canonical_tickets")
    assert collect_by_key(fact_df, "ticket_id", "quarter") == {"b": "2026Q1"}
    audit_trail_df = spark.read.parquet(f"{tmp_path}/processed/dropped_duplicates")
    assert collect_by_key(
        audit_trail_df, "ticket_id", "created_at_text", "agent_notes"
    ) == {"b": ("never", "copy")}


def test_duplicate_lookup_keys_are_reported_before_writing_output(
    spark, tables, tmp_path
):
    input_dir = tables(
        shop_orders=[make_order("O1"), make_order("O1"), make_order("O2")],
        products=[make_product("S1"), make_product("S1")],
    )
    with pytest.raises(DuplicateKeyError, match="2 lookup keys repeat.*'S1'.*'O1'"):
        cleaning.canonical_tickets(spark, input_dir, out_dir=str(tmp_path))
    assert not list(tmp_path.iterdir())
    with pytest.raises(DuplicateKeyError):
        quality.join_key_audit(spark, input_dir, strict=True)
    assert (
        collect_by_key(
            quality.join_key_audit(spark, input_dir), "key_name", "largest_group"
        )["customer_id+sku"]
        == 3
    )


def test_quarterly_bridge_assigns_each_export_line_to_its_own_quarter(spark, tables):
    export = [
        make_export_line("moved", "50000", "legacy_fd", created_at="2025-03-31 23:00"),
        make_export_line("moved", "500", created_at="2025-04-01 04:30"),
        make_export_line("legacy", "20000", "legacy_fd", created_at="2025-04-02 10:00"),
        make_export_line("undated", "30", created_at=None),
    ]
    columns = [
        "raw_export_inr",
        "less_reimport_duplicates_inr",
        "less_legacy_paise_scaling_inr",
        "canonical_inr",
        "bridge_check_inr",
    ]
    assert collect_by_key(
        reconciliation.quarterly_bridge(spark, tables(ticket_export=export)),
        "quarter",
        *columns,
    ) == {
        "2025Q1": (50000, -50000, 0, 0, 0),
        "2025Q2": (20500, 0, -19800, 700, 0),
        "unknown": (30, 0, 0, 30, 0),
        "TOTAL": (70530, -50000, -19800, 730, 0),
    }


def test_restatement_distinguishes_late_arriving_from_revised_tickets(spark, tables):
    early = {"exported_at": datetime(2026, 1, 31, 23, 59)}
    late = {"exported_at": datetime(2026, 2, 1)}
    export = [
        make_export_line("revised", "10000", "legacy_fd", **early),
        make_export_line("revised", "120", **late),
        make_export_line("late", "7", **late),
    ]
    export.append(
        make_export_line("next_month", "1", created_at="2026-02-01 00:00", **late)
    )
    result_df = reconciliation.period_restatement(
        spark, tables(ticket_export=export), reported_at=datetime(2026, 2, 1)
    )
    assert [tuple(row) for row in result_df.collect()] == [
        ("2026-01", 1, 100, 2, 127, 1, 7, 20)
    ]
