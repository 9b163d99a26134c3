"""End-to-end audit tests covering inputs, outputs, reruns and quality checks."""

import csv
import hashlib
import json
from pathlib import Path

import pytest

from refundry import Audit, Desk
from refundry.jobs import cleaning, full_run, quality
from refundry.operators.frames import with_columns
from refundry.plans.classification import CLASSIFICATION_COLUMNS
from refundry.plans.profiling import DuplicateKeyError
from refundry.sources.tables import MissingInputError, TableReader
from tests.comparison import assert_same_rows
from tests.rows import (
    collect_by_key,
    make_export_line,
    make_order,
    make_product,
    read_csv,
    read_table,
)

# Maps each report's output path to the reference SQL statement its rows must match.
REPORTS = {
    "private/agent_monthly": "agent_monthly",
    "private/agent_totals": "agent_totals",
    "private/exception_register": "exception_register",
    "public/agent_totals": "public_agent_export",
    "public/exception_register": "public_exception_export",
    "public/reconciliation_ledger": "public_ledger",
    "public/reason_summary": "reason_summary",
    "public/target_sensitivity": "target_sensitivity",
    "public/quarterly_bridge": "quarterly_bridge",
    "public/catchall_review_table": "catchall_review_table",
}


def hash_files(folder):
    return {
        path: hashlib.sha256(path.read_bytes()).digest()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def row_counts(result_df):
    return {(row.tier, row.result_name): row.row_count for row in result_df.collect()}


def write_csv(path, rows, **dialect):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.DictWriter(file, sorted(rows[0]), **dialect)
        writer.writeheader()
        writer.writerows(rows)


def test_rows_from_multiple_csv_files_are_ordered_by_file_name(spark, tmp_path):
    for name, size in (("a 1+1%.csv", 1), ("b.csv", 500), ("c.csv", 20)):
        write_csv(
            tmp_path / "tickets.csv" / name,
            [
                {"ticket_id": f"{name}/{n:03d}", "source_system": "x"}
                for n in range(size)
            ],
        )
    ids = [
        row.ticket_id
        for row in TableReader(spark, tmp_path)["ticket_export"]
        .orderBy("export_seq")
        .collect()
    ]
    assert ids == sorted(ids) and len(ids) == 521


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        (
            "order_id,order_date\nO1,01/02/2025\n",
            "unreadable shop_orders.order_date: 01/02/2025",
        ),
        ("order_id,order_date\nO1,NA\n", "shop_orders.order_date is missing"),
        ("order_id,order_date\nO1,2025-01-02,stray\n", "more fields than"),
        ("O1,2025-01-02\n", "has no header"),
    ],
)
def test_malformed_csv_input_raises(spark, tmp_path, text, problem):
    (tmp_path / "orders.csv").write_text(text)
    with pytest.raises(Exception, match=problem):
        TableReader(spark, tmp_path)["shop_orders"].collect()


def test_all_missing_inputs_are_reported_before_writing(spark, tmp_path):
    (tmp_path / "orders.csv").write_text("order_id\n")
    with pytest.raises(
        MissingInputError,
        match="ticket_export, shop_customers, products, agent_roster, text_rules",
    ):
        full_run.refund_audit_run(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_output_path_overlapping_input_raises(spark, tables):
    folder = tables()
    with pytest.raises(ValueError, match="overlaps the input"):
        full_run.refund_audit_run(spark, folder, out_dir=f"{folder}/products.parquet")


def test_unmanaged_output_directory_is_not_overwritten(spark, tables, tmp_path):
    unmanaged_file = tmp_path / "processed/dropped_duplicates/notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep me")
    with pytest.raises(FileExistsError, match="not written by this library"):
        cleaning.dropped_duplicates(spark, tables(), out_dir=str(tmp_path))
    assert unmanaged_file.read_text() == "keep me"


def test_validation_report_raises_on_duplicate_lookup_keys(spark, tables):
    with pytest.raises(DuplicateKeyError):
        full_run.validation_report(
            spark, tables(shop_orders=[make_order("O1"), make_order("O1")])
        )


def test_verification_checks_stored_outputs_without_modifying_them(
    spark, tables, tmp_path
):
    folder = tables(
        ticket_export=[
            make_export_line("t", "900", "legacy_fd"),
            make_export_line("t", "9", refund_reason_code="CANCEL"),
        ]
    )
    full_run.refund_audit_run(spark, folder, out_dir=str(tmp_path))
    passed_before = set(
        collect_by_key(
            quality.quality_checks(spark, folder, run_dir=str(tmp_path)).filter(
                "passed"
            ),
            "check_name",
        )
    )
    for part_file in list(tmp_path.glob("processed/canonical_tickets/*/*.parquet")):
        part_file.with_name(f"copy-of-{part_file.name}").write_bytes(
            part_file.read_bytes()
        )
    hashes_before = hash_files(tmp_path)

    report_df = full_run.stored_run_verification(
        spark, folder, run_dir=str(tmp_path), out_dir=str(tmp_path / "sign-off")
    )
    assert report_df.filter("result_name = 'canonical_tickets'").first()[2:6] == (
        2,
        18,
        9,
        False,
    )
    check_results = read_csv(tmp_path / "sign-off/public/quality_checks")
    passed_after = {
        row["check_name"] for row in check_results if row["passed"] == "true"
    }
    assert {
        "bridge_closes",
        "kept_ids_unique",
        "reason_value",
    } <= passed_before - passed_after
    assert report_df.first().checks_passed == len(passed_after)
    assert hashes_before.items() <= hash_files(tmp_path).items()

    (tmp_path / "private/agent_totals").rename(tmp_path / "private/mislaid")
    (tmp_path / "public/reason_summary/extra.csv").write_text("not,the,header\n1,2,3\n")
    with pytest.raises(
        MissingInputError, match=": private/agent_totals, public/reason_summary$"
    ):
        full_run.board_pack(spark, folder, run_dir=str(tmp_path))


def test_classifiers_are_compared_with_baseline_and_written_separately(
    spark, tables, tmp_path
):
    export = [
        make_export_line("confirmed", "10", replacement_issued="Y", product_sku="S1"),
        make_export_line(
            "likely if understood", "20", agent_notes="Refund + SWAP", product_sku="S1"
        ),
        make_export_line(
            "ambiguous if understood",
            "40",
            agent_notes="swapped?",
            customer_message="a swap please",
        ),
        make_export_line(
            "new topic",
            "600",
            customer_message="pls cncl",
            refund_reason_code="GW-OTHER",
        ),
    ]
    folder = tables(ticket_export=export, products=[make_product("S1")])
    impact_df = full_run.classifier_impact(spark, folder, out_dir=str(tmp_path))
    assert_same_rows(
        impact_df.drop("checks_passed").collect(),
        [
            ("rules-v1", 1, 0, 0, 0.25, 740 / 3 * 0.96, 0.0, 0, 0, 0, 0, 0),
            (
                "rules-v1-glossary",
                1,
                1,
                1,
                0.25,
                740 / 3 * 0.96,
                740 / 3,
                1,
                2,
                1,
                2,
                60,
            ),
        ],
    )
    for name, expected_mentions in (
        ("rules-v1", ["false"]),
        ("rules-v1-glossary", ["false", "false", "true"]),
    ):
        assert (
            json.loads((tmp_path / name / "run.json").read_text())["classifier"] == name
        )
        register = read_csv(tmp_path / name / "private/exception_register")
        assert [
            case["customer_message_mentions_replacement"] for case in register
        ] == expected_mentions
        passed_count = sum(
            row["passed"] == "true"
            for row in read_csv(tmp_path / name / "public/quality_checks")
        )
        assert (
            collect_by_key(impact_df, "classifier", "checks_passed")[name]
            == passed_count
        )


def test_every_audit_result_is_accessible_by_name(spark, small_tables, stated):
    audit = Audit(Desk(spark, small_tables))
    for name, result_df in audit.compute(*Audit.names()).items():
        assert_same_rows(
            result_df.select(stated.table(name).columns).collect(),
            stated.table(name).fetchall(),
        )
    with pytest.raises(KeyError):
        audit["desk"]


@pytest.mark.parametrize(
    ("damage", "caught_by"),
    [
        (
            lambda df: df.filter("ticket_id != 'pair'"),
            {
                "rows_add_up",
                "dropped_ids_kept",
                "unique_ids",
                "canon_count",
                "bridge_closes",
            },
        ),
        (
            lambda df: df.union(df),
            {"kept_ids_unique", "exception_ids_unique", "canon_total", "bridge_closes"},
        ),
        (
            lambda df: with_columns(
                df, refund_amount_norm="refund_amount_raw", scale_divisor="1"
            ),
            {"divisor_fits_source", "canon_total", "monthly_totals"},
        ),
    ],
    ids=["a ticket is lost", "tickets are doubled", "paise are not converted"],
)
def test_quality_checks_detect_corrupted_fact_table(spark, tables, damage, caught_by):
    export = [
        make_export_line("pair", "900", "legacy_fd"),
        make_export_line("pair", "9", replacement_issued="Y"),
        make_export_line("old", "400", "legacy_fd"),
    ]
    desk = Desk(spark, tables(ticket_export=export))
    corrupted_audit = Audit(
        desk, canonical_tickets=damage(Audit(desk).canonical_tickets)
    )
    assert caught_by <= set(
        collect_by_key(
            corrupted_audit.quality_checks.filter("NOT passed"), "check_name"
        )
    )
