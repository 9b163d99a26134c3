"""Tests comparing the multi-delivery audit with the reference SQL run per delivery. The inline files are synthetic."""

import hashlib
import json
from datetime import date
from decimal import Decimal

import pytest

from refundry.jobs import intake
from refundry.sources.schemas import (
    DELIVERY_FILES,
    LINE_NUMBER_COLUMNS,
    REQUIRED_COLUMNS,
)
from tests.comparison import ReferenceResults, assert_same_rows
from tests.rows import collect_by_key, read_table
from tests.test_full_run import hash_files
from tests.test_intake import write_landing_files, parse_records

COLUMN_PARSERS = {
    **dict.fromkeys(("order_date", "from_date", "to_date"), date.fromisoformat),
    **dict.fromkeys(("order_value_inr", "retail_price_inr", "unit_cost_inr"), Decimal),
    **dict.fromkeys(("qty", "tier"), int),
}
HEADER = "ticket_id,source_system,created_at,customer_id,product_sku,order_id,refund_amount_inr,replacement_issued\n"
VALID_DROP = {
    "tickets.csv": HEADER
    + "T:1,legacy_fd,2026-01-05 10:00,C1,S1,O1,5000,N\n"
    + "T:1,helpdesk,2026-01-05 10:00,C1,S1,O1,50,Y\n"
    + "T2,helpdesk,2026-01-06 10:00,C1,S1,,20,N\n"
    + "NA,,2026-01-07 10:00,C1,S1,,999,Y\n",
    "orders.csv": "order_id,customer_id,sku,order_date\nO1,C1,S1,2026-01-01\nO2,C1,S1,\n",
    "customers.csv": "customer_id,care_plus\nC1,Y\n",
    "products.csv": "sku,family,retail_price_inr,unit_cost_inr\nS1,Audio,Rs 9, 1.005e2 \n",
    "agents.csv": "agent_id,tier,from_date\nA1,1,2020-01-01\nA2,99999999999,2020-01-01\n",
}
DROPS = {
    1: VALID_DROP,
    # Reuses the IDs from drop 1, but without its replacement, its order or its quarantined ticket.
    2: VALID_DROP
    | {
        "tickets.csv": HEADER
        + "T2,legacy_fd,,C1,S1,O1,700,N\nT:1,helpdesk,2026-01-06 10:00,C1,S1,,,N\n"
    }
    | {"orders.csv": "order_id\n"},
    3: VALID_DROP | {"tickets.csv": HEADER},
    4: VALID_DROP
    | {"orders.csv": "order_id,order_date\nO1,2026-01-01\nO1,soon\n", "agents.csv": ""},
    5: VALID_DROP | {"customers.csv": "customer_id\nchanged\nchanged\n"},
    6: {"readme.txt": "nothing else came"},
}


def to_file_rows(drops):
    return [
        {"drop_id": drop_id, "file_name": name, "file_text": text}
        for drop_id, files in drops.items()
        for name, text in files.items()
    ]


def make_listing_rows(drop_id):
    entries = (
        f"{hashlib.sha256(text.encode()).hexdigest()} {name}"
        for name, text in VALID_DROP.items()
    )
    return [{"drop_id": drop_id, "entry": entry} for entry in entries]


def parse_drop_tables(files):
    """Parse one drop's files and return the valid rows per source table and the count missing a required value."""
    rows, rejected_count = {}, 0
    for table, name in DELIVERY_FILES.items():
        records = [
            {key: COLUMN_PARSERS.get(key, str)(cell) for key, cell in record.items()}
            for record in parse_records(files[name])
        ]
        numbered = (
            record | {LINE_NUMBER_COLUMNS.get(table): number}
            for number, record in enumerate(records, 1)
        )
        rows[table] = [
            record for record in numbered if set(REQUIRED_COLUMNS[table]) <= set(record)
        ]
        rejected_count += len(records) - len(rows[table])
    return rows, rejected_count


def test_delivery_audit_matches_reference_for_each_sample_drop(
    spark, medium_tables, tables, tmp_path
):
    metrics = collect_by_key(
        intake.delivery_audit(spark, medium_tables, out_dir=str(tmp_path)), "drop_id"
    )
    landed_files = read_table(medium_tables, "landed_files")
    rules = read_table(medium_tables, "text_rules")
    manifest_drop_ids = {
        record["drop_id"] for record in read_table(medium_tables, "file_manifest")
    }
    checksum_passed = collect_by_key(
        intake.checksum_audit(spark, medium_tables), "drop_id", "passed"
    )
    assert {drop_id: row.status for drop_id, row in metrics.items()} == {
        drop_id: (
            "checksum_failed"
            if drop_id in manifest_drop_ids and not checksum_passed[drop_id]
            else "audited" if accepted else "invalid"
        )
        for drop_id, accepted in collect_by_key(
            intake.csv_drop_validation(spark, medium_tables), "drop_id", "accepted"
        ).items()
    }
    result_names = intake.DELIVERY_RESULTS[2:]
    stored_rows = {
        name: intake.delivery_results(spark, str(tmp_path), result=name).collect()
        for name in result_names
    }
    audited = [row for row in metrics.values() if row.status == "audited"]
    assert len(audited) >= 3
    for row in audited:
        drop_files = {
            file["file_name"]: file["file_text"]
            for file in landed_files
            if file["drop_id"] == row.drop_id
        }
        rows, rejected_count = parse_drop_tables(drop_files)
        reference = ReferenceResults(tables(**rows, text_rules=rules))
        for name in result_names:
            columns = reference.table(name).columns
            actual = [
                [record[column] for column in columns]
                for record in stored_rows[name]
                if record.drop_id == row.drop_id
            ]
            assert_same_rows(actual, reference.table(name).fetchall())
        (board_pack,), tickets = reference.rows("board_pack"), reference.rows(
            "canonical_tickets"
        )
        confirmed = (
            case
            for case in reference.rows("exception_register")
            if case["exception_class"] == "confirmed"
        )
        expected = board_pack | {
            "set_aside": rejected_count,
            "tickets": len(tickets),
            "dropped_rows": len(reference.rows("dropped_duplicates")),
            "inferred_orders": sum(
                ticket["order_join"] == "fallback_cust_sku" for ticket in tickets
            ),
            "confirmed_cost_inr": sum(case["repl_cost_inr"] or 0 for case in confirmed),
        }
        assert list(row[2:]) == [expected[name] for name in row.__fields__[2:]]


@pytest.mark.parametrize("source", ["table", "folder"])
def test_audit_isolates_drops_quarantines_invalid_and_overwrites_on_rerun(
    spark, tables, tmp_path, source
):
    manifest = [*make_listing_rows(1), *make_listing_rows(5), *make_listing_rows(99)]
    out_dir = str(tmp_path / "out")

    def run_audit(name, drops, **options):
        if source == "folder":
            options["landing_dir"] = write_landing_files(
                tmp_path / name, to_file_rows(drops)
            )
        folder = tables(
            file_manifest=manifest,
            landed_files=to_file_rows(drops) if source == "table" else [],
        )
        hashes_before = hash_files(tmp_path / name)
        metrics = intake.delivery_audit(
            spark, folder, out_dir=out_dir, **options
        ).collect()
        assert hash_files(tmp_path / name) == hashes_before
        return {row.drop_id: row[1:] for row in metrics}

    def read_result(result_name):
        return intake.delivery_results(spark, out_dir, result=result_name)

    assert run_audit("first", DROPS) == {
        1: ("audited", 3, 2, 1, 1, 5070, 70, 2, 1, 0, 1, Decimal("440.50"), 21),
        2: ("audited", 1, 2, 0, 0, 700, 7, 1, 0, 0, 0, 0, 21),
        3: ("audited", 2, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 26),
        4: ("invalid", *[None] * 12),
        5: ("checksum_failed", *[None] * 12),
        6: ("invalid", *[None] * 12),
    }
    assert collect_by_key(
        read_result("exception_register"),
        "ticket_id",
        "drop_id",
        "order_id",
        "cross_ticket_partner",
    ) == {
        "T:1": (1, "O1", None),
        "T2": (1, "O1", "T:1"),
    }
    quarantined = {row[:3]: row for row in read_result("quarantine").collect()}
    assert (
        quarantined[4, None, None].reason
        == "missing_files: agents.csv; repeated_keys: 1; bad_dates: 1"
    )
    assert (
        quarantined[5, None, None].reason
        == "checksums: 4 matched, 1 mismatched; repeated_keys: 1"
    )
    assert quarantined[5, "customers.csv", None].reason == "mismatched"
    assert quarantined[1, "tickets.csv", 4].reason == "lacks ticket_id,source_system"
    assert (
        json.loads(quarantined[1, "tickets.csv", 4].record)["refund_amount_inr"]
        == "999"
    )

    unselected_drop_hashes = {
        path: digest
        for path, digest in hash_files(out_dir).items()
        if "drop_id=2" in str(path)
    }
    rerun_metrics = run_audit(
        "second", DROPS | {1: DROPS[5], 4: VALID_DROP, 2: DROPS[6]}, drop_ids=[1, 4]
    )
    assert {drop_id: row[0] for drop_id, row in rerun_metrics.items()} == {
        1: "checksum_failed",
        4: "audited",
    }
    assert sorted(
        row.drop_id for row in read_result("canonical_tickets").collect()
    ) == [2, 2, 4, 4]
    assert set(collect_by_key(read_result("figures"), "drop_id")) == set(DROPS)
    assert (
        unselected_drop_hashes
        and unselected_drop_hashes.items() <= hash_files(out_dir).items()
    )


def test_audit_returns_no_rows_without_deliveries(spark, tables):
    assert intake.delivery_audit(spark, tables()).collect() == []
