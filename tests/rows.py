"""Builders for small input tables. All people, texts and ids in the tests are synthetic."""

from __future__ import annotations

import csv
import itertools
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from refundry.sources.schemas import SCHEMAS

_line_numbers = itertools.count(1)


def make_export_line(
    ticket_id: str, amount: str | None = None, source: str = "helpdesk", **fields
) -> dict:
    """Build a ticket export line. By default, `export_seq` increases with each call."""
    return {
        "ticket_id": ticket_id,
        "source_system": source,
        "created_at": "2026-01-15 10:00",
        "status": "resolved",
        "refund_amount_inr": amount,
        "replacement_issued": "N",
        "export_seq": next(_line_numbers),
        "exported_at": datetime(2026, 2, 1),
        **fields,
    }


def make_order(
    order_id: str,
    day: str = "2026-01-01",
    customer_id: str | None = "C1",
    sku: str | None = "S1",
    **fields,
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "sku": sku,
        "order_date": date.fromisoformat(day),
        **fields,
    }


def make_product(
    sku: str, price: str | None = "1000", cost: str | None = "400", **fields
) -> dict:
    return {
        "sku": sku,
        "retail_price_inr": price and Decimal(price),
        "unit_cost_inr": cost and Decimal(cost),
        **fields,
    }


def make_assignment(
    agent_id: str, start: str = "2020-01-01", end: str | None = None, **fields
) -> dict:
    return {
        "roster_line": next(_line_numbers),
        "agent_id": agent_id,
        "name": f"Name of {agent_id}",
        "team": "Chat",
        "site": "North",
        "tier": 1,
        "from_date": date.fromisoformat(start),
        "to_date": end and date.fromisoformat(end),
        **fields,
    }


def sheet_row(
    prediction: str | None, label: str | None, sheet_id: int = 1, **fields
) -> dict:
    return {
        "review_line": next(_line_numbers),
        "sheet_id": sheet_id,
        "existing_prediction": prediction,
        "human_label": label,
        **fields,
    }


def make_rule(rule_set: str, label: str, pattern: str, *codes: str | None) -> dict:
    return {
        "rule_order": next(_line_numbers),
        "rule_set": rule_set,
        "rule_label": label,
        "cue_pattern": pattern,
        "acceptable_codes": list(codes),
    }


RULES = [
    make_rule(
        "topic", "dup_payment", "(charged|billed) twice|duplicate txn", "DUP-PAYMENT"
    ),
    make_rule("topic", "cancel", "CANCEL", "CANCEL"),
    make_rule("topic", "return_qc", "(pickup|pkp) missed", "RETURN-QC-OK"),
    make_rule(
        "topic",
        "damaged_wrong",
        "crushed|(^|[^a-z0-9])dent([^a-z0-9]|$)",
        "LOST-TRANSIT",
        "DOA-REPL",
        None,
        "DOA-REPL",
    ),
    make_rule("topic", "lost_transit", "courier|égaré", "LOST-TRANSIT"),
    make_rule("topic", "goodwill", "good ?will", "GW-OTHER"),
    make_rule(
        "signal",
        "declined_or_not_given",
        "replacement.{0,12}declined|offered (a )?replacement|rfnd only",
    ),
    make_rule(
        "signal", "both_remedies_stated", "refund ?[+&] ?replacement|also shipped"
    ),
    make_rule("signal", "replacement_mentioned", "replacement|re-?ship|new one"),
]


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), path)


def write_tables(directory: Path, **rows: list[dict]) -> str:
    """Write all input tables and return the directory. Omitted tables are empty, but `text_rules` defaults to `RULES`."""
    for name in SCHEMAS:
        write_table(
            directory / f"{name}.parquet",
            name,
            rows.get(name, RULES if name == "text_rules" else []),
        )
    return str(directory)


def read_table(directory: str, name: str) -> list[dict]:
    return pq.read_table(f"{directory}/{name}.parquet").to_pylist()


def read_csv(directory: Path) -> list[dict]:
    """Read the rows of a report's CSV part files, in file order."""
    rows = []
    for part in sorted(directory.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_json(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for part in sorted(directory.glob("*.json"))
        for line in part.read_text().splitlines()
    ]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect `df` into a dict from its unique key to one column, a tuple of several, or the full row if none are given."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows), f"{key} repeats"
    if len(columns) == 1:
        return {row[key]: row[columns[0]] for row in rows}
    return {row[key]: tuple(row[name] for name in columns) or row for row in rows}
