"""Tests for CSV ingestion, using Python's csv module as the reference. The malformed files are synthetic."""

import csv
import hashlib
import io
import re
from collections import Counter
from datetime import date

import pytest

from refundry.jobs import intake
from refundry.plans import deliveries
from refundry.sources.landing import list_landed_files, read_landed_files
from refundry.sources.schemas import TICKET_COLUMNS
from refundry.sources.scratch import materialise
from tests.comparison import assert_same_rows
from tests.rows import collect_by_key, make_export_line, read_table

NULL_VALUES = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}
REQUIRED_FILES = [
    "agents.csv",
    "customers.csv",
    "orders.csv",
    "products.csv",
    "tickets.csv",
]
BOM = "\N{BYTE ORDER MARK}"

EDGE_CASE_DROPS = {
    1: {
        "tickets.csv": f'{BOM}"agent_notes",extra,ticket_id\r\n\r\n"a,""b""\r\n\nc\\",x, T1 \r\n'
        '"NA",,T2\r\nshort\r\n1,2,3,4\r\n,,\r\n""',
        "agents.csv": "agent_id,tier,from_date,to_date\nA,1,2025-01-01,\nB,,2025-1-1,2025-02-30\nC,1.0\nD,x,y,z,long\n",
        "orders.csv": "order_id,order_date\nO1,2025-01-01\nO1,soon\nO1,\nO2,NA\no2,\n,\n,\n",
        "customers.csv": "name\nno key column\nat all\n",
        "products.csv": "",
    },
    2: {
        "tickets.csv": 'ticket_id,customer_message\nT1,"'
        + 'é""\n' * 20_000
        + '"\n \nT1,None\nT1,None\n',
        "agents.csv": "agent_id,tier,from_date\nA,2,2024-02-29\n",
        **dict.fromkeys(
            ["orders.csv", "customers.csv", "products.csv"],
            "order_id,customer_id,sku\n1,1,1\n",
        ),
    },
    3: {"tickets (copy).csv": "ticket_id\nT9\n", "100% empty+.txt": ""},
    4: {"tickets.csv": "ticket_id\n", "agents.csv": "\n\n"},
    5: {"tickets.csv": ""},
}
EDGE_CASE_FILES = [
    {"drop_id": drop_id, "file_name": name, "file_text": text}
    for drop_id, files in EDGE_CASE_DROPS.items()
    for name, text in files.items()
]


def parse_records(text):
    """Parse each CSV record into a dict of its non-null fields, or None if it has more fields than the header."""
    header, *rows = [
        row
        for row in csv.reader(io.StringIO(text.removeprefix(BOM), newline=""))
        if row
    ] or [[]]
    return [
        (
            None
            if len(row) > len(header)
            else {
                name: value
                for name, value in zip(header, row, strict=False)
                if value not in NULL_VALUES
            }
        )
        for row in rows
    ]


def is_date(text):
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def expected_verdict(drop_id, files):
    parsed = {name: parse_records(files.get(name, "")) for name in REQUIRED_FILES}
    well_formed = {
        name: [record for record in records if record is not None]
        for name, records in parsed.items()
    }

    def get_values(name, *columns):
        return [
            record[column]
            for record in well_formed[name]
            for column in columns
            if column in record
        ]

    keys = [
        get_values("orders.csv", "order_id"),
        get_values("customers.csv", "customer_id"),
        get_values("products.csv", "sku"),
    ]
    error_counts = (
        sum(records.count(None) for records in parsed.values()),
        sum(count > 1 for values in keys for count in Counter(values).values()),
        sum(
            not is_date(value)
            for value in get_values("orders.csv", "order_date")
            + get_values("agents.csv", "from_date", "to_date")
        ),
        sum(
            not re.fullmatch("[0-9]+", record.get("tier", ""))
            for record in well_formed["agents.csv"]
        ),
    )
    missing_files = ",".join(name for name in REQUIRED_FILES if not files.get(name))
    return (
        drop_id,
        missing_files,
        len(well_formed["tickets.csv"]),
        *error_counts,
        not missing_files and not any(error_counts),
    )


def write_landing_files(landing_dir, files):
    for file in files:
        path = landing_dir / f"drop-{file['drop_id']:04d}" / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_text"].encode())
    return str(landing_dir)


@pytest.fixture(params=["sample table", "awkward table", "awkward folder"])
def delivery(request, tables, medium_tables, tmp_path):
    """Return the table directory, the job options that locate the deliveries, and the delivered files."""
    if request.param == "sample table":
        return medium_tables, {}, read_table(medium_tables, "landed_files")
    if request.param == "awkward table":
        return tables(landed_files=EDGE_CASE_FILES), {}, EDGE_CASE_FILES
    return (
        tables(),
        {
            "landing_dir": write_landing_files(
                tmp_path / "landing zone", EDGE_CASE_FILES
            )
        },
        EDGE_CASE_FILES,
    )


def test_ingest_parses_each_ticket_file_with_its_own_header(spark, delivery):
    data_dir, options, files = delivery
    expected = [
        (
            file["drop_id"],
            record_number,
            *((record or {}).get(name) for name in TICKET_COLUMNS),
            record is None,
        )
        for file in files
        if file["file_name"] == "tickets.csv"
        for record_number, record in enumerate(
            parse_records(file["file_text"]), start=1
        )
    ]
    assert_same_rows(
        intake.csv_ticket_ingest(spark, data_dir, **options).collect(), expected
    )


def test_validation_reports_all_errors_for_every_drop(spark, delivery):
    data_dir, options, files = delivery
    files_by_drop = {}
    for file in files:
        files_by_drop.setdefault(file["drop_id"], {})[file["file_name"]] = file[
            "file_text"
        ]
    expected = [
        expected_verdict(drop_id, drop_files)
        for drop_id, drop_files in files_by_drop.items()
    ]
    assert_same_rows(
        intake.csv_drop_validation(spark, data_dir, **options).collect(), expected
    )


def write_ticket_drops(landing_dir, *names):
    for name in names:
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(f"ticket_id\n{name}\n")
    return str(landing_dir)


def test_ingest_ignores_readme_and_nested_files(spark, tables, tmp_path):
    landing_dir = write_ticket_drops(
        tmp_path / "2026", "readme.txt", "7/tickets.csv", "7/old/2/tickets.csv"
    )
    loaded_df = intake.csv_ticket_ingest(spark, tables(), landing_dir=landing_dir)
    assert collect_by_key(loaded_df, "ticket_id", "drop_id") == {"7/tickets.csv": 7}


@pytest.mark.parametrize(
    "job", [intake.csv_ticket_ingest, intake.csv_drop_validation, intake.checksum_audit]
)
def test_error_lists_all_deliveries_without_unique_drop_id(
    spark, tables, tmp_path, job
):
    drops = ("2025-01-17", "2025-02-17", "drop-18-retry", "drop-19", "march", ".")
    landing_dir = write_ticket_drops(
        tmp_path, *(f"{drop}/tickets.csv" for drop in drops)
    )
    with pytest.raises(
        ValueError, match=": 2025-01-17, 2025-02-17, drop-18-retry, march, tickets.csv$"
    ):
        job(spark, tables(), landing_dir=landing_dir)


def test_split_reads_match_whole_file_reads(spark, tables, tmp_path):
    listing_df = list_landed_files(
        spark, write_landing_files(tmp_path, EDGE_CASE_FILES)
    )
    splits_df = materialise(read_landed_files(listing_df, range_bytes=7))
    whole_files_dir = tables(landed_files=EDGE_CASE_FILES)
    assert splits_df.count() > 2 * len(EDGE_CASE_FILES)
    assert_same_rows(
        deliveries.read_ticket_records(splits_df).collect(),
        intake.csv_ticket_ingest(spark, whole_files_dir).collect(),
    )
    validation_df = deliveries.validate_drops(
        listing_df, deliveries.read_delivered_records(splits_df)
    )
    assert_same_rows(
        validation_df.collect(),
        intake.csv_drop_validation(spark, whole_files_dir).collect(),
    )


def test_landing_file_checksums_use_raw_bytes(spark, tables, tmp_path):
    landing_dir = write_landing_files(tmp_path, EDGE_CASE_FILES)
    (tmp_path / "drop-0003/latin1.bin").write_bytes(b"caf\xe9")
    manifest = [
        {
            "drop_id": int(path.parent.name[-1]),
            "entry": f"{hashlib.sha256(path.read_bytes()).hexdigest()}  {path.name}",
        }
        for path in tmp_path.glob("drop-000[123]/*")
    ]
    (tmp_path / "drop-0002/agents.csv").write_bytes(
        EDGE_CASE_DROPS[2]["agents.csv"].replace("\n", "\r\n").encode()
    )
    data_dir = tables(
        file_manifest=[*manifest, {"drop_id": 1, "entry": "00 never_sent.csv"}]
    )
    audit = collect_by_key(
        intake.checksum_audit(spark, data_dir, landing_dir=landing_dir),
        "drop_id",
        "matched",
        "bad_entries",
        "passed",
    )
    assert audit == {
        1: (5, 0, True),
        2: (4, 0, False),
        3: (1, 2, False),
        4: (0, 0, False),
        5: (0, 0, False),
    }
    findings_df = intake.checksum_findings(
        spark, data_dir, landing_dir=landing_dir
    ).filter("drop_id <= 3")
    assert collect_by_key(findings_df, "file_name", "finding") == {
        "never_sent.csv": "absent",
        "agents.csv": "mismatched",
        "tickets (copy).csv": "unlisted",
        "100% empty+.txt": "unlisted",
    }


def test_csv_round_trip_preserves_free_text(spark, tables):
    texts = [
        "a\rb",
        "a\r\nb",
        "\n",
        "\r",
        " padded\t",
        '"',
        '""',
        '"quoted"',
        ' "x" ',
        "\\",
        '\\"',
        "a,b",
        "#x",
        BOM,
        "\0",
    ]
    texts += ["नमस्ते 🙂", " NA", "x" * 2_000_000]
    export = [
        make_export_line(text, customer_message=text, agent_notes=text)
        for text in [*texts, *NULL_VALUES]
    ]
    loaded_df = intake.csv_export_reload(spark, tables(ticket_export=export))
    expected = {
        row["export_seq"]: (
            None if row["ticket_id"] in NULL_VALUES else row["ticket_id"],
        )
        * 2
        for row in export
    }
    assert (
        collect_by_key(loaded_df, "export_seq", "ticket_id", "agent_notes") == expected
    )
