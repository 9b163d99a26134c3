"""Tests for parallel reads of large CSV files, checked against Python's CSV reader. All data is synthetic."""

import csv
import hashlib
import io
import random
from collections import Counter

import pytest

from refundry.jobs import intake
from refundry.operators.frames import with_columns
from refundry.plans import deliveries
from refundry.sources.csv_text import read_records
from refundry.sources.landing import (
    hash_landed_files,
    list_landed_files,
    format_invalid_names,
    read_landed_files,
)
from refundry.sources.scratch import materialise
from refundry.sources.sheet_files import read_sheet_files
from refundry.sources.split_csv import RANGE_BYTES, read_file_splits
from refundry.sources.tables import TableReader
from refundry.sources.task_files import list_files
from tests.effort import effort

# Quoted field contents that could be mistaken for records or closing quotes.
EDGE_CASE_FRAGMENTS = (
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\n\n",
    'T9,helpdesk,"x"\n',
    '",\n"',
    "é語",
    "plain words ",
)


def to_csv(rows):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def write_and_list_files(spark, folder, contents):
    for name, text in contents.items():
        (folder / name).write_bytes(text.encode())
    return materialise(list_files(spark, str(folder)))


def collect_records(splits_df):
    records_df = read_records(splits_df, ["a", "b"], verbatim=True)
    return sorted(
        map(
            tuple,
            records_df.select("name", "record_no", "a", "b", "malformed").collect(),
        )
    )


def count_rows_per_partition(df):
    return Counter(
        row.task
        for row in with_columns(df, task="spark_partition_id()")
        .select("task")
        .collect()
    )


@pytest.fixture(scope="module")
def large_drop(tmp_path_factory):
    """Write one delivery whose ticket file spans several byte ranges; return the landing folder and the rows."""
    rng = random.Random(5)
    folder = tmp_path_factory.mktemp("landing")
    rows = [
        (
            f"T{n}",
            "helpdesk",
            "note " + "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=100)),
        )
        for n in range(32_000)
    ]
    (folder / "drop-1").mkdir()
    text = to_csv([("ticket_id", "source_system", "agent_notes"), *rows])
    assert (folder / "drop-1/tickets.csv").write_bytes(text.encode()) > 4 * RANGE_BYTES
    return folder, rows


def test_large_delivery_is_read_in_parallel_without_shuffling_records(
    spark, large_drop
):
    folder, rows = large_drop
    with effort(spark) as metrics:
        row_counts = count_rows_per_partition(
            deliveries.read_ticket_records(
                read_landed_files(list_landed_files(spark, str(folder)))
            )
        )
    assert row_counts.total() == len(rows) and len(row_counts) >= min(
        4, spark.sparkContext.defaultParallelism
    )
    assert metrics.rows_shuffled < 200


def test_large_delivery_ingest_from_folder_matches_ingest_from_table(
    spark, tables, large_drop
):
    folder, rows = large_drop
    text = (folder / "drop-1/tickets.csv").read_bytes().decode()
    tables_folder = tables(
        landed_files=[{"drop_id": 1, "file_name": "tickets.csv", "file_text": text}]
    )
    ingested_rows = sorted(
        intake.csv_ticket_ingest(
            spark, tables_folder, landing_dir=str(folder)
        ).collect()
    )
    assert ingested_rows == sorted(
        intake.csv_ticket_ingest(spark, tables_folder).collect()
    )
    assert [
        (row.ticket_id, row.source_system, row.agent_notes) for row in ingested_rows
    ] == rows


def test_table_reader_splits_large_csv_and_preserves_row_order(spark, large_drop):
    folder, rows = large_drop
    export_df = TableReader(spark, folder / "drop-1")["ticket_export"]
    assert len(export_df.inputFiles()) >= min(4, spark.sparkContext.defaultParallelism)
    actual_rows = export_df.select(
        "export_seq", "ticket_id", "source_system", "agent_notes"
    ).collect()
    assert sorted(map(tuple, actual_rows)) == [
        (export_seq, *row) for export_seq, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize("range_bytes", [1, 5, 64])
def test_parses_records_across_arbitrary_split_boundaries(spark, tmp_path, range_bytes):
    rng = random.Random(range_bytes)

    def make_random_line():
        cells = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(3)))
            for _ in range(rng.randint(1, 3))
        ]
        return rng.choice(
            [
                to_csv([cells]),
                to_csv([cells])[:-2] + "\n",
                "\n",
                "\r\n",
                '5" nail,it"s\n',
            ]
        )

    headers = (
        "a,b\n",
        '\N{BYTE ORDER MARK}"a",b\r\n',
        "\N{BYTE ORDER MARK}\n\r\na,b\n",
    )
    contents = {
        f"{n}.csv": rng.choice(headers)
        + "".join(make_random_line() for _ in range(n % 9))
        for n in range(40)
    }
    contents |= {
        "no end.csv": 'a,b\n1,"2\n3"',
        "empty.csv": "",
        "blank.csv": "\n\r\n" * 40,
    }
    expected = []
    for name, text in contents.items():
        rows = [
            row
            for row in csv.reader(
                io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
            )
            if row
        ]
        for record_no, row in enumerate(rows[1:], 1):
            expected.append(
                (
                    name,
                    record_no,
                    *(
                        (None, None, True)
                        if len(row) > 2
                        else (*[*row, None][:2], False)
                    ),
                )
            )
    assert collect_records(
        read_file_splits(write_and_list_files(spark, tmp_path, contents), range_bytes)
    ) == sorted(expected)


def test_unterminated_quote_yields_one_malformed_record_without_loading_it(
    spark, tmp_path
):
    filler = "3,4\n" * 500
    contents = {
        "body.csv": f'a,b\n1,2\n"open,{filler}',
        "head.csv": f'"a,b\n{filler}',
        "late.csv": f'a,b\n"{filler}"\n5,6\n',
    }
    splits_df = materialise(
        read_file_splits(
            write_and_list_files(spark, tmp_path, contents),
            range_bytes=100,
            longest_record=1000,
        )
    )
    assert splits_df.selectExpr("max(length(file_text))").first()[0] < 100
    assert collect_records(splits_df) == [
        ("body.csv", 1, "1", "2", False),
        ("body.csv", 2, None, None, True),
        ("head.csv", 1, None, None, True),
        ("late.csv", 1, None, None, True),
        ("late.csv", 2, "5", "6", False),
    ]


def test_rejects_file_that_grows_after_listing(spark, tmp_path):
    files_df = write_and_list_files(spark, tmp_path, {"still arriving.csv": "a,b\n1,"})
    (tmp_path / "still arriving.csv").write_text("a,b\n1,2\n")
    with pytest.raises(
        Exception, match="still arriving.csv changed while it was being read"
    ):
        read_file_splits(files_df).collect()


def test_delivery_files_are_hashed_in_parallel(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    contents = {f"large-{n}": b"%d" % n * 100_000 for n in range(parallelism)} | {
        f"small-{n}": b"x" * n for n in range(30)
    }
    (tmp_path / "7").mkdir()
    for name, content in contents.items():
        (tmp_path / "7" / name).write_bytes(content)
    hashes = with_columns(
        hash_landed_files(list_landed_files(spark, str(tmp_path))),
        task="spark_partition_id()",
    ).collect()
    assert (
        all(
            row.digest == hashlib.sha256(contents.pop(row.file_name)).hexdigest()
            for row in hashes
        )
        and not contents
    )
    assert (
        len({row.task for row in hashes if row.file_name.startswith("large")})
        == parallelism
    )


def test_large_sheet_is_read_in_parallel(spark, tmp_path):
    rows = [(f"T{n}", f'because\n"{n}"') for n in range(500)]
    (tmp_path / "sheet-3.csv").write_bytes(
        to_csv([("ticket_id", "reasoning"), *rows]).encode()
    )
    sheet_df = read_sheet_files(spark, str(tmp_path), range_bytes=1000)
    assert len(count_rows_per_partition(sheet_df)) >= min(
        4, spark.sparkContext.defaultParallelism
    )
    actual_rows = sheet_df.select(
        "record_no", "sheet_id", "ticket_id", "reasoning"
    ).collect()
    assert sorted(map(tuple, actual_rows)) == [
        (record_no, 3, *row) for record_no, row in enumerate(rows, 1)
    ]


def test_error_message_lists_first_100_invalid_names_and_counts_the_rest(spark):
    assert format_invalid_names(
        spark.range(1000, 1250).selectExpr("string(id) AS name")
    ).endswith("1098, 1099, and 150 more")
