"""Tests for incremental updates to stored results, including restarts and duplicate deliveries."""

import itertools
import os
from datetime import datetime

import pytest

from refundry import Desk, Policy
from refundry.jobs import incremental
from refundry.sources import files
from refundry.sources.stored_table import StoredTable
from refundry.streaming import arrivals, upsert
from refundry.streaming.backlog import Backlog
from refundry.streaming.live import LiveRefundTotals
from tests.awkward import generate_edge_case_tables
from tests.comparison import ReferenceResults
from tests.effort import effort
from tests.rows import collect_by_key, make_export_line, write_table


def inject_commit_failure(monkeypatch, commit_number, *, after):
    """Make the job fail just before or just after the given commit (1-based)."""
    original_create = files.create_atomically
    call_counter = itertools.count(1)

    def failing_create(*args):
        should_fail = next(call_counter) == commit_number
        if after or not should_fail:
            original_create(*args)
        if should_fail:
            raise RuntimeError("power cut")

    monkeypatch.setattr(files, "create_atomically", failing_create)


def test_stored_table_upserts_idempotently_and_compacts_folders(spark, tmp_path):
    def open_table():
        return StoredTable(
            spark, str(tmp_path), "k STRING, v INT", key=["k"], max_folders=2
        )

    def make_changes(values_sql):
        return spark.sql(f"VALUES {values_sql} AS t(k, v, _removed)")

    table = open_table()
    table.upsert(
        "one", make_changes("('a', 1, false), ('b', 1, false), ('c', 1, false)")
    )
    snapshot_df = open_table().read()
    table.upsert("two", make_changes("('a', 2, false), ('b', 1, true)"))
    assert collect_by_key(
        table.matching(spark.sql("VALUES ('a'), ('b'), (NULL) AS t(k)")), "k", "v"
    ) == {"a": 2}
    table.upsert("one", make_changes("('a', 9, false)"))
    table.upsert("three-3", make_changes("('d', 3, false)"))
    reopened = open_table()
    assert reopened.batches == ["one", "two", "three-3"]
    assert collect_by_key(reopened.read(), "k", "v") == {"a": 2, "c": 1, "d": 3}
    assert len({path.rsplit("/", 1)[0] for path in reopened.read().inputFiles()}) == 2
    assert collect_by_key(reopened.changes("three-3"), "k", "v") == {"d": 3}
    assert collect_by_key(snapshot_df, "k", "v") == {"a": 1, "b": 1, "c": 1}


@pytest.mark.parametrize(
    ("name", "commit", "after"),
    [
        ("stream_canonical_tickets", 2, False),
        ("stream_monthly_refunds", 3, True),
        ("stream_exception_grades", 5, False),
        ("stream_exception_grades", 6, False),
        ("stream_export_health", 2, True),
    ],
)
def test_stream_recovers_from_failure_without_data_loss_or_duplicates(
    spark, tables, tmp_path, monkeypatch, name, commit, after
):
    data_dir = tables(**generate_edge_case_tables(seed=4, tickets=200))
    job = getattr(incremental, name)
    inject_commit_failure(monkeypatch, commit, after=after)
    with pytest.raises(Exception, match="power cut"):
        job(spark, data_dir, state_dir=str(tmp_path))
    result = job(spark, data_dir, state_dir=str(tmp_path))
    ReferenceResults(data_dir).assert_equal(name, result.dtypes, result.collect())


@pytest.fixture
def deliver(spark, tables, tmp_path):
    """Return a function that writes export lines to a new file and runs a job incrementally."""
    data_dir = tables()
    file_counter = itertools.count()

    def write_and_run(job, *lines):
        write_table(
            tmp_path / f"arrivals/{next(file_counter)}.parquet",
            "ticket_export",
            list(lines),
        )
        return job(
            spark,
            data_dir,
            arrivals_dir=str(tmp_path / "arrivals"),
            state_dir=str(tmp_path / "state"),
        )

    return write_and_run


def test_totals_retract_superseded_records(deliver):
    def get_totals_after(*lines):
        return collect_by_key(
            deliver(incremental.stream_monthly_refunds, *lines),
            "month",
            "refund_count",
            "refund_value",
        )

    legacy_line = make_export_line(
        "t", "900", "legacy_fd", created_at="2025-03-01 10:00"
    )
    canonical_line = make_export_line("t", None)
    later_line = make_export_line("t", "8")
    assert get_totals_after(legacy_line) == {"2025-03": (1, 9)}
    assert get_totals_after(later_line, legacy_line, later_line) == {"2026-01": (1, 8)}
    assert get_totals_after(canonical_line) == {}


def test_exception_queue_updates_when_partner_tickets_change(deliver):
    def get_queue_after(*lines):
        return collect_by_key(
            deliver(incremental.stream_exception_grades, *lines),
            "ticket_id",
            "cross_ticket_partner",
        )

    assert (
        get_queue_after(
            make_export_line("first", "1", order_id="O1"),
            make_export_line("second", "1", order_id="O2"),
        )
        == {}
    )
    assert get_queue_after(
        make_export_line(
            "swap", None, "legacy_fd", order_id="O1", replacement_issued="Y"
        )
    ) == {"first": "swap"}
    assert get_queue_after(
        make_export_line("swap", None, order_id="O2", replacement_issued="Y")
    ) == {"second": "swap"}
    assert get_queue_after(make_export_line("second", None, export_seq=0)) == {}


@pytest.mark.parametrize(
    ("file_count", "batch_bytes", "batches"), [(6, 2**30, 3), (1, 2**30, 3), (1, 1, 12)]
)
def test_backfill_batch_count_depends_on_byte_size(
    spark, tmp_path, file_count, batch_bytes, batches
):
    for file_index in range(file_count):
        lines = [make_export_line(f"t{file_index}") for _ in range(24 // file_count)]
        write_table(
            tmp_path / f"ticket_export.parquet/{file_index}.parquet",
            "ticket_export",
            lines,
        )
    batch_sizes = []
    state_dir = str(tmp_path / "state")
    backlog = Backlog(Desk(spark, str(tmp_path)).tables, state_dir)
    stream = arrivals.replay_backlog(
        backlog, ["ticket_id"], str(tmp_path / "staging"), batch_bytes
    )
    arrivals.start(
        stream, state_dir, lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert batch_sizes == [24 // batches] * batches


@pytest.mark.parametrize(
    "job", [incremental.canonical_upsert, incremental.stream_canonical_tickets]
)
def test_rerun_processes_only_new_data(spark, tables, tmp_path, job):
    data_dir = tmp_path / "desk"
    state_dir = tmp_path / "state"
    for name in ("shop_orders", "agent_roster"):
        write_table(data_dir / f"{name}.parquet", name, [])
    write_table(
        data_dir / "ticket_export.parquet/1.parquet",
        "ticket_export",
        [make_export_line(f"t{n}") for n in range(5000)],
    )
    job(spark, str(data_dir), state_dir=str(state_dir))
    state_paths = sorted(state_dir.rglob("*"))
    job(spark, str(data_dir), state_dir=str(state_dir))
    assert sorted(state_dir.rglob("*")) == state_paths

    write_table(
        data_dir / "ticket_export.parquet/2.parquet",
        "ticket_export",
        [make_export_line("u")],
    )
    with effort(spark) as metrics:
        result = job(spark, str(data_dir), state_dir=str(state_dir))
    assert metrics.rows_read < 100 and result.count() == 5001


def test_compaction_skips_large_folder_and_expires_only_own_superseded_folders(
    spark, tmp_path
):
    def open_table():
        return StoredTable(
            spark, str(tmp_path), "k STRING, v INT", key=["k"], max_folders=2
        )

    open_table().upsert(
        "history",
        spark.range(20_000, numPartitions=1).selectExpr("string(id) AS k", "0 AS v"),
    )
    (history_dir,) = tmp_path.glob("data/*")
    open_table().upsert(
        "removal", spark.sql("SELECT '7' AS k, 0 AS v, true AS _removed")
    )
    existing_dirs = set(tmp_path.glob("data/*"))
    table = open_table()
    for batch_id in range(14):
        table.upsert(str(batch_id), spark.sql(f"SELECT '1' AS k, {batch_id} AS v"))
    assert any(history_dir.name in path for path in table.read().inputFiles())
    assert collect_by_key(
        table.matching(spark.sql("VALUES ('1'), ('7'), ('9') AS t(k)")), "k", "v"
    ) == {"1": 13, "9": 0}
    assert (
        existing_dirs <= set(tmp_path.glob("data/*"))
        and len(list(tmp_path.glob("data/*"))) == 2 + 2 * 9
    )


def test_backfill_preserves_partition_columns(spark, tables, tmp_path):
    export_df = Desk(
        spark,
        tables(
            ticket_export=[
                make_export_line(name, "100", name)
                for name in ("helpdesk", "legacy_fd", "x")
            ]
        ),
    ).export
    export_df.write.parquet(
        f"{tmp_path}/ticket_export.parquet", partitionBy="source_system"
    )
    assert (
        incremental.stream_monthly_refunds(spark, str(tmp_path)).first().refund_value
        == 201
    )


def test_running_stream_ingests_new_files(spark, tables, tmp_path):
    (tmp_path / "arrivals").mkdir()
    totals = LiveRefundTotals(Desk(spark, tables()), str(tmp_path / "state"))
    query = totals.follow(
        arrivals.read_export_stream(spark, str(tmp_path / "arrivals")),
        interval="200 milliseconds",
    )
    try:
        for count in (1, 2):
            write_table(
                tmp_path / "in-transit",
                "ticket_export",
                [make_export_line(f"t{count}", "5")],
            )
            (tmp_path / "in-transit").rename(tmp_path / f"arrivals/{count}.parquet")
            query.processAllAvailable()
            assert totals.read().first().refund_count == count
    finally:
        query.stop()


def test_stream_ingests_files_after_backfill_regardless_of_modification_time(
    spark, tables, tmp_path
):
    data_dir = tables(
        ticket_export=[
            make_export_line("t", "900", "legacy_fd"),
            make_export_line("u", "1"),
        ]
    )
    state_dir = str(tmp_path / "state")
    assert (
        incremental.stream_monthly_refunds(spark, data_dir, state_dir=state_dir)
        .first()
        .refund_value
        == 10
    )
    restored_path = tmp_path / "arrivals/from-the-archive.parquet"
    write_table(restored_path, "ticket_export", [make_export_line("t", "20")])
    os.utime(restored_path, (1, 1))
    totals_df = incremental.stream_monthly_refunds(
        spark, data_dir, arrivals_dir=str(restored_path.parent), state_dir=state_dir
    )
    assert totals_df.first().refund_value == 21


def test_upsert_resumes_from_first_unapplied_batch(
    spark, tables, tmp_path, monkeypatch
):
    q1, q2, q3 = ({"exported_at": datetime(2025, month, 1)} for month in (1, 4, 7))
    export = [
        make_export_line("a", "100", "legacy_fd", **q1),
        make_export_line("b", "5", **q1),
        make_export_line("a", "2", **q2),
        make_export_line("b", "7", "legacy_fd", **q3),
    ]
    data_dir = tables(ticket_export=export)
    state_dir = str(tmp_path)
    inject_commit_failure(monkeypatch, 2, after=False)
    with pytest.raises(RuntimeError, match="power cut"):
        incremental.canonical_upsert(spark, data_dir, state_dir=state_dir)
    assert collect_by_key(
        upsert.open_ticket_table(spark, state_dir).read(),
        "ticket_id",
        "refund_amount_norm",
    ) == {"a": 1, "b": 5}
    pending_df = upsert.get_pending_lines(
        upsert.open_ticket_table(spark, state_dir),
        Backlog(Desk(spark, data_dir).tables, state_dir),
    )
    assert pending_df.count() == 2

    columns = ["refund_amount_norm", "in_reimport_pair", "first_batch", "kept_batch"]
    expected = {"a": (2, True, "2025Q1", "2025Q2"), "b": (5, True, "2025Q1", "2025Q1")}
    assert (
        collect_by_key(
            incremental.canonical_upsert(spark, data_dir, state_dir=state_dir),
            "ticket_id",
            *columns,
        )
        == expected
    )
    table = upsert.open_ticket_table(spark, state_dir)
    assert [batch.partition("-")[0] for batch in table.batches] == [
        "2025Q1",
        "2025Q2",
        "2025Q3",
    ]
    first_quarter_df = Desk(spark, data_dir).export.filter("exported_at < '2025-04-01'")
    table.upsert(
        "again", upsert.build_upsert_rows(table, first_quarter_df, "2025Q1", Policy())
    )
    assert collect_by_key(table.read(), "ticket_id", *columns) == expected

    new_data_dir = tables(ticket_export=[make_export_line("c", **q3)])
    assert set(
        collect_by_key(
            incremental.canonical_upsert(spark, new_data_dir, state_dir=state_dir),
            "ticket_id",
        )
    ) == {"a", "b", "c"}
