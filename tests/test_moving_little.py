"""Tests that large jobs minimise shuffle volume and output size. All tickets and texts are synthetic."""

import random

import pytest

from refundry import Desk
from refundry.audit import Audit, MetricsAudit
from refundry.jobs import full_run, intake
from refundry.jobs.reports import write_table
from refundry.operators import dedupe
from refundry.plans import lookups, tickets
from refundry.sources import files
from refundry.sources.outputs import PROCESSED, OutputWriter
from tests.awkward import generate_edge_case_tables
from tests.comparison import ReferenceResults
from tests.effort import effort
from tests.rows import collect_by_key, make_export_line
from tests.test_scale import get_final_plan, find_shuffle_stages


@pytest.fixture(autouse=True)
def nothing_is_broadcast(configured):
    with configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    ):
        yield


def get_shuffled_columns(df):
    return [
        set(stage.schema().fieldNames())
        for stage in find_shuffle_stages(get_final_plan(df))
    ]


def test_classifier_comparison_shuffles_only_refund_text(spark, tables):
    non_refund_lines = [
        make_export_line(
            f"T{n}", customer_message=random.Random(n).randbytes(10_000).hex()
        )
        for n in range(200)
    ]
    data_dir = tables(
        ticket_export=[
            *non_refund_lines,
            make_export_line("R", "10", replacement_issued="Y"),
        ]
    )
    with effort(spark) as metrics:
        confirmed = collect_by_key(
            full_run.classifier_impact(spark, data_dir), "classifier", "confirmed"
        )
    assert confirmed == {"rules-v1": 1, "rules-v1-glossary": 1}
    assert metrics.bytes_shuffled < 1_000_000


def test_finding_dropped_duplicates_shuffles_only_duplicated_tickets(spark, tables):
    legacy_lines = [make_export_line(f"T{n}", source="legacy_fd") for n in range(20)]
    preferred_lines = [make_export_line(f"T{n}") for n in range(5000)]
    desk = Desk(
        spark,
        tables(
            ticket_export=[
                *legacy_lines,
                *preferred_lines,
                preferred_lines[0],
                preferred_lines[99],
            ]
        ),
    )
    keys = desk.ticket_keys()
    with effort(spark) as metrics:
        dropped_rows = tickets.dropped(desk.export, desk.policy, keys).collect()
    expected = [
        *((line, True) for line in (*legacy_lines, preferred_lines[0])),
        (preferred_lines[99], False),
    ]
    assert sorted((row.export_seq, row.in_reimport_pair) for row in dropped_rows) == [
        (line["export_seq"], is_reimported) for line, is_reimported in expected
    ]
    assert metrics.rows_shuffled < 500


def test_ticket_lookup_does_not_shuffle_hash_column(spark, tables):
    customers = [{"customer_id": "C1", "care_plus": "Y"}]
    desk = Desk(
        spark,
        tables(
            ticket_export=[make_export_line("T1", customer_id="C1")],
            shop_customers=customers,
        ),
    )
    enriched_df = desk.lines("customer").select("ticket_id", *lookups.CUSTOMER_COLUMNS)
    assert collect_by_key(enriched_df, "ticket_id", "care_plus") == {"T1": "Y"}
    assert sorted(map(len, get_shuffled_columns(enriched_df))) == [2, 3]


def test_exception_register_shuffles_only_candidate_refunds(spark, tables):
    refund_lines = [
        make_export_line(f"T{n}", "10", order_id=f"O{n}") for n in range(3000)
    ]
    replacement_lines = [
        make_export_line("other", order_id="O7", replacement_issued="Y"),
        make_export_line("both", "10", replacement_issued="Y"),
    ]
    audit = Audit(
        Desk(spark, tables(ticket_export=[*refund_lines, *replacement_lines]))
    )
    assert audit.canonical_tickets.count() == 3002
    with effort(spark) as metrics:
        cases = collect_by_key(
            audit.exception_register,
            "ticket_id",
            "exception_class",
            "cross_ticket_partner",
        )
    assert cases == {"T7": ("ambiguous", "other"), "both": ("confirmed", None)}
    assert metrics.rows_shuffled < 300


def test_output_tables_are_smaller_than_default_parquet_output(spark, tables, tmp_path):
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "concat('about order ', xxhash64(id)) AS agent_notes"
    )
    writer = OutputWriter(Desk(spark, tables()).tables, None)
    baseline_path = str(tmp_path / "plain")
    df.write.parquet(baseline_path)
    assert sorted(write_table(writer, "dropped_duplicates", df).collect()) == sorted(
        df.collect()
    )
    assert files.size(
        spark, writer.path(PROCESSED, "dropped_duplicates")
    ) < 0.75 * files.size(spark, baseline_path)


def test_fact_table_lookups_do_not_shuffle_columns_from_other_lookups(spark, tables):
    desk = Desk(spark, tables(**generate_edge_case_tables(tickets=30)))
    lookup_marker_columns = {"lot_code", "signup_date", "product_name", "agent_team"}
    assert (
        max(
            len(lookup_marker_columns & columns)
            for columns in get_shuffled_columns(desk.canonical(desk.ticket_keys()))
        )
        == 1
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_sort_partition_count_scales_with_export_size(
    spark, tables, configured, monkeypatch, broadcast_limit
):
    data_dir = tables(**generate_edge_case_tables(seed=2))
    monkeypatch.setattr(
        dedupe,
        "_BUCKET_BYTES",
        files.size(spark, f"{data_dir}/ticket_export.parquet") // 5,
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        desk = Desk(spark, data_dir)
        fact_df = desk.canonical(desk.ticket_keys())
        ReferenceResults(data_dir).assert_equal(
            "canonical_tickets", fact_df.dtypes, fact_df.collect()
        )
        assert fact_df.rdd.getNumPartitions() == 6


def test_hot_key_rows_are_deduplicated_before_fact_table_shuffle(spark, tables):
    lines = [
        *[make_export_line("hot", "100", "legacy_fd")] * 6000,
        *[make_export_line("hot", "2")] * 6000,
        make_export_line("T1", "3"),
    ]
    desk = Desk(spark, tables(ticket_export=lines))
    with effort(spark) as metrics:
        result = collect_by_key(
            desk.canonical(desk.ticket_keys()),
            "ticket_id",
            "refund_amount_norm",
            "in_reimport_pair",
        )
    assert result == {"hot": (2, True), "T1": (3, False)}
    assert metrics.rows_shuffled < 100


def test_delivery_audit_does_not_list_output_partitions(
    spark, tables, tmp_path, monkeypatch
):
    landed_files = [
        {"drop_id": drop_id, "file_name": "readme.txt", "file_text": "nothing came"}
        for drop_id in range(3)
    ]
    monkeypatch.setattr(
        OutputWriter,
        "_open",
        lambda *_: pytest.fail("opening the table lists every delivery's folder"),
    )
    audit_df = intake.delivery_audit(
        spark, tables(landed_files=landed_files), out_dir=str(tmp_path)
    )
    stored_df = intake.delivery_results(spark, str(tmp_path))
    for result in (audit_df, stored_df):
        assert collect_by_key(result, "drop_id", "status") == dict.fromkeys(
            range(3), "invalid"
        )


def test_metrics_audit_shuffles_measure_columns_once(spark, tables):
    fact_df = MetricsAudit(
        Desk(spark, tables(**generate_edge_case_tables(tickets=30)))
    )._plan("canonical_tickets")
    assert (
        sum(
            "refund_reason_code" in columns for columns in get_shuffled_columns(fact_df)
        )
        == 1
    )


def test_order_inference_shuffles_only_orders_matching_batch_keys(spark):
    join_key_exprs = ("string(id % 10000) AS customer_id", "'S1' AS sku")
    orders_df = spark.range(20_000).selectExpr(
        "string(id) AS order_id", *join_key_exprs, "date_from_unix_date(int(id)) AS day"
    )
    batch_df = orders_df.filter("customer_id IN ('3', '4')").selectExpr(
        "order_id AS ticket_id",
        "string(NULL) AS order_id",
        "customer_id",
        "sku AS product_sku",
        "day AS created_at",
    )
    with effort(spark) as metrics:
        resolved_df = lookups.infer_orders(
            batch_df,
            orders_df.withColumnRenamed("day", "order_date"),
            lookups.LookupKeyStats(batch_df),
        )
        inferred = collect_by_key(resolved_df, "ticket_id", "order_id")
    assert inferred == {
        ticket_id: ticket_id for ticket_id in ("3", "4", "10003", "10004")
    }
    assert metrics.rows_shuffled < 2000
