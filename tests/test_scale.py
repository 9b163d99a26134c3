"""Tests that query plans handle data skew and avoid cross joins, Python UDFs and unnecessary scans."""

import re

import pytest

from refundry import Desk, Policy
from refundry.jobs import cleaning, exceptions, full_run, quality, refunds, text
from refundry.operators.components import connected_components
from refundry.operators.dedupe import all_but_first, keep_first
from refundry.operators.dictionary import find_candidate_phrases
from refundry.operators.frames import aggregate
from refundry.operators.joins import latest_as_of, lookup_join
from refundry.operators.membership import bloom_might_contain
from refundry.operators.ranking import (
    lowest_two,
    collect_sorted_lists,
    collect_sorted_chunks,
)
from refundry.operators.sampling import sample_stratified
from refundry.plans import lookups, tickets
from refundry.sources.schemas import TICKET_COLUMNS
from tests.effort import effort

NUM_ROWS = 120_000

# Simulate a large job on small data: disable broadcast joins and partition coalescing, and lower the skew threshold.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture(autouse=True)
def as_if_large(configured):
    with configured(LARGE_SCALE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose rows are split evenly between one hot key, null keys and unique keys."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS k"
    )


def get_final_plan(df):
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().executedPlan()


def find_shuffle_stages(node):
    """Yield all shuffle stages at or below a node of an executed plan."""
    if node.nodeName() == "ShuffleQueryStage":
        yield node
    if node.nodeName().endswith("QueryStage"):
        yield from find_shuffle_stages(node.plan())
    for index in range(node.children().size()):
        yield from find_shuffle_stages(node.children().apply(index))


def largest_shuffle_share(df):
    """Return the largest fraction of a shuffle's bytes sent to one partition, across all shuffles in the query."""
    stage_sizes = [
        list(stage.mapStats().get().bytesByPartitionId())
        for stage in find_shuffle_stages(get_final_plan(df))
    ]
    return max(
        max(partition_sizes) / sum(partition_sizes) for partition_sizes in stage_sizes
    )


def largest_output_share(df):
    """Return the largest output partition's fraction of NUM_ROWS. Hashes all columns to prevent join elimination."""
    hashed_df = df.selectExpr("hash(*) AS content", "spark_partition_id() AS task")
    return (
        max(
            row.n
            for row in aggregate(
                hashed_df, ["task"], n="count(*)", used="max(content)"
            ).collect()
        )
        / NUM_ROWS
    )


def test_naive_window_sends_hot_key_to_one_partition(skewed):
    assert (
        largest_shuffle_share(
            skewed.selectExpr("*", "rank() OVER (PARTITION BY k ORDER BY id)")
        )
        > 0.15
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: keep_first(df, "k", ["id"]),
        lambda df: keep_first(df, "k", ["id"], n="count(*)"),
        lambda df: all_but_first(df, "k", ["id"]),
        lambda df: lowest_two(df, ["k"], "id"),
        lambda df: latest_as_of(
            *[df.selectExpr("*", "date_from_unix_date(int(id % 500)) AS d")] * 2,
            ["k"],
            "d",
            "id",
        ),
    ],
    ids=[
        "keep_first",
        "keep_first with measures",
        "all_but_first",
        "lowest_two",
        "latest_as_of",
    ],
)
def test_operators_avoid_shuffle_skew_on_hot_keys(skewed, operator):
    assert largest_shuffle_share(operator(skewed)) < 0.1


def test_lookup_join_against_aggregate_distributes_hot_and_null_keys(skewed):
    joined_df = lookup_join(
        skewed, aggregate(skewed, ["k"], first_id="min(id)"), ["k"], scatter_by="id"
    )
    assert "SortMergeJoin(skew=true)" in get_final_plan(joined_df).toString()
    assert largest_output_share(joined_df) < 0.1


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_salts_sampled_hot_keys_without_aqe(skewed, configured, how):
    lookup_df = aggregate(skewed, ["k"], first_id="min(id)")
    with configured({"spark.sql.adaptive.enabled": "false"}):
        unsalted_df = skewed.join(lookup_df, "k", how).select("id", "k", "first_id")
        salted_df = lookup_join(
            skewed, lookup_df, ["k"], scatter_by="id", keys_like=skewed, how=how
        )
        assert largest_output_share(salted_df) < 0.1 < largest_output_share(unsalted_df)
        assert (
            salted_df.count() == unsalted_df.count()
            and salted_df.exceptAll(unsalted_df).isEmpty()
        )


@pytest.mark.parametrize(
    "sequence", ["id", "0L"], ids=["different lines", "one line repeated"]
)
def test_dropped_duplicates_of_hot_ticket_are_spread_across_partitions(
    skewed, sequence
):
    filler_exprs = (f"'x' AS {name}" for name in TICKET_COLUMNS[1:])
    export_df = skewed.selectExpr(
        "coalesce(k, string(id)) AS ticket_id",
        f"{sequence} AS export_seq",
        *filler_exprs,
    )
    dropped_df = tickets.dropped(export_df, Policy())
    assert dropped_df.count() == NUM_ROWS // 3 - 1
    assert largest_output_share(dropped_df) < 0.1


def test_stratified_sample_applies_group_limit_before_shuffle(skewed):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_final_plan(sample_stratified(skewed, "k", "id", {"hot": 10}, 1)).toString(),
    )


def test_report_scan_prunes_unused_columns(spark, small_tables):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_final_plan(refunds.period_refunds(spark, small_tables)).toString(),
    )
    assert set(re.findall(r"(\w+)#", scanned_columns)) == {
        "ticket_id",
        "source_system",
        "export_seq",
        "created_at",
        "refund_amount_inr",
    }


def test_fact_table_build_shuffles_free_text_once(spark, small_tables):
    desk = Desk(spark, small_tables)
    stages = find_shuffle_stages(get_final_plan(desk.canonical(desk.ticket_keys())))
    assert (
        sum("customer_message" in stage.schema().catalogString() for stage in stages)
        == 1
    )


def test_topic_filter_does_not_duplicate_rule_expressions(spark, small_tables):
    assert (
        get_final_plan(text.recode_queue(spark, small_tables))
        .toString()
        .count("RLIKE(_note#")
        == 8
    )


@pytest.mark.parametrize(
    "job",
    [
        cleaning.order_resolution,
        cleaning.roster_assignment,
        exceptions.monthly_leakage,
        refunds.reason_summary,
    ],
)
def test_plan_has_no_cross_joins_forced_broadcasts_or_python_udfs(
    spark, small_tables, job
):
    assert not re.search(
        "Cartesian|Broadcast|Python",
        get_final_plan(job(spark, small_tables)).toString(),
    )


def test_export_is_scanned_four_times_by_audit_and_twice_by_quality_checks(
    spark, small_tables, configured, tmp_path
):
    with configured(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    ):
        with effort(spark) as audit_metrics:
            full_run.refund_audit_run(
                spark, small_tables, out_dir=str(tmp_path)
            ).collect()
        with effort(spark) as check_metrics:
            quality.quality_checks(spark, small_tables, run_dir=str(tmp_path))
    assert (
        audit_metrics.scans_of("ticket_export.parquet"),
        check_metrics.scans_of("ticket_export.parquet"),
    ) == (4, 2)


def test_dictionary_search_filters_tokens_before_shuffle(spark):
    text_expr = "concat(repeat('the parcel never came ', 50), IF(id % 100 = 0, 'says Asha Rao', ''))"
    texts_df = spark.range(1000).selectExpr("id", f"{text_expr} AS text")
    with effort(spark) as metrics:
        assert (
            find_candidate_phrases(
                texts_df, "id", "text", spark.sql("VALUES ('Asha Rao'), ('Bo'), ('--')")
            ).count()
            == 10
        )
    assert metrics.rows_shuffled < 200


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(100_000).filter(
        bloom_might_contain("id", spark.range(0, 100_000, 10))
    )
    assert (
        filtered_df.filter("id % 10 = 0").count() == 10_000
        and filtered_df.count() < 10_500
    )
    assert spark.range(1000).filter(bloom_might_contain("id", spark.range(0))).isEmpty()


def test_salting_high_degree_vertex_preserves_all_edges(spark, configured):
    edges_df = spark.range(1, 9000).selectExpr(
        "id", "IF(id < 3000, 0L, id - id % 2) AS other"
    )
    with configured({"spark.sql.shuffle.partitions": "4"}):
        component_sizes_df = aggregate(
            connected_components(edges_df), ["component"], size="count(*)"
        )
        assert dict(component_sizes_df.groupBy("size").count().collect()) == {
            3000: 1,
            2: 3000,
        }


def test_finding_duplicates_does_not_reshuffle_bucketed_key_table(spark, small_tables):
    desk = Desk(spark, small_tables)
    plan = get_final_plan(tickets.copies(desk.export, desk.ticket_keys()))
    (shuffle_stage,) = find_shuffle_stages(plan)
    assert (
        "in_reimport_pair" not in shuffle_stage.schema().catalogString()
        and "Bucketed: true" in plan.toString()
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_order_join_salts_hot_key_caused_by_inferred_order_ids(spark, configured):
    tickets_df = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "string(id) AS ticket_id",
        "IF(id % 3 = 0, NULL, string(id)) AS order_id",
        "IF(id % 3 = 0, 'regular', string(id)) AS customer_id",
        "'S1' AS product_sku",
        "date_add(DATE '2020-01-01', int(id % 2000)) AS created_at",
    )
    orders_df = tickets_df.filter("order_id IS NOT NULL OR ticket_id = '0'").selectExpr(
        "ticket_id AS order_id",
        "customer_id",
        "product_sku AS sku",
        "created_at AS order_date",
    )
    key_stats = lookups.LookupKeyStats(tickets_df)
    with configured({"spark.sql.adaptive.enabled": "false"}):
        resolved_df = lookups.add_order_details(
            lookups.infer_orders(tickets_df, orders_df, key_stats), orders_df, key_stats
        )
        assert (
            resolved_df.filter("order_id = '0' AND order_date IS NOT NULL").count()
            == NUM_ROWS // 3
        )
        assert largest_output_share(resolved_df) < 0.1


def test_large_list_is_merged_from_chunks_sorted_in_parallel(skewed):
    non_null_df = skewed.filter("k IS NOT NULL")
    lists_df = collect_sorted_lists(non_null_df, "k", "-id", "items").filter(
        "size(items) > 1"
    )
    assert lists_df.collect() == [("hot", sorted(range(0, -NUM_ROWS, -3)))]
    assert (
        collect_sorted_chunks(non_null_df, "k", "-id")
        .selectExpr("max(size(piece))")
        .first()[0]
        < 0.05 * NUM_ROWS
    )
