"""Audit thousands of deliveries independently in a single query plan.

Ids are prefixed with their ``drop_id`` on input, and the prefix is stripped on output. The standard deduplication,
lookups and grading therefore never match across drops, and a large drop is distributed across the cluster like any export.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, DecimalType, IntegerType, StructField

from refundry.functions.parsing import parse_amount, parse_date, parse_whole
from refundry.functions.sql import case_when, literal, sum_counts, total
from refundry.operators.frames import with_columns, union_by_name, aggregate
from refundry.operators.joins import PrecountedHotKeys, lookup_join
from refundry.plans.deliveries import FILE_COLUMNS, PROBLEM_COLUMNS, is_file_of
from refundry.plans.exceptions import class_counts
from refundry.sources.schemas import (
    DELIVERY_FILES,
    LINE_NUMBER_COLUMNS,
    REQUIRED_COLUMNS,
    SCHEMAS,
)

IS_AUDITED = "status = 'audited'"

_ID_COLUMNS = (
    "ticket_id",
    "order_id",
    "customer_id",
    "product_sku",
    "sku",
    "agent_id",
    "cross_ticket_partner",
)
_PARSERS = {DateType: parse_date, DecimalType: parse_amount, IntegerType: parse_whole}
_MONEY_COLUMNS = ("raw_total", "canonical_total", "confirmed_cost_inr")
_METRIC_COLUMNS = (
    *(
        "set_aside",
        "tickets",
        "dropped_rows",
        "inferred_orders",
        "raw_total",
        "canonical_total",
        "refund_count",
    ),
    *(*class_counts(), "confirmed_cost_inr", "checks_passed"),
)


def determine_drop_status(
    validated_drops: DataFrame, checksums: DataFrame
) -> DataFrame:
    """Return each delivered drop's ``status``, ``ticket_records`` and, if rejected, a ``reason`` listing all failures.

    Checksum verification is skipped for drops without a manifest.
    """
    checksum_failed = "matched + mismatched + absent + bad_entries > 0 AND NOT passed"
    reasons = [
        f"IF({checksum_failed}, format_string('checksums: %d matched, %d mismatched', matched, mismatched), NULL)",
        "concat('missing_files: ', nullif(missing_files, ''))",
        *(
            f"concat('{problem}: ', nullif({problem}, 0))"
            for problem in PROBLEM_COLUMNS
        ),
    ]
    return validated_drops.join(checksums, "drop_id", "left").selectExpr(
        "drop_id",
        f"CASE WHEN {checksum_failed} THEN 'checksum_failed' WHEN accepted THEN 'audited' ELSE 'invalid' END AS status",
        "ticket_records",
        f"nullif(concat_ws('; ', {', '.join(reasons)}), '') AS reason",
    )


def get_accepted_records(records: DataFrame, drops: DataFrame) -> DataFrame:
    """Return the records of audited drops, with ``lacks`` as a comma-separated list of missing required fields."""

    def missing_fields_expr(table: str) -> str:
        required_fields = (SCHEMAS[table][name] for name in REQUIRED_COLUMNS[table])
        null_checks = (
            f"IF({_parse_field(table, field)} IS NULL, '{field.name}', NULL)"
            for field in required_fields
        )
        return f"concat_ws(',', {', '.join(null_checks)})"

    audited_drops = drops.filter(IS_AUDITED).select("drop_id")
    hot_keys = PrecountedHotKeys(drops, "ticket_records")
    accepted_records = lookup_join(
        records,
        audited_drops,
        ["drop_id"],
        scatter_by="record_no",
        keys_like=hot_keys,
        how="inner",
    )
    return with_columns(
        accepted_records,
        lacks=case_when(
            (is_file_of(table), missing_fields_expr(table)) for table in DELIVERY_FILES
        ),
    )


def build_source_tables(accepted_records: DataFrame) -> dict[str, DataFrame]:
    """Build the five source tables across all drops using their declared schemas, with ``drop_id`` and prefixed ids."""

    def build_table(name: str) -> DataFrame:
        complete = accepted_records.filter(f"{is_file_of(name)} AND lacks = ''")
        typed = complete.selectExpr(
            "drop_id",
            *(
                f"{_parse_field(name, field)} AS {field.name}"
                for field in SCHEMAS[name]
            ),
        )
        return with_columns(
            typed,
            **{
                key: f"concat(drop_id, ':', {key})"
                for key in _ID_COLUMNS
                if key in typed.columns
            },
        )

    return {name: build_table(name) for name in DELIVERY_FILES}


def _parse_field(table: str, field: StructField) -> str:
    if field.name == LINE_NUMBER_COLUMNS.get(table):
        return "record_no"
    if field.name not in FILE_COLUMNS:
        return f"CAST(NULL AS {field.dataType.simpleString()})"
    return _PARSERS.get(type(field.dataType), str)(field.name)


def restore_original_ids(result: DataFrame) -> DataFrame:
    """Strip the ``drop_id`` prefix from the id columns of an audit result."""
    id_columns = (key for key in _ID_COLUMNS if key in result.columns)
    return with_columns(
        result,
        **{key: f"substring({key}, instr({key}, ':') + 1)" for key in id_columns},
    )


def build_quarantine(
    drops: DataFrame, findings: DataFrame, accepted_records: DataFrame
) -> DataFrame:
    """Return rejected drops, file findings for checksum failures, and incomplete records, each with a ``reason``."""
    rejected_drops = drops.filter(f"NOT {IS_AUDITED}")
    checksum_failures = rejected_drops.filter("status = 'checksum_failed'").select(
        "drop_id"
    )
    return union_by_name(
        accepted_records.filter("lacks != ''").selectExpr(
            "drop_id",
            "file_name",
            "record_no",
            "concat('lacks ', lacks) AS reason",
            f"to_json(struct({', '.join(FILE_COLUMNS)})) AS record",
        ),
        rejected_drops.select("drop_id", "reason"),
        findings.join(checksum_failures, "drop_id").selectExpr(
            "drop_id", "file_name", "finding AS reason"
        ),
    )


def figures(drops: DataFrame, results: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per drop with its status and, if it was audited, summary metrics from ``results``."""
    group_keys = ["drop_id"]
    inferred_count = "count_if(order_join = 'fallback_cust_sku')"
    confirmed_cost = total("repl_cost_inr", "exception_class = 'confirmed'")
    bridge_metrics = {
        "raw_total": "raw_export_inr",
        "canonical_total": "canonical_inr",
        "refund_count": "canonical_refund_rows",
    }
    partial_metrics = union_by_name(
        drops.select("drop_id", "status"),
        aggregate(results["quarantine"], group_keys, set_aside="count(record_no)"),
        aggregate(
            results["canonical_tickets"],
            group_keys,
            tickets="count(*)",
            inferred_orders=inferred_count,
        ),
        aggregate(results["dropped_duplicates"], group_keys, dropped_rows="count(*)"),
        with_columns(
            results["quarterly_bridge"].filter("quarter = 'TOTAL'"), **bridge_metrics
        ),
        aggregate(
            results["exception_register"],
            group_keys,
            **class_counts(),
            confirmed_cost_inr=confirmed_cost,
        ),
        aggregate(
            results["quality_checks"], group_keys, checks_passed="count_if(passed)"
        ),
    )
    sum_exprs = {
        name: total(name) if name in _MONEY_COLUMNS else sum_counts(name)
        for name in _METRIC_COLUMNS
    }
    metric_exprs = {
        name: f"IF(bool_or({IS_AUDITED}), {sum_expr}, NULL)"
        for name, sum_expr in sum_exprs.items()
    }
    return aggregate(partial_metrics, group_keys, status="max(status)", **metric_exprs)


def bundle_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union all results into one table with a struct column each, so that one partition holds a drop's entire output."""

    def nest_result(name: str) -> DataFrame:
        struct_fields = ", ".join(
            f"`{column}`" for column in results[name].columns if column != "drop_id"
        )
        return results[name].selectExpr(
            "drop_id",
            f"{literal(name)} AS result",
            f"struct({struct_fields}) AS {name}",
        )

    return (
        union_by_name(*map(nest_result, results))
        .hint("rebalance", "drop_id")
        .sortWithinPartitions("drop_id", "result")
    )


def extract_result(bundled: DataFrame, name: str) -> DataFrame:
    """Extract one result from ``bundle_results`` output. Parquet column pruning skips the other results."""
    return bundled.filter(f"result = {literal(name)}").select("drop_id", f"{name}.*")
