"""Input data profiling: blank counts, date ranges, key uniqueness and lookup coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StringType, StructField, TimestampNTZType

from refundry.functions.parsing import parse_time
from refundry.functions.sql import (
    all_not_null,
    explode_rows,
    literal,
    safe_divide,
    sum_counts,
)
from refundry.operators.frames import union_by_name, aggregate
from refundry.operators.joins import lookup_join
from refundry.plans.lookups import ORDER_OUTCOMES, ROSTER_OUTCOMES
from refundry.plans.tickets import TIME_COLUMNS
from refundry.sources.schemas import DELIVERY_FILES, LOOKUP_KEYS
from refundry.sources.tables import TableReader

_JOIN_KEYS = (
    ("ticket_export", ["ticket_id"]),
    ("shop_orders", ["order_id"]),
    ("shop_orders", ["customer_id", "sku"]),
    ("shop_customers", ["customer_id"]),
    ("products", ["sku"]),
    ("agent_roster", ["agent_id"]),
)
_MAX_KEYS_IN_MESSAGE = 20


class DuplicateKeyError(ValueError):
    """Raised when an order, customer or product key is not unique, so joining on it would duplicate tickets."""


def profile_columns(tables: TableReader) -> DataFrame:
    """Compute the row count, blank count and date range per column of the five source tables, scanning each once."""
    return union_by_name(
        *(_profile_table(name, tables[name]) for name in DELIVERY_FILES)
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    select_exprs = []
    agg_exprs = {"row_count": "count(*)"}
    rows = []
    for field in df.schema:
        name = field.name
        is_blank = (
            f"coalesce({name}, '') = ''"
            if isinstance(field.dataType, StringType)
            else f"{name} IS NULL"
        )
        select_exprs.append(f"{is_blank} AS {name}_blank")
        agg_exprs[f"{name}_blanks"] = f"count_if({name}_blank)"
        date_range = ["CAST(NULL AS DATE)"] * 2
        if date_expr := _date_expr(field):
            select_exprs.append(f"{date_expr} AS {name}_day")
            date_range = [f"{name}_first", f"{name}_last"]
            agg_exprs |= {
                date_range[0]: f"min({name}_day)",
                date_range[1]: f"max({name}_day)",
            }
        rows.append(
            [
                literal(table_name),
                literal(name),
                "row_count",
                f"{name}_blanks",
                *date_range,
            ]
        )
    columns = [
        "table_name",
        "column_name",
        "row_count",
        "blank_count",
        "first_day",
        "last_day",
    ]
    return aggregate(df.selectExpr(*select_exprs), **agg_exprs).selectExpr(
        explode_rows(columns, rows)
    )


def _date_expr(field: StructField) -> str | None:
    if isinstance(field.dataType, DateType | TimestampNTZType):
        return f"CAST({field.name} AS DATE)"
    return (
        f"CAST({parse_time(field.name)} AS DATE)"
        if field.name in TIME_COLUMNS
        else None
    )


def profile_join_keys(tables: TableReader) -> DataFrame:
    """Profile the uniqueness and maximum fan-out of every join key used by the audit."""
    return union_by_name(
        *(_profile_key(name, tables[name], key) for name, key in _JOIN_KEYS)
    )


def _profile_key(
    table_name: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    key_not_null = all_not_null(key_columns)
    return aggregate(
        aggregate(df, key_columns, size="count(*)"),
        table_name=literal(table_name),
        key_name=literal("+".join(key_columns)),
        row_count=sum_counts("size"),
        null_keys=sum_counts(f"IF({key_not_null}, 0, size)"),
        distinct_keys=f"count_if({key_not_null})",
        repeated_keys=f"count_if({key_not_null} AND size > 1)",
        largest_group=f"coalesce(max(IF({key_not_null}, size, 0)), 0)",
        is_unique=f"count_if({key_not_null} AND size > 1) = 0",
    )


def require_unique_keys(tables: TableReader) -> None:
    """Raise ``DuplicateKeyError``, listing example keys, if any lookup table has duplicate keys."""
    keys = [
        tables[name].selectExpr(f"'{name}.{key}' AS place", f"{key} AS key")
        for name, key in LOOKUP_KEYS.items()
    ]
    duplicates = aggregate(
        union_by_name(*keys).filter("key IS NOT NULL"),
        ["place", "key"],
        size="count(*)",
    ).filter("size > 1")
    examples = duplicates.orderBy("place", "key").take(_MAX_KEYS_IN_MESSAGE)
    if examples:
        details = ", ".join(
            f"{row.place} {row.key!r} ({row.size} rows)" for row in examples
        )
        raise DuplicateKeyError(
            f"{duplicates.count()} lookup keys repeat, among them: {details}"
        )


def lookup_coverage(tickets: DataFrame, tables: TableReader) -> DataFrame:
    """Count tickets by lookup and outcome. ``tickets`` must include ``order_join`` and ``roster_match``."""
    outcomes = {
        "order": ("order_join", ORDER_OUTCOMES),
        "roster": ("roster_match", ROSTER_OUTCOMES),
    }
    for name, key, table in (
        ("product", "product_sku", "products"),
        ("customer", "customer_id", "shop_customers"),
    ):
        dimension_keys = tables[table].selectExpr(
            f"{LOOKUP_KEYS[table]} AS {key}", f"true AS {name}_found"
        )
        tickets = lookup_join(
            tickets,
            dimension_keys,
            [key],
            scatter_by="ticket_id",
            keys_like=tables["ticket_export"],
        )
        outcomes[name] = (
            f"IF({name}_found, 'found', 'not_found')",
            ("found", "not_found"),
        )
    agg_exprs, rows = {"tickets": "count(*)"}, []
    for name, (outcome_expr, values) in outcomes.items():
        for value in values:
            agg_exprs[f"{name}_is_{value}"] = f"count_if({outcome_expr} = '{value}')"
            rows.append(
                [
                    literal(name),
                    literal(value),
                    f"{name}_is_{value}",
                    safe_divide(f"{name}_is_{value}", "tickets"),
                ]
            )
    return aggregate(tickets, **agg_exprs).selectExpr(
        explode_rows(["lookup", "outcome", "tickets", "ticket_share"], rows)
    )
