"""Incrementally maintain the canonical tickets, refund totals and exception queue.

Spark's streaming deduplication keeps the first record to arrive, but here a preferred record must replace it even
months later. Each result therefore stores the current canonical record per ticket and updates when that changes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from refundry.desk import Desk
from refundry.functions.sql import explode_rows, total
from refundry.operators.frames import with_columns, union_by_name, aggregate
from refundry.operators.joins import fits_broadcast, lookup_join
from refundry.plans import classification, exceptions, lookups, tickets
from refundry.sources.scratch import materialised
from refundry.sources.stored_table import TOMBSTONE_COLUMN, StoredTable
from refundry.streaming import arrivals


def _has_remedy(prefix: str = "") -> str:
    return f"({prefix}has_refund OR {prefix}{tickets.IS_REPLACED})"


_HAS_REMEDY_AND_ORDER = f"{_has_remedy()} AND order_id IS NOT NULL"


class LiveResult(ABC):
    """Base class for results stored under ``state_dir`` and derived from each ticket's canonical record."""

    # The export columns to read, and the DDL for the columns stored alongside each record's identity columns.
    inputs: tuple[str, ...] = tickets.CORE_COLUMNS
    stored: str

    def __init__(self, desk: Desk, state_dir: str) -> None:
        self.desk, self.state_dir = desk, state_dir
        identity_ddl = "ticket_id STRING, source_system STRING, export_seq BIGINT"
        self.best_copies = self._table(
            "tickets", f"{identity_ddl}, {self.stored}", key=["ticket_id"]
        )

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that applies each micro-batch of export lines."""
        return arrivals.start(
            stream_df.selectExpr(*self.inputs),
            self.state_dir,
            self.apply,
            interval=interval,
        )

    def apply(self, lines_df: DataFrame, batch_id: str) -> None:
        """Apply one batch idempotently. A retry after a failure at any point completes it without duplicates."""
        if not self.best_copies.has(batch_id):
            self.best_copies.upsert(
                batch_id, self._describe(self._better_copies(lines_df), lines_df)
            )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    @abstractmethod
    def _describe(self, updates_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        """Add the ``stored`` columns to new canonical records, whose ``displaced`` column holds the previous row."""

    def _better_copies(self, lines_df: DataFrame) -> DataFrame:
        rank_expr = f"struct({', '.join(tickets.dedupe_order(self.desk.policy))})"
        existing_df = self.best_copies.matching(lines_df.select("ticket_id"))
        ranked_df = existing_df.selectExpr(
            "ticket_id", "struct(*) AS displaced", f"{rank_expr} AS displaced_rank"
        )
        joined_df = lookup_join(
            tickets.deduplicate_tickets(lines_df, self.desk.policy),
            ranked_df,
            ["ticket_id"],
        )
        return joined_df.filter(
            f"displaced_rank IS NULL OR {rank_expr} < displaced_rank"
        )

    def _orders_for(self, lines_df: DataFrame) -> DataFrame:
        """Return the orders a batch may need. Prefiltering avoids shuffling all orders for a small batch."""
        orders_df = self.desk.tables["shop_orders"]
        if fits_broadcast(orders_df) or not fits_broadcast(
            lines_df.select("order_id", "customer_id", "product_sku")
        ):
            return orders_df
        return lookups.filter_relevant_orders(orders_df, lines_df)

    def _table(self, name: str, schema: str, key: Sequence[str] = ()) -> StoredTable:
        return StoredTable(
            self.desk.tables.spark, f"{self.state_dir}/{name}", schema, key
        )


class LiveTickets(LiveResult):
    """One row per ticket, enriched with its order and agent. Lookups run only for new canonical records."""

    inputs = (*tickets.CORE_COLUMNS, *lookups.KEY_COLUMNS)
    stored = """created_at TIMESTAMP_NTZ, month STRING, refund_reason_code STRING, refund_amount_norm DECIMAL(18,2),
                order_id STRING, order_join STRING, agent_id STRING, agent_team STRING, roster_match STRING"""

    def read(self) -> DataFrame:
        return self.best_copies.read()

    def _describe(self, updates_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        orders_df = self._orders_for(lines_df)
        key_stats = lookups.LookupKeyStats(tickets.parse_lines(lines_df))
        enriched_df = lookups.add_order_details(
            lookups.infer_orders(updates_df, orders_df, key_stats), orders_df, key_stats
        )
        return lookups.add_agents(
            enriched_df, self.desk.tables["agent_roster"], key_stats
        )


class LiveRefundTotals(LiveResult):
    """Refund totals by month and reason. Adds each new canonical record and retracts the one it supersedes."""

    stored = """month STRING, reason STRING, amount DECIMAL(18,2),
                former_month STRING, former_reason STRING, former_amount DECIMAL(18,2)"""

    def __init__(self, desk: Desk, state_dir: str) -> None:
        super().__init__(desk, state_dir)
        schema = "month STRING, refund_reason_code STRING, refund_count BIGINT, refund_value DECIMAL(28,2)"
        self.totals = self._table("totals", schema)

    def apply(self, lines_df: DataFrame, batch_id: str) -> None:
        super().apply(lines_df, batch_id)
        if self.totals.has(batch_id):
            return
        delta_exprs = [
            ["month", "reason", "1L", "amount"],
            ["former_month", "former_reason", "-1L", "-former_amount"],
        ]
        deltas_df = self.best_copies.changes(batch_id).selectExpr(
            explode_rows(self.totals.columns, delta_exprs)
        )
        totals_df = aggregate(
            union_by_name(
                self.totals.read(), deltas_df.filter("refund_value IS NOT NULL")
            ),
            ["month", "refund_reason_code"],
            refund_count="sum(refund_count)",
            refund_value=total("refund_value"),
        )
        self.totals.replace(batch_id, totals_df.filter("refund_count > 0"))

    def read(self) -> DataFrame:
        return self.totals.read()

    def _describe(self, updates_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        former_cols = {
            f"former_{name}": f"displaced.{name}"
            for name in ("month", "reason", "amount")
        }
        return with_columns(
            updates_df,
            reason="coalesce(refund_reason_code, 'unknown')",
            amount="refund_amount_norm",
            **former_cols,
        )


class LiveExceptions(LiveResult):
    """The queue of flagged refunds. Each batch regrades only its tickets' current and previous orders."""

    inputs = (
        *tickets.CORE_COLUMNS,
        "customer_id",
        "order_id",
        "product_sku",
        "replacement_issued",
        "agent_notes",
    )
    stored = """has_refund BOOLEAN, refund_amount_norm DECIMAL(18,2), replacement_issued STRING,
                ai_replacement_signal STRING, order_id STRING, order_inferred BOOLEAN, former_order_id STRING"""

    def __init__(self, desk: Desk, state_dir: str) -> None:
        super().__init__(desk, state_dir)
        schema = """ticket_id STRING, order_id STRING, refund_amount_norm DECIMAL(18,2),
                    case_no INT, exception_class STRING, cross_ticket_partner STRING"""
        self.queue = self._table("queue", schema, key=["ticket_id"])
        # Secondary index of refunded and replaced tickets, sorted for lookups by order_id.
        self.remedies = self._table(
            "remedies",
            f"ticket_id STRING, {self.stored}",
            key=["order_id", "ticket_id"],
        )

    def apply(self, lines_df: DataFrame, batch_id: str) -> None:
        super().apply(lines_df, batch_id)
        if not self.queue.has(batch_id):
            changes_df = self.best_copies.changes(batch_id)
            self.remedies.upsert(batch_id, self._remedy_changes(changes_df))
            with materialised(self._affected(changes_df)) as affected_df:
                self.queue.upsert(batch_id, self._queue_changes(affected_df))

    def read(self) -> DataFrame:
        return self.queue.read()

    def _describe(self, updates_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        classified_df = self.desk.classifier.add_signals(
            classification.blank_text_unless(updates_df, "has_refund")
        )
        enriched_df = lookups.infer_orders(
            classified_df,
            self._orders_for(lines_df),
            lookups.LookupKeyStats(tickets.parse_lines(lines_df)),
        )
        return with_columns(
            enriched_df,
            former_order_id=f"IF({_has_remedy('displaced.')}, displaced.order_id, NULL)",
        )

    def _remedy_changes(self, changes_df: DataFrame) -> DataFrame:
        deletes_df = changes_df.filter(
            f"former_order_id IS NOT NULL AND NOT ({_HAS_REMEDY_AND_ORDER} AND order_id = former_order_id)"
        )
        upserts_df = with_columns(
            changes_df.filter(_HAS_REMEDY_AND_ORDER), **{TOMBSTONE_COLUMN: "false"}
        )
        return union_by_name(
            upserts_df,
            deletes_df.selectExpr(
                "former_order_id AS order_id",
                "ticket_id",
                f"true AS {TOMBSTONE_COLUMN}",
            ),
        )

    def _affected(self, changes_df: DataFrame) -> DataFrame:
        order_ids_expr = f"explode(array(IF({_HAS_REMEDY_AND_ORDER}, order_id, NULL), former_order_id)) AS order_id"
        unindexed_df = changes_df.filter(f"NOT ({_HAS_REMEDY_AND_ORDER})").select(
            *self.remedies.columns
        )
        return self.remedies.matching(
            changes_df.selectExpr(order_ids_expr)
        ).unionByName(unindexed_df)

    def _queue_changes(self, affected_df: DataFrame) -> DataFrame:
        row_expr = f"struct({', '.join(self.queue.columns)})"
        versions_df = union_by_name(
            exceptions.grade(affected_df)
            .filter("case_no > 0")
            .selectExpr("ticket_id", f"{row_expr} AS regraded"),
            self.queue.matching(affected_df.select("ticket_id")).selectExpr(
                "ticket_id", f"{row_expr} AS queued"
            ),
        )
        comparison_df = aggregate(
            versions_df, ["ticket_id"], regraded="max(regraded)", queued="max(queued)"
        )
        changes_df = with_columns(
            comparison_df.filter("NOT regraded <=> queued"),
            latest="coalesce(regraded, queued)",
        )
        return changes_df.selectExpr(
            "latest.*", f"regraded IS NULL AS {TOMBSTONE_COLUMN}"
        )
