"""The support desk's source tables and policy, and the base ticket DataFrames used by every job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from refundry.operators.dedupe import (
    estimate_bucket_count,
    write_bucketed,
    deduplicate_and_join,
)
from refundry.operators.frames import with_columns
from refundry.operators.membership import bloom_might_contain
from refundry.plans import classification, exceptions, lookups, tickets
from refundry.plans.classification import TEXT_COLUMNS, Rulebook, TextClassifier
from refundry.plans.lookups import LookupKeyStats, Lookup
from refundry.plans.starter_rules import STARTER_RULEBOOK
from refundry.plans.summary import GLOBAL_SCOPE, Scope
from refundry.policy import DEFAULT_POLICY, Policy
from refundry.sources.schemas import DELIVERY_FILES
from refundry.sources.scratch import materialise
from refundry.sources.tables import TableReader

_LOOKUPS = {
    "order_id": (lookups.infer_orders, "shop_orders"),
    "order": (lookups.add_order_details, "shop_orders"),
    "product": (lookups.add_products, "products"),
    "customer": (lookups.add_customers, "shop_customers"),
    "agent": (lookups.add_agents, "agent_roster"),
}
_LOOKUP_COLUMNS = (
    *lookups.ORDER_COLUMNS,
    *lookups.PRODUCT_COLUMNS,
    *lookups.CUSTOMER_COLUMNS,
    *lookups.ROSTER_COLUMNS,
)

CANONICAL_COLUMNS = (
    *tickets.IDENTITY_COLUMNS,
    *tickets.TIME_COLUMNS,
    "status",
    "contact_channel",
    "urgency",
    "language_code",
    "customer_id",
    "product_sku",
    "agent_id",
    "assigned_team",
    "transfers",
    "csat_score",
    "refund_reason_code",
    "replacement_issued",
    *TEXT_COLUMNS,
    "refund_amount_raw",
    "in_reimport_pair",
    "scale_divisor",
    "refund_amount_norm",
    "has_refund",
    *_LOOKUP_COLUMNS,
    "month",
    "quarter",
    "is_attended",
)


class Desk:
    """Builds ticket DataFrames with only the requested lookups, since Spark does not prune unused joins."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        policy: Policy = DEFAULT_POLICY,
        classifier: TextClassifier | None = None,
    ) -> None:
        self.tables = TableReader(spark, data_dir)
        self.policy = policy
        self.scope = GLOBAL_SCOPE
        self._classifier = classifier
        self._demands: dict[str, LookupKeyStats] = {}

    def over(self, sources: Mapping[str, DataFrame], scope: Scope) -> Desk:
        """Return a copy that reads ``sources`` and audits each scope group separately. Ids must not span groups."""
        scoped_desk = Desk(
            self.tables.spark, self.tables.folder, self.policy, self.classifier
        )
        scoped_desk.tables, scoped_desk.scope = (
            TableReader(self.tables.spark, self.tables.folder, sources),
            scope,
        )
        return scoped_desk

    def with_refund_texts_only(self) -> Desk:
        """Return a copy with the message and note blanked on lines without an amount, to avoid shuffling them."""
        sources = {name: self.tables[name] for name in DELIVERY_FILES}
        export_df = classification.blank_text_unless(self.export, tickets.HAS_AMOUNT)
        return self.over(sources | {"ticket_export": export_df}, self.scope)

    def require_audit_inputs(self, *extra_tables: str) -> None:
        """Check that the audit's inputs and ``extra_tables`` exist, reporting all missing tables in one error."""
        rule_tables = (
            [] if self._classifier or self.policy.starter_rules else ["text_rules"]
        )
        self.tables.require([*DELIVERY_FILES, *rule_tables, *extra_tables])

    @property
    def export(self) -> DataFrame:
        """The raw export lines."""
        return self.tables["ticket_export"]

    @cached_property
    def rulebook(self) -> Rulebook:
        """Text classification rules from the ``text_rules`` table, or the starter rules if the policy enables them."""
        return (
            STARTER_RULEBOOK
            if self.policy.starter_rules
            else Rulebook.from_table(self.tables["text_rules"])
        )

    @property
    def classifier(self) -> TextClassifier:
        """The free-text classifier. Defaults to the rulebook."""
        return self._classifier or self.rulebook

    def lines(self, *lookup_names: Lookup) -> DataFrame:
        """Return all export lines, cleaned but not deduplicated."""
        return self.enrich(tickets.clean_lines(self.export, self.policy), *lookup_names)

    def tickets(self, *lookup_names: Lookup) -> DataFrame:
        """Return one cleaned row per ticket."""
        return self.enrich(
            tickets.deduplicate_tickets(self.export, self.policy), *lookup_names
        )

    def refunds(self, *lookup_names: Lookup) -> DataFrame:
        """Return one cleaned row per refunded ticket."""
        return self.enrich(
            tickets.refunds(self.export, self.policy),
            *lookup_names,
            among=tickets.HAS_AMOUNT,
        )

    def fact(self, *columns: str, among: str | None = None) -> DataFrame:
        """Materialise ``narrow_fact`` for reuse."""
        return materialise(self.narrow_fact(*columns, among=among))

    def narrow_fact(self, *columns: str, among: str | None = None) -> DataFrame:
        """Select ``columns`` for all tickets, or only those whose raw line satisfies the ``among`` predicate.

        Lookups and text classification (``ai_replacement_signal``, ``ai_topic``) run only if the columns need them.
        Only refunds keep their text, which is classified before the lookups so the joins do not shuffle it.
        """
        export_df = classification.blank_text_unless(self.export, tickets.HAS_AMOUNT)
        df = (
            tickets.deduplicate_tickets(export_df, self.policy)
            if among is None
            else tickets.deduplicate_and_filter(export_df, self.policy, among)
        )
        if "ai_replacement_signal" in columns:
            df = self.classifier.add_signals(df)
        if "ai_topic" in columns:
            df = self.classifier.add_topics(df)
        enriched_df = self.enrich(
            df, *lookups.get_required_lookups(columns), among=among or "true"
        )
        return enriched_df.selectExpr(*dict.fromkeys(columns))

    def graded(self, *extra_columns: str) -> DataFrame:
        """Return every refund with its exception grade, order id and ``extra_columns``."""
        return exceptions.grade(
            self.fact(
                *exceptions.GRADING_INPUTS, *extra_columns, among=tickets.HAS_REMEDY
            )
        )

    def graded_alone(self, *lookup_names: Lookup) -> DataFrame:
        """Grade each refund without cross-ticket matching, which is sufficient for confirmed and likely cases."""
        return exceptions.grade_single_ticket(
            self.classifier.add_signals(self.refunds(*lookup_names))
        )

    def with_text(self, tickets_df: DataFrame) -> DataFrame:
        """Join the message and note to a small set of tickets on ``export_seq``, filtering before the shuffle."""
        materialised_df = materialise(tickets_df)
        lines_df = self.export.filter(
            bloom_might_contain("export_seq", materialised_df.select("export_seq"))
        )
        return materialised_df.join(
            lines_df.select("export_seq", *TEXT_COLUMNS).dropDuplicates(["export_seq"]),
            "export_seq",
        )

    def ticket_keys(self) -> DataFrame:
        """Write a bucketed table with one row per ticket: its preferred record's keys and ``DUPLICATE_MEASURES``."""
        keys_df = tickets.deduplicate_ticket_keys(
            self.export, self.policy, lookups.KEY_COLUMNS
        )
        return write_bucketed(keys_df, "ticket_id", estimate_bucket_count(self.export))

    def canonical(self, keys_df: DataFrame) -> DataFrame:
        """Build the canonical fact table: every ticket with all its columns and all lookups.

        Each lookup is resolved separately on ``ticket_keys`` and joined back. This way the free text is shuffled only
        once, no lookup carries another's columns, and broadcast lookups need no shuffle.
        """
        key_stats = LookupKeyStats(keys_df)
        explicit_order_keys_df = with_columns(
            keys_df.filter("order_id IS NOT NULL"), order_inferred="false"
        )
        order_keys_df = explicit_order_keys_df.unionByName(
            self._look_up(keys_df.filter("order_id IS NULL"), ["order_id"], key_stats)
        )
        lookup_dfs = (
            self._look_up(order_keys_df, ["order"], key_stats).select(
                "ticket_id", *lookups.ORDER_COLUMNS
            ),
            self._look_up(keys_df, ["customer"], key_stats).select(
                "ticket_id", *lookups.CUSTOMER_COLUMNS
            ),
            self._look_up(keys_df, ["product"], key_stats).select(
                "ticket_id", "in_reimport_pair", *lookups.PRODUCT_COLUMNS
            ),
            self._look_up(keys_df, ["agent"], key_stats).select(
                "ticket_id", *lookups.ROSTER_COLUMNS
            ),
        )
        lines_df = tickets.repartition_by_ticket(
            self.export.drop("order_id"), self.policy, keys_df
        )
        joined_df = deduplicate_and_join(
            lines_df, "ticket_id", tickets.dedupe_order(self.policy), *lookup_dfs
        )
        return tickets.clean_lines(joined_df, self.policy).selectExpr(
            *self.scope.keys, *CANONICAL_COLUMNS
        )

    def enrich(
        self, df: DataFrame, *lookup_names: Lookup, among: str = "true"
    ) -> DataFrame:
        """Apply lookups in the given order. ``among`` is a predicate the tickets' raw lines are known to satisfy."""
        if not lookup_names:
            return df
        if among not in self._demands:
            self._demands[among] = LookupKeyStats(
                tickets.parse_lines(self.export.filter(among))
            )
        return self._look_up(df, lookup_names, self._demands[among])

    def _look_up(
        self, df: DataFrame, lookup_names: Iterable[Lookup], key_stats: LookupKeyStats
    ) -> DataFrame:
        for name in lookup_names:
            apply_lookup, table_name = _LOOKUPS[name]
            df = apply_lookup(df, self.tables[table_name], key_stats)
        return df
