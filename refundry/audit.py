"""All results of one audit run, built on a single stored copy of the canonical fact."""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from refundry.desk import Desk
from refundry.operators.frames import (
    coalesce_if_small,
    with_columns,
    store_with_metrics,
    aggregate,
)
from refundry.plans import (
    agents,
    business,
    catchall,
    checks,
    classification,
    exceptions,
    headlines,
    migration,
    profiling,
    reconciliation,
    refunds,
    second_opinion,
    tickets,
)
from refundry.plans.summary import Summary
from refundry.session import run_concurrently
from refundry.sources.scratch import materialise

# Stores one of the two large tables under its name, and returns it as stored.
TableMaterialiser = Callable[[str, DataFrame], DataFrame]


def _result(build: Callable[[Audit], object]) -> property:
    """A result that is built on first use, once, even when several threads ask for it together or it fails."""
    name = build.__name__

    def get(audit: Audit) -> DataFrame:
        with audit._locks.setdefault(name, threading.Lock()):
            if name in audit._failures:
                raise audit._failures[name]
            if name not in audit._built:
                try:
                    audit._built[name] = build(audit)
                except Exception as failure:
                    audit._failures[name] = failure
                    raise
            return audit._built[name]

    return property(get, doc=build.__doc__)


def _in_scratch(name: str, table: DataFrame) -> DataFrame:
    return materialise(table)


def prepare_table_builders(
    desk: Desk, *, classified: bool = True
) -> dict[str, Callable[[], DataFrame]]:
    """Functions that plan ``canonical_tickets`` and ``dropped_duplicates``, once the lookup keys have proved unique.

    This is the only way in which the whole fact is built. Both tables start from one narrow pass over the export.
    Each is planned by whoever writes it, so that the dropped lines are written while the fact is still being planned.
    """
    spark = desk.tables.spark
    steps = {
        "unique": partial(profiling.require_unique_keys, desk.tables),
        "keys": desk.ticket_keys,
    }
    if classified:
        steps["rules"] = lambda: desk.classifier
    keys = run_concurrently(spark, steps)["keys"]

    def fact() -> DataFrame:
        canonical = desk.canonical(keys)
        if not classified:
            return canonical
        return classification.classify_refund_tickets(
            canonical, desk.classifier, desk.policy
        )

    dropped = partial(tickets.dropped, desk.export, desk.policy, keys)
    return {"canonical_tickets": fact, "dropped_duplicates": dropped}


class Audit:
    """Offers every result by name, as an attribute or as ``audit[name]``, and by default writes no output.

    Results that are ``stored`` already can be handed in by name. The others, and all checks, then build on them.
    If the desk has a ``scope``, the checks and the results that they examine are given for each of its groups.
    """

    def __init__(
        self, desk: Desk, keep: TableMaterialiser = _in_scratch, /, **stored: DataFrame
    ) -> None:
        self.desk = desk
        self.policy = desk.policy
        self._keep = keep
        self._built = dict(stored)
        self._observed: Callable[[], DataFrame] | None = None
        self._failures: dict[str, Exception] = {}
        self._locks: dict[str, threading.Lock] = {}

    @classmethod
    def names(cls) -> list[str]:
        """The names of all results."""
        members = vars(Audit).items()
        return [
            name
            for name, member in members
            if isinstance(member, property) and not name.startswith("_")
        ]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.names():
            raise KeyError(name)
        return getattr(self, name)

    def adopt(self, **stored: DataFrame) -> None:
        """From now on use these stored copies of results, so that the checks examine what was really written."""
        self._built |= stored

    def compute(self, *names: str) -> dict[str, DataFrame]:
        """Compute several results side by side and return them stored."""
        return run_concurrently(
            self.desk.tables.spark,
            {name: partial(self._compute, name) for name in names},
        )

    def _compute(self, name: str) -> DataFrame:
        return materialise(self[name])

    def _gather(self, **names: str) -> dict[str, DataFrame]:
        actions = {part: partial(getattr, self, name) for part, name in names.items()}
        return run_concurrently(self.desk.tables.spark, actions)

    @_result
    def parsed_tickets(self) -> DataFrame:
        """Every export line, typed."""
        return self.desk.lines()

    @_result
    def _planners(self) -> dict[str, Callable[[], DataFrame]]:
        return prepare_table_builders(self.desk)

    def _plan(self, table: str) -> DataFrame:
        return self._planners[table]()

    @_result
    def canonical_tickets(self) -> DataFrame:
        """One row per ticket with all lookups and, on refunds, the text classification."""
        fact = self._plan("canonical_tickets")
        store = partial(self._keep, "canonical_tickets")
        if self.desk.scope.keys:
            return store(fact)
        stored, self._observed = store_with_metrics(
            fact, store, **checks.ticket_measures(self.policy)
        )
        return stored

    @_result
    def dropped_duplicates(self) -> DataFrame:
        """The export lines that deduplication removed."""
        return self._keep("dropped_duplicates", self._plan("dropped_duplicates"))

    @_result
    def _refunds(self) -> DataFrame:
        return self.canonical_tickets.filter("has_refund")

    @_result
    def _summary(self) -> Summary:
        fact = self.canonical_tickets
        gradable = "ai_replacement_signal" in fact.columns
        return Summary(
            (
                with_columns(fact, exception_class=exceptions.SINGLE_TICKET_GRADE)
                if gradable
                else fact
            ),
            self.desk.scope,
        )

    @_result
    def _line_sums(self) -> DataFrame:
        return coalesce_if_small(
            materialise(
                reconciliation.sum_export_lines(self.parsed_tickets, self.desk.scope)
            )
        )

    @_result
    def _quarter_sums(self) -> DataFrame:
        sides = self._gather(exported="_line_sums", kept="_summary")
        return reconciliation.sum_by_quarter(
            sides["exported"], sides["kept"].periods, self.desk.scope
        )

    @_result
    def quarterly_bridge(self) -> DataFrame:
        """From the raw to the canonical total, by quarter."""
        return reconciliation.build_bridge(self._quarter_sums, self.desk.scope)

    @_result
    def reconciliation_ledger(self) -> DataFrame:
        """The bridge and the canonical total's splits, as one long table."""
        return reconciliation.build_ledger(self._quarter_sums, self._summary.workload)

    @_result
    def source_split(self) -> DataFrame:
        """Raw and canonical figures per source system."""
        return reconciliation.source_split(self.parsed_tickets, self._refunds)

    @_result
    def unit_scale_evidence(self) -> DataFrame:
        """What supports the legacy divisor."""
        return migration.unit_scale_evidence(
            self.desk.lines("product"), self._refunds, self.policy
        )

    @_result
    def note_amount_summary(self) -> DataFrame:
        """How often amounts typed into notes agree with the refund field."""
        return migration.note_amount_counts(
            migration.compare_note_amounts(self._refunds)
        )

    @_result
    def period_refunds(self) -> DataFrame:
        """Refunds by month and by quarter."""
        return refunds.summarise_by_period(
            self._summary.periods.filter("refunds > 0"), self.desk.scope
        )

    @_result
    def reason_summary(self) -> DataFrame:
        """Refunds by recorded reason code."""
        return refunds.summarise_by_reason(self._summary.amounts, self.desk.scope)

    @_result
    def agent_monthly(self) -> DataFrame:
        """Workload and refunds per agent and month."""
        return agents.summarise_monthly(self._summary.workload, self.desk.scope)

    @_result
    def agent_totals(self) -> DataFrame:
        """Each agent against their team."""
        return agents.compare_to_team(self._summary.workload, self.policy)

    @_result
    def team_summary(self) -> DataFrame:
        """Refund load by team and tier."""
        return agents.summarise_by_team(self._summary.workload)

    @_result
    def _gradable(self) -> DataFrame:
        return with_columns(
            self.canonical_tickets, order_inferred="order_join = 'fallback_cust_sku'"
        )

    @_result
    def exception_grades(self) -> DataFrame:
        """Every refund with all its columns and its grade."""
        return exceptions.grade(self._gradable)

    @_result
    def exception_register(self) -> DataFrame:
        """The flagged refunds with evidence and cost."""
        graded = exceptions.grade(
            exceptions.select_exception_candidates(self._gradable)
        )
        cases = exceptions.register(
            graded, self.desk.classifier, self.policy, self.desk.scope.keys
        )
        return coalesce_if_small(materialise(cases))

    @_result
    def _cases(self) -> DataFrame:
        return self.exception_register

    @_result
    def over_cap_refunds(self) -> DataFrame:
        """Catch-all refunds above the goodwill cap."""
        return catchall.filter_above_cap(self._refunds, self.policy)

    @_result
    def _catchall_topics(self) -> DataFrame:
        return catchall.summarise_by_topic(
            self._summary.amounts.filter("refunds > 0"), self.policy
        )

    @_result
    def catchall_metrics(self) -> DataFrame:
        """Headline figures on the catch-all code."""
        return catchall.compute_metrics(self._catchall_topics, self.policy)

    @_result
    def catchall_review_table(self) -> DataFrame:
        """The catch-all figures and topic counts as one long table."""
        return catchall.build_review_table(self._catchall_topics, self.policy)

    @_result
    def business_case(self) -> DataFrame:
        """The run-rate cost of double remedies."""
        return business.business_case(
            self._summary.periods.filter("refunds > 0"), self.policy
        )

    @_result
    def target_sensitivity(self) -> DataFrame:
        """The saving at each assumed residual rate."""
        return business.build_sensitivity_table(self.business_case, self.policy)

    @_result
    def independent_totals(self) -> DataFrame:
        """The key totals, recomputed from the raw text."""
        totals = second_opinion.independent_totals(
            self.desk.export, self.policy, self.desk.scope.keys
        )
        return coalesce_if_small(materialise(totals))

    @_result
    def _ticket_measures(self) -> DataFrame:
        """Taken while the fact was written or, for one that was handed in or has groups, in one pass over it."""
        fact = self.canonical_tickets
        scope = self.desk.scope
        if self._observed:
            return self._observed()
        measures = aggregate(
            fact, scope.keys, **checks.ticket_measures(self.policy, fact.columns)
        )
        if scope.keys:
            measures = scope.groups.join(measures, scope.keys, "left").fillna(0)
        return coalesce_if_small(materialise(measures))

    @_result
    def key_checks(self) -> DataFrame:
        """Checks of deduplication and ids."""
        parts = self._gather(
            kept="canonical_tickets", dropped="dropped_duplicates", cases="_cases"
        )
        verdicts = checks.run_key_checks(
            self.desk.export, policy=self.policy, scope=self.desk.scope, **parts
        )
        return coalesce_if_small(materialise(verdicts))

    @_result
    def _dropped_sums(self) -> DataFrame:
        return coalesce_if_small(
            materialise(
                reconciliation.sum_dropped_lines(
                    self.dropped_duplicates, self.desk.scope
                )
            )
        )

    @_result
    def tie_out_checks(self) -> DataFrame:
        """Checks of totals against each other."""
        parts = self._gather(
            measures="_ticket_measures",
            dropped="_dropped_sums",
            independent="independent_totals",
            bridge="quarterly_bridge",
            periods="period_refunds",
            reasons="reason_summary",
            agent_months="agent_monthly",
        )
        return checks.tie_out_checks(
            kept=self._summary.periods, scope=self.desk.scope, **parts
        )

    @_result
    def domain_checks(self) -> DataFrame:
        """Checks of amounts and codes."""
        return checks.build_check_results(
            self._ticket_measures, checks.domain_rules(self.policy), self.desk.scope
        )

    @_result
    def reference_checks(self) -> DataFrame:
        """Checks of the lookups."""
        return checks.build_check_results(
            self._ticket_measures, checks.LOOKUP_RULES, self.desk.scope
        )

    @_result
    def quality_checks(self) -> DataFrame:
        """All checks with their verdicts."""
        groups = self._gather(**{name: name for name in checks.CHECK_GROUPS})
        return checks.combine_check_results(groups, self.desk.scope)

    @_result
    def board_pack(self) -> DataFrame:
        """The board's figures in one row."""
        return headlines.board_pack(
            checks=self._compute("quality_checks"),
            bridge=self.quarterly_bridge,
            graded=self.exception_grades,
            catchall=self.catchall_metrics,
            case=self.business_case,
            scenarios=self.target_sensitivity,
        )


class MetricsAudit(Audit):
    """An audit for the checks and the board's figures alone. It stores only the columns they read, and no free text."""

    def __init__(self, desk: Desk, *, topics: bool = True) -> None:
        """Only the catch-all figures need the ``topics``."""
        super().__init__(desk.with_refund_texts_only())
        self._columns = (
            *checks.INPUTS,
            *business.INPUTS,
            *(["ai_topic"] if topics else []),
        )

    @_result
    def _keys(self) -> DataFrame:
        return self.desk.ticket_keys()

    def _plan(self, table: str) -> DataFrame:
        if table == "dropped_duplicates":
            return tickets.dropped(
                self.desk.export.select(*tickets.CORE_COLUMNS), self.policy, self._keys
            )
        fact = self.desk.classifier.add_signals(self.desk.canonical(self._keys))
        if "ai_topic" in self._columns:
            fact = self.desk.classifier.add_topics(fact)
        return fact.select(*dict.fromkeys(self._columns))

    @_result
    def _cases(self) -> DataFrame:
        profiling.require_unique_keys(self.desk.tables)
        return self.exception_grades.filter("case_no > 0")
