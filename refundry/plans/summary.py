"""A single-pass aggregation of the canonical fact table, shared by all aggregate reports.

The reports use additive measures, so each accepts either ticket-level rows, to which ``with_measures`` adds the
measure columns, or a pre-aggregated grouping set from ``Summary``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from refundry.operators.frames import coalesce_if_small, with_columns
from refundry.sources.scratch import Store, materialise

_MEASURES = (
    "attended",
    "refunds",
    "attended_refunds",
    "refund_amount_raw",
    "refund_amount_norm",
)
_AGENT_COLUMNS = ("agent_id", "agent_name", "agent_team", "agent_tier", "agent_site")
_GROUPING_SETS = {
    "workload": (
        "source_system",
        "month",
        "quarter",
        *_AGENT_COLUMNS,
        "refund_reason_code",
    ),
    "amounts": ("refund_reason_code", "ai_topic", "amount"),
    "periods": ("month", "quarter", "exception_class", "unit_cost_inr"),
}


@dataclass(frozen=True)
class Scope:
    """The reporting scope: global, or one group per row of ``groups``, whose columns the tickets must also have."""

    groups: DataFrame | None = None

    @property
    def keys(self) -> list[str]:
        """The grouping key columns."""
        return [] if self.groups is None else self.groups.columns

    def each(self, spark: SparkSession, **columns: str) -> DataFrame:
        """Return one row per group. Union it with the facts so that empty groups still appear in a report."""
        return with_columns(
            (
                spark.range(1).drop("id").coalesce(1)
                if self.groups is None
                else self.groups
            ),
            **columns,
        )


GLOBAL_SCOPE = Scope()


def with_measures(df: DataFrame) -> DataFrame:
    """Add per-ticket ``refunds``, ``attended`` and ``attended_refunds``. A grouping set is returned unchanged."""
    if _is_grouping_set(df):
        return df
    has_refund = "refund_amount_norm IS NOT NULL"
    measures = {"refunds": f"bigint({has_refund})", "amount": "refund_amount_norm"}
    if "is_attended" in df.columns:
        measures |= {
            "attended": "bigint(is_attended)",
            "attended_refunds": f"bigint(is_attended AND {has_refund})",
        }
    return with_columns(df, **measures)


def choose_store(df: DataFrame) -> Store:
    """Choose how to store a reused aggregate of ``df``. Re-aggregating a grouping set is cheaper than materialising."""
    return (lambda aggregated: aggregated) if _is_grouping_set(df) else materialise


def _is_grouping_set(df: DataFrame) -> bool:
    return "_cut" in df.columns


class Summary:
    """Ticket measures materialised at three grains. Grouping columns missing from the input are skipped.

    ``workload`` is grouped by period, source, agent and reason; ``amounts`` by reason, topic and individual refund
    ``amount``; and ``periods`` by period, exception class and unit cost.
    """

    def __init__(self, tickets: DataFrame, scope: Scope = GLOBAL_SCOPE) -> None:
        facts = with_measures(tickets)
        available = set(facts.columns)
        grains = {
            name: (*scope.keys, *filter(available.__contains__, columns))
            for name, columns in _GROUPING_SETS.items()
        }
        columns = list(
            dict.fromkeys(column for grain in grains.values() for column in grain)
        )
        sums = (
            expr(f"sum({name}) AS {name}") for name in _MEASURES if name in available
        )
        grouping_sets = [list(grain) for grain in dict.fromkeys(grains.values())]
        aggregated = coalesce_if_small(
            materialise(
                facts.groupingSets(grouping_sets, *columns).agg(
                    expr("grouping_id() AS _cut"), *sums
                )
            )
        )

        def select_grouping_set(name: str) -> DataFrame:
            grouping_bits = "".join(
                "0" if column in grains[name] else "1" for column in columns
            )
            return aggregated.filter(f"_cut = {int(grouping_bits, 2)}").drop(
                *set(columns) - set(grains[name])
            )

        self.workload, self.amounts, self.periods = map(
            select_grouping_set, _GROUPING_SETS
        )
