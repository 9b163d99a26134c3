"""Recompute the key totals from the raw export as an independent cross-check.

This module deliberately imports none of the cleaning code. It uses a single SQL statement with its own
numeric parsing and deduplication, so a bug would have to exist in both implementations to go undetected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from refundry.policy import Policy

_TOTALS_SQL = r"""
WITH lines AS (
    SELECT part, ticket_id, source_system, export_seq, left(created_at, 7) AS period,
           CASE WHEN translate(trim(refund_amount_inr), '0123456789+-.eE', '') != '' THEN NULL
                WHEN try_cast(refund_amount_inr AS DOUBLE) BETWEEN -0.004 AND 0.004 THEN 0.00
                ELSE try_cast(refund_amount_inr AS DECIMAL(18,2)) END AS amount
    FROM {export}
), tickets AS (
    SELECT part, count(*) AS lines, sum(amount) AS raw,
           max(named_struct(
               'preferred', source_system = :preferred_source,
               'earliness', ~export_seq,
               'period', coalesce(period, 'unknown'),
               'rupees', CAST(IF(source_system = :legacy_source, round(amount / :divisor, 2), amount) AS DECIMAL(18,2))
           )) AS chosen
    FROM lines
    GROUP BY hash(ticket_id), ticket_id, part
), periods AS (
    SELECT part, chosen.period, sum(lines) AS lines, count(*) AS ids, sum(raw) AS raw,
           count(chosen.rupees) AS refunds, sum(chosen.rupees) AS rupees
    FROM tickets
    GROUP BY part, chosen.period
    UNION ALL
    SELECT NULL, 'unknown', 0, 0, 0, 0, 0 WHERE :undivided
)
SELECT part, figure.measure, figure.period, CAST(coalesce(sum(figure.value), 0) AS DECIMAL(28,2)) AS value
FROM periods
LATERAL VIEW stack(6,
    'rows', 'all', CAST(lines AS DECIMAL(28,2)),
    'unique_ids', 'all', CAST(ids AS DECIMAL(28,2)),
    'raw_total', 'all', CAST(raw AS DECIMAL(28,2)),
    'canon_count', 'all', CAST(refunds AS DECIMAL(28,2)),
    'canon_total', 'all', CAST(rupees AS DECIMAL(28,2)),
    'month_total', period, CAST(rupees AS DECIMAL(28,2))
) figure AS measure, period, value
WHERE figure.measure != 'month_total' OR refunds > 0
GROUP BY part, figure.measure, figure.period
"""


def independent_totals(
    export: DataFrame, policy: Policy, by: Sequence[str] = ()
) -> DataFrame:
    """Compute row, ID and refund totals, plus refund sums by month (the first seven characters of raw ``created_at``)."""
    query_params = {
        "preferred_source": policy.preferred_source,
        "legacy_source": policy.legacy_source,
        "divisor": policy.legacy_divisor,
        "undivided": not by,
    }
    keyed_export = export.selectExpr(
        "*", f"struct({', '.join(by)}) AS part" if by else "int(NULL) AS part"
    )
    totals = export.sparkSession.sql(_TOTALS_SQL, query_params, export=keyed_export)
    return totals.select(*(f"part.{name}" for name in by), "measure", "period", "value")
