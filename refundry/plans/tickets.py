"""Parse and deduplicate raw export lines into one typed row per ticket, with amounts in rupees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from refundry.functions.parsing import (
    month_label,
    parse_amount,
    parse_time,
    parse_whole,
    quarter_label,
)
from refundry.functions.sql import AMOUNT_TYPE, is_in, literal
from refundry.operators.dedupe import (
    all_but_first,
    get_duplicates_unskewed,
    estimate_bucket_count,
    write_bucketed,
    keep_first,
)
from refundry.operators.frames import with_columns, sort_by, aggregate
from refundry.operators.joins import fits_broadcast
from refundry.operators.membership import bloom_might_contain
from refundry.policy import Policy

TIME_COLUMNS = ("created_at", "first_response_at", "resolved_at")
_PARSERS = {
    **dict.fromkeys(TIME_COLUMNS, parse_time),
    "transfers": parse_whole,
    "csat_score": parse_whole,
}

# The deduplication key and ordering columns, and the minimum additional columns that ``clean_lines`` requires.
IDENTITY_COLUMNS = ("ticket_id", "source_system", "export_seq")
CORE_COLUMNS = (
    *IDENTITY_COLUMNS,
    "created_at",
    "status",
    "refund_amount_inr",
    "refund_reason_code",
)

# Filter predicates on raw export lines.
HAS_AMOUNT = "refund_amount_inr IS NOT NULL"
IS_REPLACED = "replacement_issued <=> 'Y'"
HAS_REMEDY = f"{HAS_AMOUNT} OR {IS_REPLACED}"

# Aggregate expression: a ticket was re-imported if its lines come from more than one source system.
IS_REIMPORTED = "min(source_system) != max(source_system)"
DUPLICATE_MEASURES = {"lines": "count(*)", "in_reimport_pair": IS_REIMPORTED}

# Tickets with this many lines are hot keys and bypass joins. Any outside the top 1,000 hold under 0.1% of the export each.
_HOT_TICKET_LINES = 10_000
_MAX_HOT_TICKETS = 1_000


def dedupe_order(policy: Policy) -> list[str]:
    """Return the sort expressions for deduplication: preferred source system first, then export order."""
    return [f"source_system != {literal(policy.preferred_source)}", "export_seq"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse any timestamp and integer columns present, and add the unscaled ``refund_amount_raw``."""
    available = lines.columns
    parse_exprs = {
        name: parser(name) for name, parser in _PARSERS.items() if name in available
    }
    return with_columns(
        lines, **parse_exprs, refund_amount_raw=parse_amount("refund_amount_inr")
    )


def normalise_to_rupees(parsed: DataFrame, policy: Policy) -> DataFrame:
    """Add ``scale_divisor``, ``refund_amount_norm`` and ``has_refund``. Zero and negative amounts count as refunds."""
    is_legacy = f"source_system = {literal(policy.legacy_source)}"
    divisor = literal(policy.legacy_divisor)
    return with_columns(
        parsed,
        scale_divisor=f"IF({is_legacy}, {divisor}, 1)",
        refund_amount_norm=f"IF({is_legacy}, CAST(refund_amount_raw / {divisor} AS {AMOUNT_TYPE}), refund_amount_raw)",
        has_refund="refund_amount_raw IS NOT NULL",
    )


def clean_lines(lines: DataFrame, policy: Policy) -> DataFrame:
    """Apply the row-level transformations: parse types, normalise to rupees, and add periods and ``is_attended``."""
    return with_columns(
        normalise_to_rupees(parse_lines(lines), policy),
        month=month_label("created_at"),
        quarter=quarter_label("created_at"),
        is_attended=is_in("status", policy.attended_statuses),
    )


def deduplicate_tickets(
    export: DataFrame, policy: Policy, **measures: str
) -> DataFrame:
    """Return the cleaned, preferred line of each ticket, with any ``measures`` aggregated over all its raw lines."""
    return clean_lines(
        keep_first(export, "ticket_id", dedupe_order(policy), **measures), policy
    )


def deduplicate_ticket_keys(
    export: DataFrame, policy: Policy, keys: Sequence[str]
) -> DataFrame:
    """Return each ticket's ``DUPLICATE_MEASURES``, with the ``keys`` and ``created_at`` date of its preferred line."""
    dated = with_columns(export, created_at=f"CAST({parse_time('created_at')} AS DATE)")
    preferred_expr = f"min_by(struct(created_at, {', '.join(keys)}), struct({', '.join(dedupe_order(policy))}))"
    return aggregate(
        dated, ["ticket_id"], _best=preferred_expr, **DUPLICATE_MEASURES
    ).select("ticket_id", "_best.*", *DUPLICATE_MEASURES)


def deduplicate_and_filter(
    export: DataFrame, policy: Policy, condition: str
) -> DataFrame:
    """Return the tickets whose preferred line satisfies a condition on raw columns.

    The filter cannot be pushed below deduplication, because a non-matching line may outrank a matching one.
    Non-matching lines have their payload set to null, so only their identity columns are shuffled.
    """
    payload_columns = [name for name in export.columns if name not in IDENTITY_COLUMNS]
    pruned = with_columns(
        export,
        _wanted=condition,
        **{name: f"IF({condition}, {name}, NULL)" for name in payload_columns},
    )
    return clean_lines(
        keep_first(pruned, "ticket_id", dedupe_order(policy))
        .filter("_wanted")
        .drop("_wanted"),
        policy,
    )


def refunds(export: DataFrame, policy: Policy) -> DataFrame:
    """Return the tickets whose preferred line has a parseable refund amount."""
    return deduplicate_and_filter(export, policy, HAS_AMOUNT).filter("has_refund")


def repartition_by_ticket(
    export: DataFrame, policy: Policy, counts: DataFrame
) -> DataFrame:
    """Repartition raw lines by ticket into ``estimate_bucket_count`` partitions, deduplicating hot tickets first.

    Other lines are shuffled unchanged: sorting a whole input split to deduplicate them would spill more than it saves.
    """
    is_hot = is_in("ticket_id", [row.ticket_id for row in _collect_hot_tickets(counts)])
    deduplicated_hot = keep_first(
        export.filter(is_hot), "ticket_id", dedupe_order(policy)
    )
    return (
        export.filter(f"NOT {is_hot}")
        .unionByName(deduplicated_hot)
        .repartition(estimate_bucket_count(export), "ticket_id")
    )


def copies(export: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Return all raw lines of the tickets that were exported more than once, with ``in_reimport_pair``.

    ``counts`` is an optional precomputed table of each ticket's ``DUPLICATE_MEASURES``, from ``write_bucketed``.
    """
    unskewed, skewed = _split_duplicates_by_skew(export, counts)
    return unskewed.unionByName(skewed)


def _collect_hot_tickets(counts: DataFrame) -> list[Row]:
    hot_tickets = counts.filter(f"lines >= {_HOT_TICKET_LINES}").select(
        "ticket_id", *DUPLICATE_MEASURES
    )
    return sort_by(hot_tickets, "-lines").take(_MAX_HOT_TICKETS)


def _split_duplicates_by_skew(
    export: DataFrame, counts: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the unskewed and skewed parts of ``copies``. A Bloom filter keeps single-line tickets out of the shuffle.

    Hot tickets are selected with a filter instead of the join. Adaptive execution would not split them
    reliably: it detects skew by size in bytes, and identical lines compress to almost nothing.
    """
    if counts is None:
        counts = write_bucketed(
            aggregate(export, ["ticket_id"], **DUPLICATE_MEASURES).filter("lines > 1"),
            "ticket_id",
        )
    duplicate_keys = counts.filter("lines > 1").select("ticket_id", "in_reimport_pair")
    hot_tickets = _collect_hot_tickets(counts)
    is_hot = is_in("ticket_id", [row.ticket_id for row in hot_tickets])
    is_hot_reimport = is_in(
        "ticket_id", [row.ticket_id for row in hot_tickets if row.in_reimport_pair]
    )
    candidates = export.filter(f"NOT {is_hot}")
    if not fits_broadcast(duplicate_keys):
        candidates = candidates.filter(
            bloom_might_contain("ticket_id", duplicate_keys.select("ticket_id"))
        )
    return candidates.join(duplicate_keys, "ticket_id"), with_columns(
        export.filter(is_hot), in_reimport_pair=is_hot_reimport
    )


def dropped(
    export: DataFrame, policy: Policy, counts: DataFrame | None = None
) -> DataFrame:
    """Return the lines removed by deduplication, parsed, with the raw text of the parsed columns kept as ``*_text``."""
    (unskewed, skewed), order = _split_duplicates_by_skew(export, counts), dedupe_order(
        policy
    )
    duplicates = get_duplicates_unskewed(unskewed, "ticket_id", order).unionByName(
        all_but_first(skewed, "ticket_id", order)
    )
    return parse_lines(
        with_columns(
            duplicates,
            **{f"{name}_text": name for name in _PARSERS if name in export.columns},
        )
    )
