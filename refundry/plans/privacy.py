"""PII protection for published data: pseudonymise ids, remove names, and drop or redact free text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from refundry.functions.masking import (
    mask_emails,
    mask_name,
    mask_phones,
    mask_tokens,
    tokenise_name,
    pseudonymise_id,
)
from refundry.functions.sql import explode_rows, case_when, literal, sum_counts
from refundry.functions.text import is_not_blank
from refundry.operators.dictionary import find_candidate_phrases
from refundry.operators.frames import (
    constant_rows,
    with_columns,
    union_by_name,
    aggregate,
)
from refundry.operators.joins import lookup_join
from refundry.operators.ranking import add_row_numbers
from refundry.plans.classification import TEXT_COLUMNS
from refundry.plans.reconciliation import AGENT_SECTION
from refundry.policy import Policy
from refundry.sources.scratch import materialise

# Pseudonym prefix for each id column of a ticket. One prefix per id type keeps public files joinable.
ID_PREFIXES = {
    "ticket_id": "case",
    "customer_id": "customer",
    "order_id": "order",
    "agent_id": "agent",
    "product_sku": "sku",
}
PERSONAL_COLUMNS = ("agent_name", "agent_notes", "customer_message", "name")
_RAW_TICKET_ID_PREFIX = "TK-"


def _pseudonym(column: str, prefix: str, policy: Policy) -> str:
    return pseudonymise_id(
        column, prefix, policy.pseudonym_digits, policy.pseudonym_secret
    )


def anonymise(frame: DataFrame, policy: Policy) -> DataFrame:
    """Drop names and free text, and pseudonymise any id columns present. No mapping table is ever created."""
    prefixes = ID_PREFIXES | {"cross_ticket_partner": ID_PREFIXES["ticket_id"]}
    pseudonym_exprs = {
        name: _pseudonym(name, prefixes[name], policy)
        for name in frame.columns
        if name in prefixes
    }
    return with_columns(frame.drop(*PERSONAL_COLUMNS), **pseudonym_exprs)


def anonymise_ledger(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Drop the ledger's notes and pseudonymise the items in its agent section."""
    agent_pseudonym = _pseudonym("item", ID_PREFIXES["agent_id"], policy)
    return with_columns(
        ledger.drop("note"),
        item=f"IF(section = '{AGENT_SECTION}', {agent_pseudonym}, item)",
    )


def count_pseudonym_collisions(tickets: DataFrame, policy: Policy) -> DataFrame:
    """Count the distinct ids with colliding pseudonyms for each id type."""
    id_rows = [[literal(prefix), column] for column, prefix in ID_PREFIXES.items()]
    ids = (
        tickets.selectExpr(explode_rows(["prefix", "id"], id_rows))
        .filter(is_not_blank("id"))
        .distinct()
    )
    pseudonym = case_when(
        (f"prefix = '{prefix}'", _pseudonym("id", prefix, policy))
        for prefix in ID_PREFIXES.values()
    )
    counts = aggregate(ids, ["prefix", f"{pseudonym} AS pseudonym"], ids="count(*)")
    return aggregate(
        union_by_name(
            counts,
            constant_rows(
                tickets.sparkSession,
                ["prefix"],
                [[prefix] for prefix in ID_PREFIXES.values()],
            ),
        ),
        ["prefix"],
        distinct_ids=sum_counts("ids"),
        distinct_pseudonyms="count(ids)",
        colliding_ids=sum_counts("IF(ids > 1, ids, 0)"),
        collision_free="count_if(ids > 1) = 0",
    )


def agent_name_tokens(roster: DataFrame) -> DataFrame:
    """Return every distinct ``token`` in the names of current and former agents."""
    return roster.selectExpr(f"explode({tokenise_name('name')}) AS token").distinct()


def name_dictionary(roster: DataFrame) -> DataFrame:
    """Return the agent name tokens ranked in masking order, longest first."""
    tokens = with_columns(agent_name_tokens(roster), token_length="length(token)")
    return add_row_numbers(tokens, ["-token_length", "token"], "mask_order")


def redact(
    tickets: DataFrame,
    customers: DataFrame,
    roster: DataFrame,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Mask the ticket's own customer name, all agent names, email addresses and phone numbers, in that order.

    Null text becomes an empty string. All columns of ``tickets`` are materialised once, so pass only those needed.
    The tickets' raw ``lines``, if given, are used to detect hot customer keys.
    """
    names = customers.selectExpr("customer_id", "name AS _name")
    joined = lookup_join(
        tickets, names, ["customer_id"], scatter_by="ticket_id", keys_like=lines
    )
    df = with_columns(
        joined,
        **{
            col: mask_name(f"coalesce({col}, '')", "_name", "[CUSTOMER]")
            for col in TEXT_COLUMNS
        },
    )
    df = materialise(df.drop("_name"))

    combined_text = f"concat_ws(' ', {', '.join(TEXT_COLUMNS)})"
    df = lookup_join(
        df,
        find_candidate_phrases(
            df, "ticket_id", combined_text, agent_name_tokens(roster)
        ),
        ["ticket_id"],
    )
    df = with_columns(
        df, **{col: mask_tokens(col, "phrases", "[AGENT]") for col in TEXT_COLUMNS}
    )
    return with_columns(
        df, **{col: mask_phones(mask_emails(col)) for col in TEXT_COLUMNS}
    ).drop("phrases")


def audit_pii_leaks(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return each report's PII columns, count of rows containing a raw ticket id, and whether it is safe to publish."""
    return union_by_name(*(_scan(name, report) for name, report in reports.items()))


def _scan(name: str, report: DataFrame) -> DataFrame:
    pii_columns = ",".join(
        column for column in PERSONAL_COLUMNS if column in report.columns
    )
    string_columns = [
        field.name for field in report.schema if isinstance(field.dataType, StringType)
    ]
    has_raw_id = (
        " OR ".join(
            f"contains(`{column}`, '{_RAW_TICKET_ID_PREFIX}')"
            for column in string_columns
        )
        or "false"
    )
    return aggregate(
        report,
        report=literal(name),
        row_count="count(*)",
        forbidden_columns=literal(pii_columns),
        rows_with_ticket_id=f"count_if({has_raw_id})",
        safe="false" if pii_columns else f"count_if({has_raw_id}) = 0",
    )
