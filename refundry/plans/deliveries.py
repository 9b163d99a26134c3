"""Validation of incoming CSV deliveries: completeness, schema conformance and checksums.

``files`` has one row per file, or per chunk of a large file. Each chunk repeats the header in ``file_text`` and
stores its record offset in ``records_before``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from refundry.functions.parsing import parse_date
from refundry.functions.sql import case_when, is_in, literal, sum_counts
from refundry.functions.text import split_words
from refundry.operators.frames import with_columns, union_by_name, aggregate
from refundry.sources.csv_text import read_records
from refundry.sources.schemas import (
    DELIVERY_FILES,
    LINE_NUMBER_COLUMNS,
    LOOKUP_KEYS,
    SCHEMAS,
    TICKET_COLUMNS,
)

_FIELDS = [(table, field) for table in DELIVERY_FILES for field in SCHEMAS[table]]
_DATE_FIELDS = [
    (table, field.name)
    for table, field in _FIELDS
    if isinstance(field.dataType, DateType)
]
_GENERATED_COLUMNS = (*LINE_NUMBER_COLUMNS.values(), "exported_at")
_REQUIRED_FILES = sorted(DELIVERY_FILES.values())
_DIGITS_ONLY = r"\A[0-9]+\z"

# All columns across the five file types, and the subset used for validation.
FILE_COLUMNS = tuple(
    dict.fromkeys(
        field.name for _, field in _FIELDS if field.name not in _GENERATED_COLUMNS
    )
)
VALIDATED_COLUMNS = (*LOOKUP_KEYS.values(), *(name for _, name in _DATE_FIELDS), "tier")

PROBLEM_COLUMNS = ("malformed_records", "repeated_keys", "bad_dates", "bad_tiers")


def is_file_of(table: str) -> str:
    """Return a SQL predicate that matches the delivery file for a source table."""
    return f"file_name = {literal(DELIVERY_FILES[table])}"


def read_ticket_records(files: DataFrame) -> DataFrame:
    """Read all delivered ticket records as strings, numbered in file order."""
    ticket_files = files.filter(is_file_of("ticket_export")).select(
        "drop_id", "records_before", "file_text"
    )
    return read_records(ticket_files, TICKET_COLUMNS)


def read_delivered_records(
    files: DataFrame, columns: Sequence[str] = VALIDATED_COLUMNS
) -> DataFrame:
    """Read the records of all five file types as strings in a single pass."""
    return read_records(files.filter(is_in("file_name", _REQUIRED_FILES)), columns)


def validate_drops(file_sizes: DataFrame, records: DataFrame) -> DataFrame:
    """Return each drop's blocking validation failures and an ``accepted`` flag. ``file_sizes`` must list all files."""
    delivered = file_sizes.selectExpr(
        "drop_id", "IF(size > 0, file_name, NULL) AS delivered"
    )
    missing_file_exprs = ", ".join(
        f"IF(bool_or(delivered <=> '{name}'), NULL, '{name}')"
        for name in _REQUIRED_FILES
    )
    drops = aggregate(
        union_by_name(delivered, _count_violations_by_key(records)),
        ["drop_id"],
        missing_files=f"concat_ws(',', {missing_file_exprs})",
        **{name: sum_counts(name) for name in ("ticket_records", *PROBLEM_COLUMNS)},
    )
    return with_columns(
        drops, accepted=f"missing_files = '' AND {' + '.join(PROBLEM_COLUMNS)} = 0"
    )


def _count_violations_by_key(records: DataFrame) -> DataFrame:
    """Count violations of each schema's key and type constraints, grouped by drop, file and key."""
    key_expr = case_when(
        (is_file_of(table), column) for table, column in LOOKUP_KEYS.items()
    )
    return aggregate(
        records,
        ["drop_id", "file_name", f"{key_expr} AS key"],
        ticket_records=f"count_if({is_file_of('ticket_export')} AND NOT malformed)",
        malformed_records="count_if(malformed)",
        repeated_keys=f"IF(count({key_expr}) > 1, 1L, 0L)",
        bad_dates=" + ".join(
            f"count_if({is_file_of(table)} AND {name} IS NOT NULL AND {parse_date(name)} IS NULL)"
            for table, name in _DATE_FIELDS
        ),
        bad_tiers=f"""count_if({is_file_of('agent_roster')} AND NOT malformed
                               AND (tier RLIKE {literal(_DIGITS_ONLY)}) IS NOT TRUE)""",
    )


def verify_file_checksums(file_digests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare manifest checksums with the actual SHA-256 ``digest`` for each delivered or listed file in a drop.

    Malformed manifest lines are counted under a null file name.
    """
    is_valid_entry = "size(words) <=> 2"
    expected = with_columns(manifest, words=split_words("entry")).selectExpr(
        "drop_id",
        f"IF({is_valid_entry}, get(words, 1), NULL) AS file_name",
        f"IF({is_valid_entry}, get(words, 0), NULL) AS digest",
        f"{is_valid_entry} AS listed",
    )
    actual = file_digests.selectExpr("drop_id", "file_name", "digest", "true AS landed")
    digests = aggregate(
        union_by_name(expected, actual),
        ["drop_id", "file_name", "digest"],
        is_listed="count_if(listed) > 0",
        is_landed="count_if(landed) > 0",
        bad_entries="count_if(NOT listed)",
    )
    return aggregate(
        digests,
        ["drop_id", "file_name"],
        actual_digest="max(digest) FILTER (WHERE is_landed)",
        matched="count_if(is_listed AND is_landed)",
        mismatched="IF(bool_or(is_landed), count_if(is_listed AND NOT is_landed), 0L)",
        absent="IF(bool_or(is_landed), 0L, count_if(is_listed))",
        unlisted="IF(bool_or(is_landed) AND NOT bool_or(is_listed), 1L, 0L)",
        bad_entries="sum(bad_entries)",
    )


def summarise_drop_checksums(checksum_results: DataFrame) -> DataFrame:
    """Aggregate checksum results by drop. Passing requires no mismatches and at least as many matches as required files."""
    count_exprs = {
        name: sum_counts(name)
        for name in ("matched", "mismatched", "absent", "unlisted", "bad_entries")
    }
    drops = aggregate(checksum_results, ["drop_id"], **count_exprs)
    return with_columns(
        drops, passed=f"mismatched = 0 AND matched >= {len(_REQUIRED_FILES)}"
    )


def get_checksum_findings(checksum_results: DataFrame) -> DataFrame:
    """Return the files that ``verify_file_checksums`` reports as mismatched, missing or not in the manifest."""
    finding_expr = case_when(
        (f"{name} > 0", literal(name)) for name in ("mismatched", "absent", "unlisted")
    )
    findings = checksum_results.selectExpr(
        "drop_id", "file_name", f"{finding_expr} AS finding", "actual_digest"
    )
    return findings.filter("finding IS NOT NULL")
