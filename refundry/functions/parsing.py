"""Parse exported strings into typed values. Invalid values become null, regardless of session ANSI mode or time zone."""

from refundry.functions.sql import AMOUNT_TYPE, literal

_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ZERO_PATTERN = r"\A[^1-9eE]*+(?:[eE]|\z)"


def parse_time(text: str) -> str:
    """Parse a local timestamp such as ``2025-03-07 09:05``. Leading zeros are optional except in the year."""
    return f"IF({text} RLIKE {literal(_TIMESTAMP_PATTERN)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def parse_date(text: str) -> str:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return f"IF({text} RLIKE {literal(_DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"


def parse_amount(text: str) -> str:
    """Parse a number in plain or scientific notation, rounding half away from zero to two decimal places."""
    # Detect near-zero values as doubles: rounding 1e-99999999 as a decimal would take minutes.
    return f"""CASE WHEN {text} RLIKE {literal(_NUMBER_PATTERN)} THEN
        try_cast(IF(abs(try_cast({text} AS DOUBLE)) < 0.001D, '0', {text}) AS {AMOUNT_TYPE}) END"""


def parse_whole(text: str) -> str:
    """Parse an integer that fits in an INT. A zero fractional part is allowed, so ``4.0`` parses as 4."""
    decimal_expr = f"try_cast({text} AS DECIMAL(38,27))"
    return f"""CASE
        WHEN octet_length({text}) = 1 AND {text} BETWEEN '0' AND '9' THEN ascii({text}) - ascii('0')
        WHEN NOT {text} RLIKE {literal(_NUMBER_PATTERN)} THEN NULL
        WHEN {text} RLIKE {literal(_ZERO_PATTERN)} THEN 0
        WHEN abs(try_cast({text} AS DOUBLE)) < 1 THEN NULL
        WHEN {decimal_expr} % 1 = 0 THEN try_cast({decimal_expr} AS INT) END"""


def month_label(timestamp: str) -> str:
    """Format a timestamp as ``2025-01``, or ``unknown`` if null, so undated amounts are included in every total."""
    return f"coalesce(substring(CAST(CAST({timestamp} AS DATE) AS STRING), 1, 7), 'unknown')"


def quarter_label(timestamp: str) -> str:
    """Format a timestamp as ``2025Q1``, or ``unknown`` if null."""
    return f"coalesce(concat(lpad(year({timestamp}), 4, '0'), 'Q', quarter({timestamp})), 'unknown')"
