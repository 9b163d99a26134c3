"""SQL literals, null-safe predicates, and the sums and ratios shared by all reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

AMOUNT_TYPE = "DECIMAL(18,2)"
TOTAL_TYPE = "DECIMAL(28,2)"


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. All parameter values in expressions must go through this function."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).lower()
        case int():
            return str(value)
        case float():
            return f"{float(value)!r}D"
        case Decimal():
            return f"{value:f}BD"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            # Spark would substitute a config value or environment variable for ${name}, even inside quotes.
            escaped = (
                value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("${", "$\\u007B")
            )
            return f"'{escaped}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def is_in(value: str, allowed: Iterable[object]) -> str:
    """Build a null-safe IN predicate that is false for a null value or an empty list."""
    in_list = ", ".join(map(literal, allowed))
    return f"({value} IS NOT NULL AND {value} IN ({in_list}))" if in_list else "false"


def all_not_null(values: Iterable[str]) -> str:
    """Build a predicate that is true when all values are non-null."""
    return "(" + " AND ".join(f"{value} IS NOT NULL" for value in values) + ")"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs. Evaluation stops at the first true condition."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def recode(value: str, mapping: Mapping[object, object], default: object = None) -> str:
    """Look up a value in a small constant mapping."""
    return case_when(
        ((f"{value} = {literal(old)}", literal(new)) for old, new in mapping.items()),
        literal(default),
    )


def explode_rows(columns: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    """Build an ``inline`` generator that expands each input row into the given rows of expressions."""
    structs = (
        "named_struct("
        + ", ".join(
            f"'{name}', {expr}" for name, expr in zip(columns, row, strict=True)
        )
        + ")"
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"


def total(amount: str, where: str | None = None) -> str:
    """Sum monetary amounts as an exact decimal, returning 0 instead of null."""
    sum_expr = (
        f"sum({amount})" if where is None else f"sum({amount}) FILTER (WHERE {where})"
    )
    return f"CAST(coalesce({sum_expr}, 0) AS {TOTAL_TYPE})"


def sum_counts(count: str) -> str:
    """Sum counts, returning 0 instead of null."""
    return f"coalesce(sum({count}), 0)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null when the denominator is zero or null."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def percent(part: str, whole: str) -> str:
    """Compute a percentage on a 0-100 scale, returning null when ``whole`` is zero or null."""
    return safe_divide(f"100 * ({part})", whole)


def rounded_percent(part: str, whole: str) -> str:
    """Compute ``percent`` of counts or amounts to two decimals by exact integer division, rounding half away from zero."""
    part, whole = (f"CAST({operand} AS {TOTAL_TYPE})" for operand in (part, whole))
    basis_points = (
        f"(abs({part}) * 20000 + abs({whole})) DIV (abs(nullif({whole}, 0)) * 2)"
    )
    return f"int(sign({part}) * sign({whole})) * ({basis_points}) / 100D"
