"""Parse CSV text stored as one file or file split per row, using each file's own header and line ending.

Spark's CSV source assumes that all files in a folder share a layout. Delivery layouts vary by file, so
records are extracted with quote-aware regular expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from refundry.functions.sql import literal
from refundry.operators.frames import with_columns

# Null markers commonly written by export tools.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep the regex engine's stack depth constant regardless of field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_TEXT_WITHOUT_BOM = f"IF(startswith(file_text, {literal(BYTE_ORDER_MARK)}), substring(file_text, 2), file_text)"


def normalise_nulls(expr: str) -> str:
    """Return a SQL expression that converts any of ``NULL_VALUES`` to null.

    ``IN`` is equivalent, but on a wide table it generates more code than the JVM will compile.
    """
    max_length = max(map(len, NULL_VALUES))
    null_markers = ",".join(NULL_VALUES)
    return f"IF(octet_length({expr}) <= {max_length} AND find_in_set({expr}, '{null_markers}') > 0, NULL, {expr})"


def _parse_fields(record: str) -> str:
    """Return a SQL expression that splits a record into unquoted field values."""
    fields = f"regexp_extract_all(concat({record}, ','), {literal(f'({_FIELD_PATTERN}),')}, 1)"
    unquoted = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    return f"""transform({fields}, field -> IF(startswith(field, '"') AND endswith(field, '"'), {unquoted}, field))"""


def parse_header() -> str:
    """Return a SQL expression for the fields of the first record in ``file_text``."""
    return _parse_fields(
        f"regexp_extract({_TEXT_WITHOUT_BOM}, {literal(_RECORD_PATTERN)}, 0)"
    )


def read_records(
    files: DataFrame, columns: Sequence[str], verbatim: bool = False
) -> DataFrame:
    """Parse each ``file_text`` into one row per data record, passing through the file's other columns.

    Adds ``record_no`` (offset by ``records_before``), the string ``columns`` matched by header name, and ``malformed``.
    Missing columns and missing trailing fields are null, as are ``NULL_VALUES`` unless ``verbatim`` is set.
    A record with more fields than its header is malformed, and all its parsed columns are null.
    """
    passthrough_columns = [name for name in files.columns if name != "file_text"]
    with_records = files.selectExpr(
        *passthrough_columns,
        f"regexp_extract_all({_TEXT_WITHOUT_BOM}, {literal(_RECORD_PATTERN)}, 0) AS records",
    )
    with_header = with_columns(with_records, header=_parse_fields("get(records, 0)"))
    positions = ", ".join(
        f"CAST(array_position(header, {literal(name)}) - 1 AS INT)" for name in columns
    )
    layouts = with_header.selectExpr(
        *passthrough_columns,
        "records",
        "size(header) AS width",
        f"array({positions}) AS positions",
    )
    # posexplode_outer stops Catalyst from inferring a non-empty filter, which would split every file a second time.
    records = layouts.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (record_no, record)"
    )
    # Fast path: most records have no quotes, and splitting on commas is much cheaper than matching each field.
    fields_expr = (
        f"""IF(contains(record, '"'), {_parse_fields('record')}, split(record, ','))"""
    )
    value_expr = (
        "get(cells, position)" if verbatim else normalise_nulls("get(cells, position)")
    )
    parsed = with_columns(
        with_columns(records.filter("record_no > 0"), cells=fields_expr),
        malformed="size(cells) > width",
        bound=f"IF(size(cells) > width, NULL, transform(positions, position -> {value_expr}))",
    )
    select_exprs = (f"bound[{index}] AS {name}" for index, name in enumerate(columns))
    numbered = parsed.selectExpr(
        *passthrough_columns,
        "records_before + record_no AS record_no",
        *select_exprs,
        "malformed",
    )
    return numbered.drop("records_before")
