"""Read and write large CSV files and folders with Spark's CSV source, using a dialect that preserves free text."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from refundry.functions.sql import literal
from refundry.operators.frames import with_columns
from refundry.sources.csv_text import BYTE_ORDER_MARK, normalise_nulls
from refundry.sources.schemas import build_schema

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Multiline CSV files are not splittable, so limit their size.
_RECORDS_PER_FILE = 500_000

# Spark also reads a quoted empty string as null unless nullValue is set to something else.
_UNUSED_NULL_MARKER = "\0never written\0"

_NON_SEPARATOR_PATTERN = '"[^"]*"?|[^",]+'


def write_csv(df: DataFrame, path: str, mode: str) -> DataFrame:
    """Write a folder of UTF-8 CSV files with headers, and return a DataFrame that reads them back.

    Null is written as an empty field and an empty string as ``""``, so that both round-trip. CSV has no array
    type, so array elements are joined with ``|``.
    """
    array_columns = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    df = with_columns(
        df,
        **{
            name: f"array_join(CAST({name} AS ARRAY<STRING>), '|')"
            for name in array_columns
        },
    )
    writer = df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_RECORDS_PER_FILE,
    )
    writer.csv(path, mode=mode)
    return read_written_csv(df.sparkSession, path, df.schema)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read ``write_csv`` output, failing on any header or value that does not match ``schema``."""
    return _build_csv_reader(spark, schema, "\n").csv(
        path, nullValue=_UNUSED_NULL_MARKER, mode="FAILFAST"
    )


def read_written_record_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``file_path`` of each data record in ``write_csv`` output folders, in one scan regardless of schema."""
    records = _build_csv_reader(spark, "first_cell STRING", "\n").csv(
        list(paths), enforceSchema=True
    )
    return records.select("_metadata.file_path")


def read_header(spark: SparkSession, path: str) -> tuple[list[str], str]:
    """Return the column names and line ending of a CSV file, or of one file in a folder."""
    first_row = spark.read.text(path, lineSep="\n").first()
    line = first_row.value.removeprefix(BYTE_ORDER_MARK) if first_row else ""
    names = next(csv.reader([line.removesuffix("\r")]), [])
    return names, "\r\n" if line.endswith("\r") else "\n"


def read_text_columns(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` as untrimmed strings from a CSV file, or from a folder of files with the same layout.

    Columns are matched by header name. Missing columns, common null markers and missing trailing fields become
    null. A record with too many fields raises an error, because its fields are probably misaligned.
    """
    header, line_ending = read_header(spark, path)
    if not set(header) & set(columns):
        raise ValueError(f"{path} has no header that names any of {', '.join(columns)}")
    records = _build_csv_reader(
        spark, build_schema(*header, "_misfit"), line_ending
    ).csv(path, columnNameOfCorruptRecord="_misfit")
    separator_count = (
        f"length(regexp_replace(_misfit, {literal(_NON_SEPARATOR_PATTERN)}, ''))"
    )
    has_extra_fields = f"_misfit IS NOT NULL AND (`{header[-1]}` IS NOT NULL OR {separator_count} >= {len(header)})"
    error_expr = (
        f"raise_error({literal(f'a record in {path} has more fields than the header')})"
    )
    select_exprs = (
        f"{normalise_nulls(name) if name in header else 'string(NULL)'} AS {name}"
        for name in columns
    )
    return records.filter(f"IF({has_extra_fields}, {error_expr}, true)").selectExpr(
        *select_exprs
    )


def _build_csv_reader(spark: SparkSession, schema: StructType | str, line_ending: str):
    return spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, lineSep=line_ending, enforceSchema=False
    )
