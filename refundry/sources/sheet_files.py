"""Read and write review sheets as individual named CSV files, such as ``sheet-12.csv``."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from refundry.functions.sql import AMOUNT_TYPE, literal
from refundry.operators.frames import with_columns, from_rows
from refundry.sources import files
from refundry.sources.csv_text import read_records
from refundry.sources.landing import format_invalid_names, require_unique_ids
from refundry.sources.schemas import SHEET_COLUMNS, SHEET_LAYOUT, build_schema
from refundry.sources.scratch import materialise
from refundry.sources.split_csv import RANGE_BYTES, read_file_splits
from refundry.sources.task_files import list_files, write_file

# Names of the prediction column in older review sheets.
LEGACY_PREDICTION_COLUMNS = ("prediction", "ai_or_rule_prediction")

_SHEET_ID_PATTERN = r"(?i)((?:(?<=-)-)?[0-9]+)\.csv\z"
_NEEDS_QUOTES_PATTERN = r'[",\r\n]'


def write_sheets(
    df: DataFrame,
    folder: str,
    force: bool,
    order: str = "sheet_row",
    always: str | None = None,
) -> DataFrame:
    """Write one CSV file per ``file_name``, each atomically, and return the written rows.

    Unless ``force`` is set, nothing is written if any target file already exists. The file named by ``always`` is
    written even if it has no rows.
    """
    spark = df.sparkSession
    materialised_df = materialise(df)
    root = files.qualify_path(spark, folder)
    header = ",".join(SHEET_LAYOUT)
    lines_df = materialised_df.selectExpr(
        "file_name",
        order,
        f"concat_ws(',', {', '.join(map(_format_csv_field, SHEET_LAYOUT))}) AS line",
    )
    if always:
        lines_df = lines_df.unionByName(
            from_rows(spark, [[always]], build_schema("file_name")),
            allowMissingColumns=True,
        )
    files.make_folder(spark, folder)
    if not force:
        existing_df = list_files(spark, folder).join(
            lines_df.selectExpr("file_name AS name").distinct(), "name", "left_semi"
        )
        if names := format_invalid_names(existing_df):
            raise FileExistsError(
                f"{names} in {folder} may hold someone's work; force to replace"
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = (row for batch in batches for row in batch.to_pylist())
        for name, file_rows in itertools.groupby(sorted_rows, itemgetter("file_name")):
            lines = itertools.chain(
                [header], (row["line"] for row in file_rows if row["line"] is not None)
            )
            write_file(f"{root}/{name}", (f"{line}\n".encode() for line in lines))
            yield pa.record_batch({"file_name": [name]})

    sheets_df = lines_df.repartition("file_name").sortWithinPartitions(
        "file_name", order
    )
    sheets_df.mapInArrow(write_partition, "file_name STRING").write.format("noop").mode(
        "append"
    ).save()
    return materialised_df


def read_sheet_files(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all sheets in a folder as raw strings, adding ``file_name``, ``sheet_id`` and ``record_no``.

    Blanks become empty strings and ``NA`` is not treated as null. Large sheets are read in splits. A single error
    lists files that are not numbered CSVs or have duplicate sheet IDs, so no sheet is silently skipped or merged.
    """
    sheet_id_expr = (
        f"try_cast(regexp_extract(name, {literal(_SHEET_ID_PATTERN)}, 1) AS BIGINT)"
    )
    files_df = materialise(
        with_columns(
            list_files(spark, folder),
            name="substring_index(name, '/', -1)",
            sheet_id=sheet_id_expr,
        )
    )
    require_unique_ids(
        files_df, "sheet_id", f"in {folder}, no CSV file with its own number"
    )
    splits_df = read_file_splits(
        files_df.withColumnRenamed("name", "file_name"), range_bytes
    )
    records_df = read_records(
        splits_df, [*SHEET_LAYOUT, *LEGACY_PREDICTION_COLUMNS], verbatim=True
    )
    records_df = with_columns(
        records_df,
        existing_prediction=f"coalesce(existing_prediction, {', '.join(LEGACY_PREDICTION_COLUMNS)})",
    )
    error_expr = "raise_error(format_string('row %d of sheet %d has more cells than its header', record_no, sheet_id))"
    column_exprs = (f"coalesce({name}, '') AS {name}" for name in SHEET_LAYOUT)
    return records_df.filter(f"IF(malformed, {error_expr}, true)").selectExpr(
        "file_name", "sheet_id", "record_no", *column_exprs
    )


def cast_sheet_columns(sheets_df: DataFrame) -> DataFrame:
    """Select the file name and sheet columns from ``read_sheet_files``, casting row number and amount to numbers."""
    numeric_types = {"sheet_row": "INT", "refund_amount_inr": AMOUNT_TYPE}
    casts = {
        name: f"try_cast({name} AS {data_type})"
        for name, data_type in numeric_types.items()
    }
    return with_columns(sheets_df, **casts).select("file_name", *SHEET_LAYOUT)


def read_returned_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sheets in a folder into the ``review_labels`` schema."""
    review_line_expr = "shiftleft(sheet_id, 32) + record_no AS review_line"
    return read_sheet_files(spark, folder).selectExpr(
        review_line_expr, "sheet_id", *SHEET_COLUMNS
    )


def _format_csv_field(column: str) -> str:
    text = f"coalesce(CAST({column} AS STRING), '')"
    return f"""IF({text} RLIKE {literal(_NEEDS_QUOTES_PATTERN)}, concat('"', replace({text}, '"', '""'), '"'), {text})"""
