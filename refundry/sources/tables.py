"""Read Parquet or CSV input tables from a folder."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DateType, StringType, StructField

from refundry.functions.parsing import parse_date
from refundry.functions.sql import literal
from refundry.operators.frames import with_columns
from refundry.operators.ranking import add_row_numbers
from refundry.sources import files
from refundry.sources.csv_text import parse_header, read_records
from refundry.sources.schemas import (
    DELIVERY_FILES,
    LINE_NUMBER_COLUMNS,
    REQUIRED_COLUMNS,
    SCHEMAS,
)
from refundry.sources.scratch import materialise
from refundry.sources.split_csv import read_file_splits
from refundry.sources.task_files import list_files

# Size of the line number range reserved for each file in a CSV folder.
_RECORDS_PER_FILE = 2**40


class MissingInputError(FileNotFoundError):
    """Raised when job inputs are missing. The message lists all of them."""


class TableReader:
    """Loads each table once by name, so that all outputs of a run are based on the same input files.

    A table is the file or folder ``<name>.parquet`` or ``<name>.csv``. The five source tables may also use their
    delivery file names, such as ``tickets.csv``. Tables passed in ``overrides`` are not loaded from the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened = dict(overrides or {})
        self._opening = {name: threading.Lock() for name in SCHEMAS}

    def __getitem__(self, name: str) -> DataFrame:
        with self._opening[name]:
            if name not in self._opened:
                path = self.require([name])[0]
                if path.endswith(".parquet"):
                    self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                        path
                    )
                else:
                    self._opened[name] = self._convert_csv(name, path)
            return self._opened[name]

    def __contains__(self, name: str) -> bool:
        return self._locate(name) is not None

    def require(self, names: Iterable[str]) -> list[str]:
        """Return the paths of the named tables, or raise one error listing all missing tables."""
        paths = {name: self._locate(name) for name in names}
        missing = [name for name, path in paths.items() if path is None]
        if missing:
            raise MissingInputError(
                f"no Parquet or CSV input in {self.folder} for: {', '.join(missing)}"
            )
        return list(paths.values())

    def paths(self) -> list[str]:
        """Return the paths of all tables in the folder."""
        return list(filter(None, map(self._locate, SCHEMAS)))

    def _locate(self, name: str) -> str | None:
        candidates = filter(
            None, [f"{name}.parquet", f"{name}.csv", DELIVERY_FILES.get(name)]
        )
        paths = (f"{self.folder}/{candidate}" for candidate in candidates)
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def _convert_csv(self, name: str, path: str) -> DataFrame:
        """Convert a CSV input to typed Parquet once, since CSV cannot be pruned. Large files are read in parallel."""
        files_df = materialise(list_files(self.spark, path))
        if name in LINE_NUMBER_COLUMNS:
            files_df = materialise(add_row_numbers(files_df, ["name"], "file_no"))
        columns = SCHEMAS[name].names
        has_header = f"arrays_overlap({parse_header()}, array({', '.join(map(literal, columns))}))"
        splits_df = _require(
            read_file_splits(files_df.drop("name")),
            has_header,
            f"has no header that names a column of {name}",
        )
        records_df = _require(
            read_records(splits_df, columns),
            "NOT malformed",
            "has a record with more fields than its header",
        )
        if column := LINE_NUMBER_COLUMNS.get(name):
            line_number_expr = (
                f"string((file_no - 1L) * {_RECORDS_PER_FILE} + record_no)"
            )
            records_df = with_columns(
                records_df, **{column: f"coalesce({column}, {line_number_expr})"}
            )
        return materialise(
            records_df.selectExpr(
                *(
                    f"{_cast_field(name, field)} AS {field.name}"
                    for field in SCHEMAS[name]
                )
            )
        )


def _require(df: DataFrame, condition: str, error_message: str) -> DataFrame:
    return df.filter(
        f"IF({condition}, true, raise_error(concat(path, ' ', {literal(error_message)})))"
    )


def _cast_field(table: str, field: StructField) -> str:
    """Build SQL that casts a CSV field to its declared type. A missing required or unparseable value fails the job."""
    column = field.name
    qualified_name = f"{table}.{field.name}"
    match field.dataType:
        case ArrayType():
            return f"coalesce(split({column}, '[|]'), array())"
        case DateType():
            cast_expr = parse_date(column)
        case _:
            cast_expr = f"try_cast({column} AS {field.dataType.simpleString()})"
    on_null_expr = (
        f"raise_error('{qualified_name} is missing on some line')"
        if column in REQUIRED_COLUMNS[table]
        else "NULL"
    )
    if isinstance(field.dataType, StringType):
        return f"coalesce({column}, {on_null_expr})"
    return f"IF({column} IS NULL, {on_null_expr}, coalesce({cast_expr}, raise_error(concat('unreadable {qualified_name}: ', {column}))))"
