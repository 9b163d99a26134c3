"""Task-side file I/O for formats that have no Spark reader or writer.

A path is either a URI supported by Arrow (``hdfs``, ``s3``, ``gs``, ``abfs``) or a location on a shared mount.
"""

from __future__ import annotations

import itertools
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from refundry.functions.sql import literal, sum_counts
from refundry.operators.frames import aggregate
from refundry.operators.ranking import add_row_numbers
from refundry.session import register_pickle_by_value
from refundry.sources import files

register_pickle_by_value(__name__)

MANIFEST = "manifest.parquet"

# Target input size per task, and the estimated cost of opening a file, both in bytes.
_TASK_BYTES = 128 * 2**20
_FILE_OPEN_COST_BYTES = 2**18


def write_with_manifest(
    spark: SparkSession, out_dir: str, write_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Write files to ``out_dir`` from tasks and return their manifest, which is committed once all tasks succeed."""
    qualified_dir = files.qualify_path(spark, out_dir)
    manifest_df = write_fn(qualified_dir)
    manifest_df.write.parquet(f"{qualified_dir}/{MANIFEST}", mode="errorifexists")
    return spark.read.schema(manifest_df.schema).parquet(f"{qualified_dir}/{MANIFEST}")


def repartition_by_file(df: DataFrame, file_count: int) -> DataFrame:
    """Repartition by ``path``. Rows are tiny compared with their files, so Spark must not coalesce the partitions."""
    return df.repartition(max(file_count, 1), "path")


def repartition_by_size(df: DataFrame, size_expr: str) -> DataFrame:
    """Balance rows across partitions, where each row represents ``size_expr`` bytes of a ``path``.

    Rows are assigned round-robin in descending size order, so no partition exceeds the mean by more than one row.
    ``df`` is evaluated several times.
    """
    stats = aggregate(
        df, rows="count(*)", bytes=sum_counts(f"{size_expr} + {_FILE_OPEN_COST_BYTES}")
    ).first()
    num_tasks = min(
        stats.rows,
        max(
            stats.bytes // _TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
        ),
    )
    if num_tasks <= 1:
        return df
    return (
        add_row_numbers(df, [f"-({size_expr})", "path"], "_turn")
        .repartitionById(num_tasks, "_turn")
        .drop("_turn")
    )


def with_computed_column(
    df: DataFrame, name: str, data_type: str, compute: Callable[[dict], object]
) -> DataFrame:
    """Add a column by calling ``compute`` on each row. Emits single-row batches because values may be large."""
    schema = _extend_schema(df, f"{name} {data_type}")
    arrow_schema = to_arrow_schema(schema)

    def add_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist([row | {name: compute(row)}], arrow_schema)

    return df.mapInArrow(add_column, schema)


def list_entries(spark: SparkSession, directory: str) -> DataFrame:
    """Return ``name``, ``path``, ``size`` and ``is_file`` for each direct child of a directory."""
    return _list_folder_entries(_path_to_df(spark, directory), recursive=False)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``name``, ``path`` and ``size`` for a single file, or for all files under a directory."""
    return list_files_recursive(_path_to_df(spark, path))


def list_files_recursive(paths_df: DataFrame) -> DataFrame:
    """Return the relative ``name``, ``path`` and ``size`` of all files under each ``path``, keeping other columns."""
    return (
        _list_folder_entries(paths_df, recursive=True).where("is_file").drop("is_file")
    )


def _path_to_df(spark: SparkSession, path: str) -> DataFrame:
    return spark.range(1, numPartitions=1).selectExpr(
        f"{literal(files.qualify_path(spark, path))} AS path"
    )


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


def _list_folder_entries(paths_df: DataFrame, recursive: bool) -> DataFrame:
    schema = _extend_schema(
        paths_df.drop("path"), "name STRING, path STRING, size BIGINT, is_file BOOLEAN"
    )
    arrow_schema = to_arrow_schema(schema)

    def list_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        entries = (
            row | entry for row in rows for entry in _list_path(row["path"], recursive)
        )
        for chunk in itertools.batched(entries, 10_000):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return paths_df.mapInArrow(list_paths, schema)


def _list_path(path: str, recursive: bool) -> Iterator[dict]:
    """Yield a directory's entries, or the file itself. Skips hidden entries (prefixed with ``.`` or ``_``)."""
    file_system, fs_path = _resolve_path(path)
    if (file_info := file_system.get_file_info(fs_path)).is_file:
        yield {
            "name": file_info.base_name,
            "path": path,
            "size": file_info.size,
            "is_file": True,
        }
        return
    for entry in file_system.get_file_info(
        fs.FileSelector(fs_path, recursive=recursive)
    ):
        name = posixpath.relpath(entry.path, fs_path)
        if not re.search("(^|/)[._]", name):
            yield {
                "name": name,
                "path": f"{path}/{name}",
                "size": entry.size,
                "is_file": entry.is_file,
            }


def open_file(path: str) -> pa.NativeFile:
    """Open a file for binary reading."""
    file_system, fs_path = _resolve_path(path)
    return file_system.open_input_file(fs_path)


def write_file(path: str, chunks: Iterable[bytes | pa.Buffer]) -> None:
    """Write to a hidden temporary file, then rename it, so a failed task never exposes a partial file."""
    file_system, fs_path = _resolve_path(path)
    parent_dir, name = posixpath.split(fs_path)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, fs_path)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
