"""Distributed listing and reading of a landing folder with one numbered subfolder per delivery.

A subfolder's name ends in its drop id, as in ``17`` or ``drop-0017``. Potential deliveries are never silently
skipped: a single error lists subfolders with a missing or duplicate id, and any top-level CSV files.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from refundry.functions.sql import is_in, literal
from refundry.operators.frames import with_columns, aggregate
from refundry.session import register_pickle_by_value
from refundry.sources.scratch import materialise
from refundry.sources.split_csv import RANGE_BYTES, read_file_splits
from refundry.sources.task_files import (
    repartition_by_size,
    list_files_recursive,
    list_entries,
    open_file,
    with_computed_column,
)

register_pickle_by_value(__name__)

_DROP_ID_PATTERN = r"([0-9]+)\z"
_MAX_NAMES_IN_MESSAGE = 100


def format_invalid_names(invalid_entries: DataFrame) -> str:
    """Format the first 100 ``name`` values and a count of the rest for an error message; empty if there are none."""
    names = [
        row.name
        for row in invalid_entries.select("name")
        .orderBy("name")
        .take(_MAX_NAMES_IN_MESSAGE + 1)
    ]
    if len(names) > _MAX_NAMES_IN_MESSAGE:
        names[-1] = f"and {invalid_entries.count() - _MAX_NAMES_IN_MESSAGE} more"
    return ", ".join(names)


def require_unique_ids(entries: DataFrame, id_column: str, error_message: str) -> None:
    """Raise a single error listing the entries whose ``id_column`` is null or duplicated."""
    duplicate_ids = aggregate(entries, [id_column], bearers="count(*)").filter(
        "bearers > 1"
    )
    if names := format_invalid_names(
        entries.join(duplicate_ids, id_column, "left").filter(
            f"{id_column} IS NULL OR bearers > 1"
        )
    ):
        raise ValueError(f"{error_message}: {names}")


def list_landed_files(
    spark: SparkSession, folder: str, drop_ids: Sequence[int] = ()
) -> DataFrame:
    """Return a materialised listing (``drop_id``, ``file_name``, ``path``, ``size``) of all drops or only ``drop_ids``."""
    drop_id_expr = f"IF(is_file, NULL, try_cast(regexp_extract(name, {literal(_DROP_ID_PATTERN)}, 1) AS BIGINT))"
    drops = materialise(
        with_columns(
            list_entries(spark, folder).filter("NOT is_file OR name ILIKE '%.csv'"),
            drop_id=drop_id_expr,
        )
    )
    require_unique_ids(
        drops, "drop_id", f"in {folder}, no subfolder with a drop number of its own"
    )
    selected_drops = drops.filter(
        is_in("drop_id", drop_ids) if drop_ids else "true"
    ).select("drop_id", "path")
    listing = list_files_recursive(
        selected_drops.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "drop_id"
        )
    )
    return materialise(listing.withColumnRenamed("name", "file_name"))


def read_landed_files(listing: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return ``drop_id``, ``file_name``, ``records_before`` and ``file_text`` without modifying the listed files.

    Files of any size are read as splits aligned to record boundaries, each prefixed with the file's header.
    """
    return read_file_splits(listing, range_bytes).drop("path", "size")


def hash_landed_files(listing: DataFrame) -> DataFrame:
    """Return ``drop_id``, ``file_name`` and the SHA-256 ``digest`` of the listed files, balancing tasks by file size."""
    return with_computed_column(
        repartition_by_size(listing, "size"), "digest", "STRING", _hash_file
    ).drop("path", "size")


def _hash_file(file: dict) -> str:
    with open_file(file["path"]) as stream:
        return hashlib.file_digest(
            io.BufferedReader(stream, 2**20), "sha256"
        ).hexdigest()
