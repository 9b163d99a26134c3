"""Read delivery files from a landing folder or from the ``landed_files`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from refundry.functions.sql import is_in
from refundry.operators.frames import with_columns, repartition_if_small
from refundry.sources.landing import (
    hash_landed_files,
    list_landed_files,
    read_landed_files,
)
from refundry.sources.schemas import DELIVERY_FILES
from refundry.sources.tables import TableReader


class Deliveries:
    """Reader for the files of all drops, or only those in ``drop_ids``. A folder is listed once for consistent reads."""

    def __init__(
        self, tables: TableReader, landing_dir: str | None, drop_ids: Sequence[int] = ()
    ) -> None:
        self._tables = tables
        self._chosen = is_in("drop_id", drop_ids) if drop_ids else "true"
        self._listed = (
            list_landed_files(tables.spark, landing_dir, drop_ids)
            if landing_dir
            else None
        )

    def texts(self, *tables: str) -> DataFrame:
        """Return ``drop_id``, ``file_name``, ``records_before`` and ``file_text`` for the given source tables' files."""
        file_filter = is_in("file_name", [DELIVERY_FILES[table] for table in tables])
        if self._listed is not None:
            return read_landed_files(self._listed.filter(file_filter))
        return with_columns(
            repartition_if_small(
                self._tables["landed_files"].filter(self._chosen).filter(file_filter)
            ),
            records_before="0L",
        )

    def sizes(self) -> DataFrame:
        """Return ``drop_id``, ``file_name`` and the ``size`` in bytes of every file."""
        if self._listed is not None:
            return self._listed
        return with_columns(
            self._tables["landed_files"].filter(self._chosen),
            size="octet_length(file_text)",
        )

    def digests(self) -> DataFrame:
        """Return ``drop_id``, ``file_name`` and the SHA-256 ``digest`` of every file."""
        if self._listed is not None:
            return hash_landed_files(self._listed)
        return with_columns(
            self._tables["landed_files"].filter(self._chosen),
            digest="sha2(CAST(file_text AS BINARY), 256)",
        )

    def manifest(self) -> DataFrame:
        """Return the entries of the senders' checksum manifests."""
        return self._tables["file_manifest"].filter(self._chosen)
