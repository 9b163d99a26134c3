"""Detect unprocessed export files using only the file listing."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from refundry.operators.frames import aggregate
from refundry.sources import files
from refundry.sources.tables import TableReader


class Backlog:
    """Export files added or modified since the bookmark in ``state_dir`` was last advanced.

    The bookmark stores the latest modification time seen and a digest of the listing up to that time. If older
    files have also changed, the whole export is reprocessed, which is safe because processing is idempotent.
    """

    def __init__(self, tables: TableReader, state_dir: str) -> None:
        self._tables = tables
        self._bookmark = f"{state_dir}/export.bookmark"
        spark, (self._path,) = tables.spark, tables.require(["ticket_export"])
        bookmark = (
            files.read_text(spark, self._bookmark)
            if files.exists(spark, self._bookmark)
            else ""
        )
        last_mtime, last_digest = (
            map(int, bookmark.split())
            if re.fullmatch(r"\d+ \d+\n", bookmark)
            else (-1, 0)
        )

        listing_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._path)
        )
        fingerprints_df = listing_df.selectExpr(
            "unix_micros(modificationTime) AS time",
            "shiftrightunsigned(xxhash64(path, length, time), 1) AS stamp",
        )
        self._listed = aggregate(
            fingerprints_df,
            newest="coalesce(max(time), 0)",
            digest="coalesce(bit_xor(stamp), 0)",
            digest_of_seen=f"coalesce(bit_xor(stamp) FILTER (WHERE time <= {last_mtime}), 0)",
        ).first()
        self._after = last_mtime if self._listed.digest_of_seen == last_digest else -1
        self.is_empty = self._listed.digest == last_digest
        self.name = f"{self._listed.digest:016x}"

    @property
    def lines(self) -> DataFrame:
        """Export lines to process. Skips processed Parquet files; reads all CSV, as line numbering spans files."""
        export_df = self._tables["ticket_export"]
        if not self._path.endswith(".parquet"):
            return export_df
        return export_df.filter(
            f"_metadata.file_modification_time > timestamp_micros({self._after})"
        )

    def mark_taken(self) -> None:
        """Advance the bookmark to mark these files as processed."""
        files.write_text(
            self._tables.spark,
            self._bookmark,
            f"{self._listed.newest} {self._listed.digest}\n",
        )
