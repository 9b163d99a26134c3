"""Read and write job outputs, separated into access tiers."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from refundry.functions.sql import literal
from refundry.operators.frames import constant_rows, union_by_name, aggregate
from refundry.session import run_concurrently
from refundry.sources import files, scratch
from refundry.sources.csv_files import (
    read_written_csv,
    write_csv,
    read_written_record_paths,
)
from refundry.sources.tables import MissingInputError, TableReader

PROCESSED = "processed"
PRIVATE = "private"
PUBLIC = "public"

_READ_ERRORS = (Py4JJavaError, PySparkException, KeyError, ValueError)


class IncompleteRunError(MissingInputError):
    """Raised when a folder lacks the full outputs of a single completed run. The message lists the invalid outputs."""


def read_run_id(spark: SparkSession, path: str) -> str | None:
    """Return the ID of the run that finished writing an output folder, or None if no run did."""
    return (
        files.read_text(spark, f"{path}/_run")
        if files.exists(spark, f"{path}/_run")
        else None
    )


class OutputReader:
    """Read-only access to an output folder with ``processed``, ``private`` and ``public`` tiers."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, tier: str, name: str) -> str:
        """Return the folder path of an output."""
        return f"{self.folder}/{tier}/{name}"

    def read(self, tier: str, name: str) -> DataFrame:
        """Read an output using the format and schema it was written with."""
        metadata = json.loads(files.read_text(self.spark, self._marker(tier, name)))
        return self._open(
            self.path(tier, name),
            metadata["format"],
            StructType.fromJson(metadata["schema"]),
        )

    def read_run(
        self, output_keys: Iterable[tuple[str, str]], *, scan: bool
    ) -> dict[tuple[str, str], DataFrame]:
        """Read outputs of the last committed run, keyed by (tier, name). Raise one error listing all invalid outputs.

        With ``scan``, accept any fully readable output, so that downstream checks can report what is wrong with it.
        Otherwise no data is scanned, and each output must still match its committed size.
        """
        try:
            manifest = json.loads(
                files.read_text(self.spark, f"{self.folder}/run.json")
            )
        except _READ_ERRORS:
            manifest = {}
        results = run_concurrently(
            self.spark,
            {key: partial(self._examine, manifest, *key, scan) for key in output_keys},
        )
        errors: dict[str, list[str]] = {}
        for key, result in results.items():
            if isinstance(result, str):
                errors.setdefault(result, []).append("/".join(key))
        if errors:
            details = "; ".join(
                f"{error}: {', '.join(names)}"
                for error, names in sorted(errors.items())
            )
            raise IncompleteRunError(f"{self.folder} holds no complete run; {details}")
        return results

    def _examine(
        self, manifest: dict, tier: str, name: str, scan: bool
    ) -> DataFrame | str:
        """Validate an output and return its DataFrame, or an error message if it is invalid."""
        try:
            output_df = self.read(tier, name)
            path = self.path(tier, name)
            if read_run_id(self.spark, path) != manifest.get("run", "none"):
                return "written by another or an unfinished run"
            if not scan:
                return (
                    output_df
                    if files.size(self.spark, path)
                    == manifest["bytes"][f"{tier}/{name}"]
                    else "changed since"
                )
            # A count reads every Parquet footer; text formats only reveal corruption when every field is parsed.
            is_parquet = (
                json.loads(files.read_text(self.spark, self._marker(tier, name)))[
                    "format"
                ]
                == "parquet"
            )
            output_df.selectExpr(
                "count(*)" if is_parquet else "max(xxhash64(*))"
            ).collect()
        except _READ_ERRORS:
            return "missing or unreadable"
        return output_df

    def _marker(self, tier: str, name: str) -> str:
        return f"{self.folder}/.{tier}.{name}.written"

    def _open(self, path: str, file_format: str, schema: StructType) -> DataFrame:
        if file_format == "csv":
            return read_written_csv(self.spark, path, schema)
        return self.spark.read.load(
            path, file_format, schema, mode="FAILFAST"
        ).selectExpr(*schema.names)


class OutputWriter(OutputReader):
    """Writes one run's outputs to a folder, or to a new folder in the shared scratch space if none is given.

    Each write overwrites the output of the same name, so reruns are idempotent. Full writes return the data read
    back from storage. Each completed output is marked with the run ID, which ``commit`` then records in
    ``run.json``, so an interrupted rerun is never read as complete.
    """

    def __init__(
        self, tables: TableReader, folder: str | None, other_input: str | None = None
    ) -> None:
        """Reject a folder whose tier paths overlap any of the input ``tables`` or ``other_input``."""
        super().__init__(
            tables.spark,
            (
                scratch.new_scratch_path(tables.spark, "outputs")
                if folder is None
                else folder
            ),
        )
        self.run_id = uuid.uuid4().hex
        self.written: dict[tuple[str, str], DataFrame] = {}
        self._reports: set[tuple[str, str]] = set()
        if folder is not None:
            tier_paths = [
                f"{self.folder}/{tier}" for tier in (PROCESSED, PRIVATE, PUBLIC)
            ]
            files.require_disjoint_paths(
                self.spark, tier_paths, filter(None, [*tables.paths(), other_input])
            )

    def claim(self, tier: str, name: str, **metadata: object) -> str:
        """Write an output's ownership marker and return its path. Reject an existing path that has no marker."""
        path = self.path(tier, name)
        marker_path = self._marker(tier, name)
        if files.exists(self.spark, path) and not files.exists(self.spark, marker_path):
            raise FileExistsError(
                f"{path} was not written by this library, so it will not be replaced"
            )
        files.write_text(self.spark, marker_path, json.dumps(metadata))
        return path

    def table(
        self, tier: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table as Parquet."""
        path = self.claim(tier, name, format="parquet", schema=df.schema.jsonValue())
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            path, "overwrite", list(partition_by) or None, compression="zstd"
        )
        return self._seal(tier, name, self._open(path, "parquet", df.schema))

    def partitions(
        self, tier: str, name: str, df: DataFrame, partition_by: str
    ) -> None:
        """Overwrite only the partitions present in ``df``, in a Parquet table that may be heavily partitioned.

        The table is not read back, since that would list every partition, including those of earlier runs. A new
        table has nothing to preserve, so it uses static overwrite to avoid per-partition renames on the driver.
        """
        path = self.claim(tier, name, format="parquet", schema=df.schema.jsonValue())
        overwrite_mode = "dynamic" if files.exists(self.spark, path) else "static"
        df.write.option("partitionOverwriteMode", overwrite_mode).parquet(
            path, "overwrite", partition_by
        )
        files.write_text(self.spark, f"{path}/_run", self.run_id)

    def report(self, tier: str, name: str, df: DataFrame) -> DataFrame:
        """Write a report as CSV with headers."""
        path = self.claim(tier, name, format="csv", schema=df.schema.jsonValue())
        self._reports.add((tier, name))
        return self._seal(tier, name, write_csv(df, path, mode="overwrite"))

    def document(self, tier: str, name: str, df: DataFrame) -> DataFrame:
        """Write each row as a JSON object, with undefined metrics as explicit nulls."""
        path = self.claim(tier, name, format="json", schema=df.schema.jsonValue())
        df.write.json(path, mode="overwrite", ignoreNullFields=False)
        return self._seal(tier, name, self._open(path, "json", df.schema))

    def commit(self, classifier: str) -> None:
        """Commit all outputs written so far as a complete run, recording the classifier used."""
        sizes = {
            "/".join(key): files.size(self.spark, self.path(*key))
            for key in sorted(self.written)
        }
        manifest = {"run": self.run_id, "classifier": classifier, "bytes": sizes}
        files.write_text(
            self.spark, f"{self.folder}/run.json", json.dumps(manifest, indent=1)
        )

    def inventory(self) -> DataFrame:
        """List all outputs written so far, with row counts read back from storage."""
        keys = ["tier", "result_name"]
        count_dfs = [
            output_df.selectExpr(
                f"{literal(tier)} AS tier", f"{literal(name)} AS result_name", "1 AS n"
            )
            for (tier, name), output_df in self.written.items()
            if (tier, name) not in self._reports
        ]
        if self._reports:
            key_exprs = (
                f"split_part(file_path, '/', {index}) AS {key}"
                for index, key in enumerate(keys, -3)
            )
            records_df = read_written_record_paths(
                self.spark, [self.path(*report) for report in sorted(self._reports)]
            )
            count_dfs.append(records_df.selectExpr(*key_exprs, "1 AS n"))
        zero_counts_df = constant_rows(
            self.spark, [*keys, "n"], [(*output_key, 0) for output_key in self.written]
        )
        location_expr = (
            f"concat_ws('/', {literal(self.folder)}, tier, result_name) AS location"
        )
        return aggregate(
            union_by_name(*count_dfs, zero_counts_df), keys, row_count="sum(n)"
        ).selectExpr("*", location_expr)

    def _seal(self, tier: str, name: str, output_df: DataFrame) -> DataFrame:
        files.write_text(self.spark, f"{self.path(tier, name)}/_run", self.run_id)
        self.written[tier, name] = output_df
        return output_df
