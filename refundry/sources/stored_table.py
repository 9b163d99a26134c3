"""A keyed Parquet table that applies each batch of changes atomically and exactly once per batch ID.

Each batch is written to a new folder and made visible by a small commit file that lists the live folders.
Data files are immutable, so readers always see a consistent snapshot and an interrupted write leaves only an
orphaned folder. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from refundry.functions.sql import literal
from refundry.operators.dedupe import keep_first
from refundry.operators.frames import with_columns, aggregate
from refundry.operators.joins import lookup_join
from refundry.sources import files

# A change row with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "_removed"

# Maximum number of key ranges that a lookup pushes down to Parquet.
_MAX_PREDICATE_RANGES = 64
# Superseded folders are retained for this many commits, so that readers of a recent snapshot can finish.
_RETENTION_COMMITS = 8


class StoredTable:
    """The table at ``path`` as of its latest commit. Write cost scales roughly with batch size, not table size."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        max_folders: int = 32,
    ):
        """A table without ``key`` columns can only be replaced. Above ``max_folders``, the newest are compacted."""
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._key = key
        self._max_folders = max_folders
        self._schema = StructType.fromDDL(
            f"{schema}, _version BIGINT, {TOMBSTONE_COLUMN} BOOLEAN"
        )
        self.columns = self._schema.names[:-2]
        commit_files = (
            name
            for name in files.list_names(spark, f"{self._path}/commits")
            if name.endswith(".json")
        )
        self._commits = {
            name.removesuffix(".json").partition("-")[2]: name for name in commit_files
        }
        self._live = self._commit_of(self.batches[-1])["live"] if self._commits else []
        # Folders created by this writer, mapped to the last commit that referenced each. Only these may be deleted.
        self._own: dict[str, int] = {}

    @property
    def batches(self) -> list[str]:
        """The IDs of the applied batches, oldest first."""
        return list(self._commits)

    def has(self, batch_id: str) -> bool:
        """Return whether a batch has been applied."""
        return batch_id in self._commits

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._current(self._scan(self._live))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose first key column, which must be a string, matches a value in ``keys_df``.

        Files are sorted by key, so pushing down range predicates lets Parquet skip data outside those ranges.
        """
        join_key = self._key[0]
        distinct_keys_df = keys_df.select(join_key).dropna().distinct()
        versions_df = self._scan(self._live).filter(
            _build_range_predicate(distinct_keys_df, join_key)
            if self._live
            else "false"
        )
        skew_options = (
            {"scatter_by": self._key[-1], "keys_like": versions_df}
            if len(self._key) > 1
            else {}
        )
        return self._current(
            lookup_join(
                versions_df,
                distinct_keys_df,
                [join_key],
                how="left_semi",
                **skew_options,
            )
        )

    def changes(self, batch_id: str) -> DataFrame:
        """Return the rows inserted or updated by a recently applied batch."""
        return (
            self._scan([self._commit_of(batch_id)["changes"]])
            .filter(f"NOT {TOMBSTONE_COLUMN}")
            .selectExpr(*self.columns)
        )

    def upsert(self, batch_id: str, changes_df: DataFrame) -> None:
        """Insert, update or delete rows, given at most one change per key. No-op if the batch was already applied."""
        if not self.has(batch_id):
            folder = self._write(changes_df)
            live_folders = [*self._live, folder]
            self._commit(
                batch_id,
                folder,
                (
                    self._fold(live_folders)
                    if len(live_folders) > self._max_folders
                    else live_folders
                ),
            )

    def replace(self, batch_id: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``. No-op if the batch was already applied."""
        if not self.has(batch_id):
            folder = self._write(df)
            self._commit(batch_id, folder, [folder])

    def _fold(self, live_folders: list[str]) -> list[str]:
        """Compact the newest folders. An older folder is rewritten only once the newer ones together reach its size."""
        sizes = [files.size(self._spark, self._data(folder)) for folder in live_folders]
        start = next(
            (
                i
                for i in range(len(live_folders) - 2)
                if sizes[i] <= sum(sizes[i + 1 :])
            ),
            len(live_folders) - 2,
        )
        compacted_df = self._latest(self._scan(live_folders[start:]))
        return [
            *live_folders[:start],
            self._write(
                compacted_df
                if start
                else compacted_df.filter(f"NOT {TOMBSTONE_COLUMN}")
            ),
        ]

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return keep_first(versions_df, ", ".join(self._key), ["-_version"])

    def _current(self, versions_df: DataFrame) -> DataFrame:
        latest_df = self._latest(versions_df) if len(self._live) > 1 else versions_df
        return latest_df.filter(f"NOT {TOMBSTONE_COLUMN}").selectExpr(*self.columns)

    def _data(self, folder: str) -> str:
        return f"{self._path}/data/{folder}"

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self._schema
            )
            return self._spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        return self._spark.read.schema(self._schema).parquet(*map(self._data, folders))

    def _write(self, df: DataFrame) -> str:
        folder = uuid.uuid4().hex
        metadata_exprs = {
            "_version": f"{len(self._commits)}L",
            TOMBSTONE_COLUMN: (
                TOMBSTONE_COLUMN if TOMBSTONE_COLUMN in df.columns else "false"
            ),
        }
        versioned_df = with_columns(df, **metadata_exprs).to(self._schema)
        (
            versioned_df.sortWithinPartitions(*self._key) if self._key else versioned_df
        ).write.parquet(self._data(folder))
        self._own[folder] = len(self._commits)
        return folder

    def _commit(
        self, batch_id: str, changes_folder: str, live_folders: list[str]
    ) -> None:
        version = len(self._commits)
        commit_file = f"{version:010d}-{batch_id}.json"
        commit_json = json.dumps({"changes": changes_folder, "live": live_folders})
        files.create_atomically(
            self._spark, f"{self._path}/commits/{commit_file}", commit_json
        )
        self._commits[batch_id], self._live = commit_file, live_folders
        self._own |= {folder: version for folder in live_folders if folder in self._own}
        for folder in [
            folder
            for folder, last_version in self._own.items()
            if last_version < version - _RETENTION_COMMITS
        ]:
            file_system, hadoop_path = files.resolve_path(
                self._spark, self._data(folder)
            )
            file_system.delete(hadoop_path, True)
            del self._own[folder]

    def _commit_of(self, batch_id: str) -> dict:
        return json.loads(
            files.read_text(
                self._spark, f"{self._path}/commits/{self._commits[batch_id]}"
            )
        )


def _build_range_predicate(keys_df: DataFrame, column: str) -> str:
    """Build a SQL predicate that covers all values of ``column`` with a bounded number of ranges."""
    partitioned_df = with_columns(
        keys_df.repartitionByRange(_MAX_PREDICATE_RANGES, column),
        _range="spark_partition_id()",
    )
    bounds = aggregate(
        partitioned_df, ["_range"], low=f"min({column})", high=f"max({column})"
    ).collect()
    predicates = (
        f"{column} >= {literal(row.low)} AND {column} <= {literal(row.high)}"
        for row in bounds
    )
    return " OR ".join(predicates) or "false"
