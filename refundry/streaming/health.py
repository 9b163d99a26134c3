"""Daily data quality metrics for the export, computed as a stateful streaming aggregation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from refundry.operators.frames import aggregate
from refundry.plans import tickets
from refundry.session import is_local
from refundry.sources.stored_table import StoredTable
from refundry.streaming import arrivals

_SCHEMA = """export_day DATE, source_system STRING, export_lines BIGINT, bad_created BIGINT, bad_amounts BIGINT,
             without_order BIGINT, max_lag_days INT"""
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def compute_daily_health(lines_df: DataFrame) -> DataFrame:
    """Compute volume, parse failures and lag per export day and source, for a streaming or batch DataFrame.

    Lines are deduplicated on ``export_seq``. No watermark is set, because late data must never be dropped.
    """
    parsed_df = tickets.parse_lines(lines_df).selectExpr(
        "export_seq",
        "CAST(exported_at AS DATE) AS export_day",
        "source_system",
        "CAST(created_at AS DATE) AS created_day",
        "refund_amount_inr IS NOT NULL AND refund_amount_raw IS NULL AS bad_amount",
        "order_id IS NULL AS no_order",
    )
    return aggregate(
        parsed_df.dropDuplicates(["export_seq"]),
        ["export_day", "source_system"],
        export_lines="count(*)",
        bad_created="count_if(created_day IS NULL)",
        bad_amounts="count_if(bad_amount)",
        without_order="count_if(no_order)",
        max_lag_days="max(datediff(export_day, created_day))",
    )


class LiveExportHealth:
    """Runs ``compute_daily_health`` on a stream and saves the metrics under ``state_dir`` after each batch."""

    inputs = (
        "export_seq",
        "exported_at",
        "source_system",
        "created_at",
        "refund_amount_inr",
        "order_id",
    )

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.state_dir = state_dir
        self.figures = StoredTable(spark, f"{state_dir}/health", _SCHEMA)

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that computes metrics from export lines."""
        metrics_df = compute_daily_health(stream_df)
        with _use_state_defaults(stream_df.sparkSession):
            return arrivals.start(
                metrics_df,
                self.state_dir,
                self._store,
                interval=interval,
                output_mode="complete",
            )

    def read(self) -> DataFrame:
        """Return the metrics as of the last completed batch."""
        return self.figures.read()

    def _store(self, metrics_df: DataFrame, batch_id: str) -> None:
        if self.figures.has(batch_id):
            # A replayed batch must still be evaluated, or Spark would not commit its state.
            metrics_df.write.format("noop").mode("append").save()
        self.figures.replace(batch_id, metrics_df)


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in this context, without overriding explicit session settings.

    The state holds one key per line, so RocksDB keeps it on disk. Adaptive query execution cannot coalesce
    state partitions, so local mode uses one per core.
    """
    defaults = {_STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER}
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
