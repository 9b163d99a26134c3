"""Read published aggregates as an external consumer would: from the public folder, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from refundry.sources import files
from refundry.sources.csv_files import read_header, read_written_csv
from refundry.sources.outputs import IncompleteRunError, read_run_id
from refundry.sources.tables import MissingInputError

_SCHEMAS = {
    "reason_summary": """
        refund_reason_code STRING, refund_count BIGINT, refund_value DECIMAL(28,2), average_refund DOUBLE,
        median_refund DOUBLE, pct_of_count DOUBLE, pct_of_value DOUBLE""",
    "quarterly_bridge": """
        quarter STRING, raw_refund_rows BIGINT, raw_export_inr DECIMAL(28,2), duplicate_refund_rows_removed BIGINT,
        less_reimport_duplicates_inr DECIMAL(28,2), after_dedupe_inr DECIMAL(28,2),
        less_legacy_paise_scaling_inr DECIMAL(28,2), canonical_refund_rows BIGINT, canonical_inr DECIMAL(28,2),
        bridge_check_inr DECIMAL(28,2)""",
    "agent_totals": """
        agent_id STRING, team STRING, tier INT, site STRING, attended BIGINT, refund_count BIGINT,
        refund_value DECIMAL(28,2), refund_attended BIGINT, refund_rate DOUBLE, avg_refund DOUBLE,
        value_per_ticket DOUBLE, team_att BIGINT, team_ref BIGINT, team_rate DOUBLE, z_vs_team DOUBLE,
        outside_normal_range_for_team BOOLEAN""",
    "target_sensitivity": """
        scenario STRING, basis STRING, residual_rate DOUBLE, confirmed_tickets_per_quarter DOUBLE,
        avoided_tickets_per_quarter DOUBLE, avoidable_replacement_cost_per_quarter_inr DOUBLE,
        pct_of_quarterly_refund_value DOUBLE""",
}


def read_published(
    spark: SparkSession, public_dir: str, *names: str
) -> list[DataFrame]:
    """Read the named aggregates. Raise if any is missing or lacks its header, or if they come from different runs."""
    missing = [
        name for name in names if not files.exists(spark, f"{public_dir}/{name}")
    ]
    if missing:
        raise MissingInputError(f"not published in {public_dir}: {', '.join(missing)}")
    aggregates = [
        _read(spark, f"{public_dir}/{name}", StructType.fromDDL(_SCHEMAS[name]))
        for name in names
    ]
    names_by_run: dict[str | None, list[str]] = {}
    for name in names:
        names_by_run.setdefault(read_run_id(spark, f"{public_dir}/{name}"), []).append(
            name
        )
    if len(names_by_run) > 1:
        raise IncompleteRunError(
            f"{public_dir} mixes runs: {' against '.join(map(', '.join, names_by_run.values()))}"
        )
    return aggregates


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if read_header(spark, path)[0] != schema.names:
        raise ValueError(
            f"{path} does not start with the header {','.join(schema.names)}"
        )
    return read_written_csv(spark, path, schema)
