"""Jobs that ingest, validate and audit CSV deliveries, and write the ticket export as CSV.

Deliveries are read from the ``landed_files`` table or, if ``landing_dir`` is set, from a directory with one
numbered subdirectory per drop. Landed files are never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from refundry.audit import Audit
from refundry.desk import Desk
from refundry.operators.frames import with_columns, repartition_if_small
from refundry.plans import deliveries, delivery_audits
from refundry.plans.classification import TextClassifier
from refundry.plans.summary import Scope
from refundry.policy import DEFAULT_POLICY, Policy
from refundry.session import run_concurrently
from refundry.sources.csv_files import read_text_columns
from refundry.sources.deliveries import Deliveries
from refundry.sources.outputs import PRIVATE, PROCESSED, OutputWriter, OutputReader
from refundry.sources.schemas import DELIVERY_FILES
from refundry.sources.scratch import materialise
from refundry.sources.tables import TableReader

_AUDIT_RESULTS = (
    "canonical_tickets",
    "dropped_duplicates",
    "quarterly_bridge",
    "exception_register",
    "quality_checks",
)
DELIVERY_RESULTS = ("figures", "quarantine", *_AUDIT_RESULTS)


def _file_checksums(tables: TableReader, landing_dir: str | None) -> DataFrame:
    source = Deliveries(tables, landing_dir)
    return deliveries.verify_file_checksums(source.digests(), source.manifest())


def csv_ticket_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load all delivered ticket files into one raw table, keeping values as strings and preserving file order."""
    tables = TableReader(spark, data_dir)
    writer = OutputWriter(tables, out_dir, other_input=landing_dir)
    ticket_files = Deliveries(tables, landing_dir).texts("ticket_export")
    return writer.table(
        PROCESSED, "raw_tickets", deliveries.read_ticket_records(ticket_files)
    )


def csv_drop_validation(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Validate each delivery before a run: all files are present, keys are unique, and dates and tiers parse."""
    source = Deliveries(TableReader(spark, data_dir), landing_dir)
    return deliveries.validate_drops(
        source.sizes(), deliveries.read_delivered_records(source.texts(*DELIVERY_FILES))
    )


def checksum_audit(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Verify the SHA-256 checksums of each delivery's files against the sender's manifest."""
    return deliveries.summarise_drop_checksums(
        _file_checksums(TableReader(spark, data_dir), landing_dir)
    )


def checksum_findings(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """List the files that ``checksum_audit`` finds to be modified, missing or absent from the manifest."""
    return deliveries.get_checksum_findings(
        _file_checksums(TableReader(spark, data_dir), landing_dir)
    )


def delivery_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    drop_ids: Sequence[int] = (),
    out_dir: str | None = None,
    classifier: TextClassifier | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the audit and quality checks per delivery, and quarantine modified or invalid deliveries.

    Returns each drop's status and metrics. Records missing a required value are quarantined and counted. Each drop's
    results are written to one partition, which a rerun of that drop overwrites. Read them with ``delivery_results``.
    """
    desk = Desk(spark, data_dir, policy, classifier)
    writer = OutputWriter(desk.tables, out_dir, landing_dir)
    source = Deliveries(desk.tables, landing_dir, drop_ids)
    records = deliveries.read_delivered_records(
        source.texts(*DELIVERY_FILES), deliveries.FILE_COLUMNS
    )
    checksums = deliveries.verify_file_checksums(source.digests(), source.manifest())
    tasks = {
        "records": partial(materialise, records, ["file_name"]),
        "checksums": partial(materialise, checksums),
    }
    records, checksums = run_concurrently(spark, tasks).values()
    validated_drops = deliveries.validate_drops(source.sizes(), records)
    drops = materialise(
        delivery_audits.determine_drop_status(
            validated_drops, deliveries.summarise_drop_checksums(checksums)
        )
    )

    accepted_records = delivery_audits.get_accepted_records(records, drops)
    scope = Scope(drops.filter(delivery_audits.IS_AUDITED).select("drop_id"))
    audit = Audit(
        desk.over(delivery_audits.build_source_tables(accepted_records), scope)
    )
    audit.adopt(**audit.compute("quarterly_bridge", "quality_checks"))
    results = {
        name: delivery_audits.restore_original_ids(audit[name])
        for name in _AUDIT_RESULTS
    }
    results["quarantine"] = delivery_audits.build_quarantine(
        drops, deliveries.get_checksum_findings(checksums), accepted_records
    )
    results["figures"] = materialise(delivery_audits.figures(drops, results))
    writer.partitions(
        PRIVATE, "delivery_audits", delivery_audits.bundle_results(results), "drop_id"
    )
    return results["figures"]


def delivery_results(
    spark: SparkSession, data_dir: str, *, result: str = "figures"
) -> DataFrame:
    """Read one result for all drops from ``data_dir``, the output directory of ``delivery_audit``."""
    return delivery_audits.extract_result(
        OutputReader(spark, data_dir).read(PRIVATE, "delivery_audits"), result
    )


def csv_export_reload(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Round-trip the full export through CSV, reading it back like any delivery with its free text intact."""
    tables = TableReader(spark, data_dir)
    writer = OutputWriter(tables, out_dir)
    export = tables["ticket_export"].drop("exported_at")
    writer.report(PROCESSED, "ticket_export", repartition_if_small(export))
    reloaded = read_text_columns(
        spark, writer.path(PROCESSED, "ticket_export"), export.columns
    )
    return with_columns(reloaded, export_seq="CAST(export_seq AS BIGINT)")
