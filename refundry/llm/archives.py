"""Convert legacy ARC web archives to WARC, deduplicating payloads.

Tasks stream the files twice, first to hash the payloads and then to rewrite them. Between the passes Spark
uses only the digests to decide which captures become revisit records, so payloads are never shuffled.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from refundry.llm.archive_formats import (
    ArcRecord,
    DamagedArchiveError,
    hex_digest,
    labelled_digest,
    read_arc,
    read_warc,
    split_http,
    serialise_warc_record,
)
from refundry.llm.arrays import CHUNK_BYTES
from refundry.llm.groups import with_group_min
from refundry.operators.frames import union_by_name
from refundry.operators.joins import lookup_join_stored
from refundry.sources.scratch import materialise, workspace
from refundry.sources.task_files import (
    repartition_by_file,
    write_with_manifest,
    write_file,
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ROWS_PER_BATCH = 5000

_CAPTURE_SCHEMA = """path STRING, offset BIGINT, record_id STRING, url STRING, date STRING, http_headers STRING,
    payload_bytes BIGINT, digest BINARY, error STRING"""
_MANIFEST_SCHEMA = (
    "source STRING, path STRING, n_captures BIGINT, n_revisits BIGINT, error STRING"
)
_RECORD_SCHEMA = """path STRING, record_id STRING, record_type STRING, url STRING, date STRING, refers_to STRING,
    payload_digest STRING, http_headers STRING, payload BINARY, is_intact BOOLEAN"""

Row = Mapping[str, Any]
FileProcessor = Callable[[str, Iterator[Row]], Iterator[Row]]


def find_archives(
    spark: SparkSession, directory: str, pattern: str = "*.{arc,arc.gz}"
) -> DataFrame:
    """Recursively list the ``path`` of each file whose name matches ``pattern``, without opening any files."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup="true"
    )
    return reader.load(directory).select("path")


def convert_archives(
    archives: DataFrame,
    out_dir: str,
    min_revisit_bytes: int = 1000,
    rank_by: str = "date",
    compression_level: int = 1,
) -> DataFrame:
    """Convert each ARC file in ``path`` to a ``.warc.gz`` file and return the manifest, also saved in ``out_dir``.

    Version blocks become ``warcinfo`` records, HTTP and DNS captures ``response``, and other captures ``resource``.
    Record ids derive from the source path and offset, so task retries are idempotent. Among HTTP captures with
    identical payloads of at least ``min_revisit_bytes``, one stays a response and the rest become revisits of it.
    The response is the capture with the lowest ``rank_by``, a SQL expression over ``url``, ``date`` and
    ``http_headers``; nulls sort last, and path and offset break ties.

    The manifest has ``source``, ``path``, ``n_captures``, ``n_revisits`` and ``error``. A corrupt file is neither
    converted nor referenced; it is listed with its error and a null path. Payloads may be empty, and only one is
    in memory at a time. Null paths and other columns are ignored, paths are deduplicated, and empty input yields an
    empty manifest. An output directory that already has a manifest is rejected.
    """
    with workspace() as store:
        paths = store(archives.select("path").dropna().distinct())
        file_count = paths.count()
        captures = store(
            _flat_map_files(paths, file_count, _index_captures, _CAPTURE_SCHEMA)
        )
        errors = captures.where("error IS NOT NULL").select("path", "error")
        eligible = captures.where(f"payload_bytes >= {min_revisit_bytes}").join(
            errors, "path", "left_anti"
        )
        ranked = eligible.selectExpr(
            "path", "offset", "digest", "record_id", "url", "date", f"{rank_by} AS rank"
        )
        sort_key = "struct(rank IS NULL, rank, path, offset, record_id, url, date)"
        revisits = with_group_min(ranked, "digest", sort_key, "record_id").where(
            "record_id != leader.record_id"
        )
        revisit_refs = revisits.select(
            "path", "offset", "leader.record_id", "leader.url", "leader.date"
        )
        conversion_plan = union_by_name(
            paths.join(errors, "path", "left"), revisit_refs
        )

        def build_manifest(directory: str) -> DataFrame:
            def convert_file(path: str, rows: Iterator[Row]) -> Iterator[Row]:
                yield _convert_arc_file(path, rows, directory, compression_level)

            return _flat_map_files(
                conversion_plan,
                file_count,
                convert_file,
                _MANIFEST_SCHEMA,
                order=["offset"],
            )

        return write_with_manifest(archives.sparkSession, out_dir, build_manifest)


def read_records(archives: DataFrame) -> DataFrame:
    """Read the WARC files in ``path`` into one row per record, skipping null and duplicate paths.

    The columns are ``path``, ``record_id``, ``record_type``, ``url``, ``date``, ``refers_to``, the declared
    ``payload_digest`` in hexadecimal, ``http_headers``, ``payload`` (empty for revisits) and ``is_intact``, which
    indicates whether the block matches its declared SHA-1 and is null if none is declared.
    """
    paths = archives.select("path").dropna().distinct()
    return _flat_map_files(paths, paths.count(), _read_warc_rows, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Replace ``payload`` in ``read_records`` output with ``payload_bytes``, using the original's size for revisits.

    Each column in ``extra_cols`` is also copied from the referenced response as ``original_<name>``. These columns
    are null for other records. If a revisit's response is missing, they and ``payload_bytes`` are all null.
    """
    with_sizes = materialise(
        records.selectExpr(
            "* EXCEPT (payload)", "bigint(octet_length(payload)) AS payload_bytes"
        )
    )
    original_cols = (
        f"{name} AS original_{name}" for name in ("payload_bytes", *extra_cols)
    )
    responses = with_sizes.where("record_type = 'response'").selectExpr(
        "record_id AS refers_to", *original_cols
    )
    return lookup_join_stored(
        with_sizes, responses, ["refers_to"], "record_id"
    ).selectExpr(
        "* EXCEPT (payload_bytes, original_payload_bytes)",
        "IF(record_type = 'revisit', original_payload_bytes, payload_bytes) AS payload_bytes",
    )


def _flat_map_files(
    df: DataFrame,
    file_count: int,
    func: FileProcessor,
    schema: str,
    order: Iterable[str] = (),
) -> DataFrame:
    """Apply ``func`` to each path and its rows, emitting the results in Arrow batches of bounded size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path, file_rows in itertools.groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("path")
        ):
            for row in func(path, file_rows):
                buffer.append(row)
                buffered_bytes += len(row.get("payload", b""))
                if buffered_bytes >= CHUNK_BYTES or len(buffer) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return (
        repartition_by_file(df, file_count)
        .sortWithinPartitions("path", *order)
        .mapInArrow(process_partition, spark_schema)
    )


def _index_captures(path: str, _: Iterator[Row]) -> Iterator[Row]:
    try:
        for record in read_arc(path):
            headers, payload = split_http(record.block)
            if headers:
                yield {
                    "path": path,
                    "offset": record.offset,
                    "record_id": _record_id(path, record),
                    "url": record.url,
                    "date": record.date,
                    "http_headers": headers.decode("latin-1"),
                    "payload_bytes": len(payload),
                    "digest": hashlib.sha256(payload).digest(),
                }
    except DamagedArchiveError as exc:
        yield {"path": path, "error": str(exc)}


def _convert_arc_file(
    source: str, rows: Iterator[Row], out_dir: str, compression_level: int
) -> Row:
    """Convert one ARC file. ``rows`` must hold the file-level row first, then its revisits sorted by offset."""
    if error := next(rows)["error"]:
        return {"source": source, "error": error}
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", source.rpartition("/")[2])
    file_name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
    type_counts: Counter[str] = Counter()

    def iter_gzip_members() -> Iterator[bytes]:
        revisit, warcinfo_id = next(rows, None), None
        for record in read_arc(source):
            fields = {
                "WARC-Record-ID": _record_id(source, record),
                "WARC-Date": record.date,
            }
            if record.is_version_block:
                warcinfo_id = fields["WARC-Record-ID"]
                type_fields, block = _build_warcinfo(record, file_name)
            elif revisit and revisit["offset"] == record.offset:
                type_fields, block = _build_capture_record(record, warcinfo_id, revisit)
                revisit = next(rows, None)
            else:
                type_fields, block = _build_capture_record(record, warcinfo_id, None)
            type_counts[type_fields["WARC-Type"]] += 1
            yield serialise_warc_record(fields | type_fields, block, compression_level)

    write_file(f"{out_dir}/{file_name}", iter_gzip_members())
    stats = {
        "n_captures": type_counts.total() - type_counts["warcinfo"],
        "n_revisits": type_counts["revisit"],
    }
    return {"source": source, "path": f"{out_dir}/{file_name}", **stats}


def _record_id(path: str, record: ArcRecord) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record.offset}').urn}>"


def _build_warcinfo(
    record: ArcRecord, file_name: str
) -> tuple[dict[str, str | None], bytes]:
    metadata = {
        b"format": b"WARC File Format 1.1",
        b"converted-from": record.url.encode(),
        b"arc-version": b"%d" % record.version,
        b"arc-version-block": b" ".join(record.block.split()),
    }
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return fields, b"".join(b"%b: %b\r\n" % field for field in metadata.items())


def _build_capture_record(
    record: ArcRecord, warcinfo_id: str | None, original: Row | None
) -> tuple[dict[str, str | None], bytes]:
    headers, payload = split_http(record.block)
    fields = {
        "WARC-Type": (
            "response" if headers or record.url.startswith("dns:") else "resource"
        ),
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": record.ip,
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Payload-Digest": labelled_digest(payload),
        "ARC-Checksum": record.checksum,
        "Content-Type": (
            "application/http; msgtype=response" if headers else record.content_type
        ),
    }
    if original is None:
        return fields, record.block
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return fields | revisit_fields, headers


def _read_warc_rows(path: str, _: Iterator[Row]) -> Iterator[Row]:
    for fields, block in read_warc(path):
        is_http = fields.get("content-type", "").startswith("application/http")
        headers, payload = split_http(block) if is_http else (b"", block)
        block_digest = fields.get("warc-block-digest", "")
        payload_digest = fields.get("warc-payload-digest")
        has_sha1 = block_digest.startswith("sha1:")
        yield {
            "path": path,
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "refers_to": fields.get("warc-refers-to"),
            "payload_digest": payload_digest and hex_digest(payload_digest),
            "http_headers": headers.decode("latin-1"),
            "payload": payload,
            "is_intact": (
                hex_digest(block_digest) == hashlib.sha1(block).hexdigest()
                if has_sha1
                else None
            ),
        }
