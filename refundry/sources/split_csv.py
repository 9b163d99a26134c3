"""Split CSV files of any size at record boundaries so that tasks can read them in parallel.

Spark's CSV source reads a multiline file in a single task, because a task starting mid-file cannot tell whether
it is inside a quoted field. This module first scans each byte range under both assumptions. A prefix scan over
the small per-range summaries then resolves the actual quote state from the start of the file. This gives the
offset of each range's first record and the number of preceding records. No file contents are shuffled.
"""

from __future__ import annotations

import codecs
import io
import itertools
import re
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from refundry.operators.frames import with_columns
from refundry.session import register_pickle_by_value
from refundry.sources.scratch import materialise
from refundry.sources.task_files import (
    repartition_by_size,
    open_file,
    with_computed_column,
)

register_pickle_by_value(__name__)

RANGE_BYTES = 4 * 2**20
MAX_RECORD_BYTES = 256 * 2**20

_BLANK_LINES = (b"", b"\n", b"\r\n")
# Matches a line whose last field has an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = re.compile(
    rb'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+'
)

# Scan results for a byte range, one per initial quote state: outside quotes, then inside quotes.
_SCAN_RESULTS_TYPE = "ARRAY<STRUCT<ends_in_quotes: BOOLEAN, records: BIGINT, first_two: ARRAY<BIGINT>, last: BIGINT>>"
_WHOLE_FILE_SPLIT = {
    "header_end": "0L",
    "start": "0L",
    "end": "size",
    "records_before": "0L",
    "runs_away": "false",
}


def read_file_splits(
    files_df: DataFrame,
    range_bytes: int = RANGE_BYTES,
    longest_record: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read each file in a materialised listing (``path``, ``size``) as one or more splits, keeping all its columns.

    ``file_text`` holds the file's header followed by the split's records, and ``records_before`` counts the data
    records in earlier splits. A record over ``longest_record`` bytes, such as the rest of a file after an unclosed
    quote, is not loaded. It is replaced by a placeholder with too many fields, so it parses as malformed.
    """
    splits_df = with_columns(files_df, **_WHOLE_FILE_SPLIT)
    large_files_df = splits_df.where(f"size > {range_bytes}")
    if not large_files_df.isEmpty():
        splits_df = materialise(
            splits_df.where(f"size <= {range_bytes}").unionByName(
                _plan_splits(large_files_df, range_bytes, longest_record)
            )
        )
    contents_df = with_computed_column(
        repartition_by_size(splits_df, "`end` - start"),
        "file_text",
        "BINARY",
        _read_split,
    )
    return contents_df.selectExpr(
        *files_df.columns, "records_before", "CAST(file_text AS STRING) AS file_text"
    )


def _plan_splits(
    files_df: DataFrame, range_bytes: int, longest_record: int
) -> DataFrame:
    schema = StructType.fromDDL(files_df.schema.simpleString())
    arrow_schema = to_arrow_schema(schema)

    def scan_range(byte_range: dict) -> list[dict]:
        lines = _read_lines_in_range(byte_range, longest_record)
        return [
            _scan_record_boundaries(lines, in_quotes) for in_quotes in (False, True)
        ]

    def resolve_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges_by_file = itertools.groupby(
            (byte_range for batch in batches for byte_range in batch.to_pylist()),
            itemgetter("path"),
        )
        splits = (
            split
            for _, byte_ranges in ranges_by_file
            for split in _ranges_to_splits(byte_ranges, longest_record)
        )
        for split_batch in itertools.batched(splits, 10_000):
            yield pa.RecordBatch.from_pylist(list(split_batch), arrow_schema)

    offsets_df = files_df.selectExpr(
        "* EXCEPT (start)", f"explode(sequence(0L, size - 1, {range_bytes})) AS start"
    )
    ranges_df = repartition_by_size(
        with_columns(offsets_df, end=f"least(start + {range_bytes}, size)"),
        "`end` - start",
    )
    scanned_df = with_computed_column(
        ranges_df, "readings", _SCAN_RESULTS_TYPE, scan_range
    )
    return (
        scanned_df.repartition("path")
        .sortWithinPartitions("path", "start")
        .mapInArrow(resolve_splits, schema)
    )


def _read_lines_in_range(
    byte_range: dict, longest_record: int
) -> list[tuple[int, bytes]]:
    """Return (offset, line) for each line that starts in a byte range. The last line may extend past the range."""
    lines = []
    start = byte_range["start"]
    end = byte_range["end"]
    with open_file(byte_range["path"]) as raw_file:
        raw_file.seek(max(start - 1, 0))
        stream = io.BufferedReader(raw_file, 2**18)
        offset = start - 1 + len(stream.readline(end - start + 1)) if start else 0
        while offset < end and (
            line := stream.readline(max(longest_record + 1, end - offset))
        ):
            lines.append(
                (offset, line if offset else line.removeprefix(codecs.BOM_UTF8))
            )
            offset += len(line)
    return lines


def _scan_record_boundaries(
    lines: Iterable[tuple[int, bytes]], in_quotes: bool
) -> dict:
    record_offsets = []
    for offset, line in lines:
        if not in_quotes and line not in _BLANK_LINES:
            record_offsets.append(offset)
        if b'"' in line:
            in_quotes = (
                _UNCLOSED_QUOTE_PATTERN.fullmatch(b'"' + line if in_quotes else line)
                is not None
            )
    last_offset = record_offsets[-1] if record_offsets else None
    return {
        "ends_in_quotes": in_quotes,
        "records": len(record_offsets),
        "first_two": record_offsets[:2],
        "last": last_offset,
    }


def _ranges_to_splits(
    byte_ranges: Iterable[dict], longest_record: int
) -> Iterator[dict]:
    """Propagate the quote state through a file's scanned ranges and split before the first record of each."""
    in_quotes, first_offsets, start, last_offset, record_count, records_before = (
        False,
        [],
        0,
        0,
        0,
        0,
    )

    def build_split(end: int) -> dict:
        is_oversized = end - last_offset > longest_record
        bounds = {
            "header_end": first_offsets[1] if start else 0,
            "start": start,
            "end": last_offset if is_oversized else end,
        }
        return (
            byte_range
            | bounds
            | {"records_before": records_before, "runs_away": is_oversized}
        )

    for byte_range in byte_ranges:
        scan_result = byte_range["readings"][in_quotes]
        in_quotes, first_offsets = (
            scan_result["ends_in_quotes"],
            (first_offsets + scan_result["first_two"])[:2],
        )
        if scan_result["records"] and record_count:
            if first_offsets[1] - first_offsets[0] > longest_record:
                break
            yield build_split(scan_result["first_two"][0])
            start, records_before = scan_result["first_two"][0], record_count - 1
        if scan_result["records"]:
            record_count, last_offset = (
                record_count + scan_result["records"],
                scan_result["last"],
            )
    yield build_split(byte_range["size"])


def _read_split(part: dict) -> bytes:
    if not part["size"]:
        return b""
    with open_file(part["path"]) as raw_file:
        if raw_file.size() != part["size"]:
            raise OSError(f"{part['path']} changed while it was being read")
        content = raw_file.read_at(part["header_end"], 0) + raw_file.read_at(
            part["end"] - part["start"], part["start"]
        )
    if not part["runs_away"]:
        return content
    fallback_header = (
        b"" if content.removeprefix(codecs.BOM_UTF8).strip(b"\r\n") else b'""\n'
    )
    return content + fallback_header + b"," * (content.count(b",") + 1)
