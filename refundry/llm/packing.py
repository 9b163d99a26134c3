"""Pack tokenised documents into training rows by best fit decreasing (Ding et al., ICML 2024).

Only documents longer than a row are split. Each task packs its own partition into shards of bounded size, so
no shuffle is needed. A shard consists of three files, named by a content hash:

- ``<shard>.input_ids.npy``: the id matrix, ready to be memory-mapped. Rows are padded with the end-of-text id.
- ``<shard>.position_ids.npz``: the matching positions, which reset to 0 with each segment and are 0 in padding.
- ``<shard>.segments.parquet``: per row ``cu_seqlens``, the cumulative segment lengths from 0, and per segment the
  document's id, its index in the shard and the segment's token offset within the document.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from refundry.llm.arrays import to_list_array, split_batches, lengths_to_offsets
from refundry.llm.documents import TEXT_EXPR
from refundry.llm.tokens import Encoder, read_ranks
from refundry.sources.task_files import (
    repartition_by_file,
    open_file,
    write_with_manifest,
    write_file,
)

_MANIFEST_SCHEMA = (
    "path STRING, n_rows BIGINT, n_documents BIGINT, n_tokens BIGINT, n_padding BIGINT"
)
_PACKED_ROW_SCHEMA = """shard STRING, row BIGINT, input_ids ARRAY<INT>, position_resets ARRAY<INT>, cu_seqlens ARRAY<INT>,
    doc_ids ARRAY<BIGINT>, doc_numbers ARRAY<BIGINT>, doc_offsets ARRAY<BIGINT>"""
_TOKENS_PER_BATCH = 2**20


def pack_documents(
    documents: DataFrame,
    ranks_file: str,
    out_dir: str,
    row_length: int = 2048,
    shard_tokens: int = 2**24,
) -> DataFrame:
    """Write the packed shards to ``out_dir`` and return their manifest, which is also stored there.

    The manifest has each shard's ``path``, ``n_rows``, ``n_documents``, ``n_tokens`` and ``n_padding``. It lists
    only the output of completed tasks, so always read shards through it. A directory that already contains a
    manifest is rejected.

    Every input row is packed in full, including duplicates and null ids, and ends with the end-of-text id; a null
    or empty text produces only that id. Segments of equal length are placed in input order. Other columns are
    ignored, and empty input produces no shards.
    """
    if row_length < 1:
        raise ValueError("a row must hold at least one token")
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    texts = documents.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", f"{TEXT_EXPR} AS text"
    )

    def build_manifest(directory: str) -> DataFrame:
        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = Encoder(ranks.value)
            for shard_index, shard in enumerate(
                _shards(batches, encoder, shard_tokens)
            ):
                path_prefix = f"{directory}/shard-{TaskContext.get().partitionId():05d}-{shard_index:03d}"
                yield _write_shard(path_prefix, *shard, row_length, encoder.end_id)

        return texts.mapInArrow(pack_partition, _MANIFEST_SCHEMA)

    return write_with_manifest(documents.sparkSession, out_dir, build_manifest)


def read_packed(manifest: DataFrame) -> DataFrame:
    """Read the packed rows of the shards in a manifest, with the offsets at which their position ids reset."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _read_shard(path)

    return repartition_by_file(manifest.select("path"), manifest.count()).mapInArrow(
        read_partition, _PACKED_ROW_SCHEMA
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each segment, longest first, to the fullest row that fits it. Return the rows and start columns."""
    rows = np.empty_like(lengths)
    columns = np.empty_like(lengths)
    open_rows = _CapacitySegmentTree(capacity)
    row_count = 0
    for segment in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[segment])
        row, remaining = open_rows.take(length) or (row_count, capacity)
        row_count = max(row_count, row + 1)
        rows[segment], columns[segment] = row, capacity - remaining
        if remaining > length:
            open_rows.put(row, remaining - length)
    return rows, columns


class _CapacitySegmentTree:
    """A segment tree of rows keyed by remaining capacity. Each node stores the maximum in its subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, row: int, remaining: int) -> None:
        self._rows[remaining].append(row)
        self._update(remaining)

    def take(self, required: int) -> tuple[int, int] | None:
        """Remove and return the best-fitting row with its remaining capacity, or return None if no row fits."""
        if self._most[1] < required:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < required)
        remaining = node - self._leaves
        row = self._rows[remaining].pop()
        self._update(remaining)
        return row, remaining

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._most[node] = remaining if self._rows[remaining] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def _shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenise and buffer documents, yielding the document ids, token ids and document lengths of each shard."""
    pending: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, tokens, lengths = zip(*pending, strict=True)
        pending.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(tokens),
            np.concatenate(lengths),
        )

    for chunk in split_batches(batches):
        pending.append((chunk["doc_id"], *encoder.encode(chunk["text"])))
        if sum(len(tokens) for _, tokens, _ in pending) >= shard_tokens:
            yield flush()
    if pending:
        yield flush()


def _write_shard(
    path_prefix: str,
    doc_ids: pa.Array,
    tokens: np.ndarray,
    doc_lengths: np.ndarray,
    row_length: int,
    pad_id: int,
) -> pa.RecordBatch:
    segments_per_doc = -(-doc_lengths // row_length)
    doc_indices = np.repeat(np.arange(len(segments_per_doc)), segments_per_doc)
    doc_offsets = (
        np.arange(len(doc_indices)) - lengths_to_offsets(segments_per_doc)[doc_indices]
    ) * row_length
    lengths = np.minimum(doc_lengths[doc_indices] - doc_offsets, row_length)
    rows, columns = best_fit_decreasing(lengths, row_length)

    input_ids = np.full((rows.max() + 1, row_length), pad_id, tokens.dtype)
    position_range = np.arange(row_length, dtype=np.min_scalar_type(row_length))
    position_ids = np.zeros(input_ids.shape, position_range.dtype)
    for row, column, start, length in np.column_stack(
        (rows, columns, lengths_to_offsets(lengths)[:-1], lengths)
    ).tolist():
        input_ids[row, column : column + length] = tokens[start : start + length]
        position_ids[row, column : column + length] = position_range[:length]

    order = np.lexsort((columns, rows))
    segments_per_row = np.bincount(rows)
    cu_seqlens = np.insert(
        (columns + lengths)[order], lengths_to_offsets(segments_per_row)[:-1], 0
    ).astype(np.int32)
    metadata = {
        "doc_ids": doc_ids.take(doc_indices[order]),
        "doc_numbers": doc_indices[order],
        "doc_offsets": doc_offsets[order],
    }
    list_columns = {
        name: to_list_array(values, segments_per_row)
        for name, values in metadata.items()
    }
    segments_buffer = io.BytesIO()
    header_buffer = io.BytesIO()
    positions_buffer = io.BytesIO()
    pq.write_table(
        pa.table(
            {
                "cu_seqlens": to_list_array(cu_seqlens, segments_per_row + 1),
                **list_columns,
            }
        ),
        segments_buffer,
    )
    np.lib.format.write_array_header_1_0(
        header_buffer, np.lib.format.header_data_from_array_1_0(input_ids)
    )
    np.savez_compressed(positions_buffer, position_ids=position_ids)

    path = f"{path_prefix}-{xxhash.xxh3_64_hexdigest(input_ids, seed=xxhash.xxh3_64_intdigest(segments_buffer.getvalue()))}"
    write_file(
        f"{path}.input_ids.npy", [header_buffer.getvalue(), pa.py_buffer(input_ids)]
    )
    write_file(f"{path}.position_ids.npz", [positions_buffer.getvalue()])
    write_file(f"{path}.segments.parquet", [segments_buffer.getvalue()])
    stats = {
        "n_rows": len(input_ids),
        "n_documents": len(segments_per_doc),
        "n_tokens": len(tokens),
    }
    return pa.RecordBatch.from_pylist(
        [{"path": path, **stats, "n_padding": input_ids.size - len(tokens)}]
    )


def _read_shard(path: str) -> Iterator[pa.RecordBatch]:
    with open_file(f"{path}.input_ids.npy") as stream:
        input_ids = np.load(stream)
    with open_file(f"{path}.segments.parquet") as stream:
        segments = pq.ParquetFile(stream).read(use_threads=False)
    row_offset = 0
    for batch in segments.to_batches(_TOKENS_PER_BATCH // input_ids.shape[1] + 1):
        rows = np.arange(row_offset, row_offset + len(batch))
        row_offset += len(batch)
        boundary_counts = pc.list_value_length(batch["cu_seqlens"]).to_numpy()
        resets = np.delete(
            batch["cu_seqlens"].flatten().to_numpy(),
            lengths_to_offsets(boundary_counts)[1:] - 1,
        )
        yield pa.record_batch(
            {
                "shard": pa.repeat(path.rpartition("/")[2], len(rows)),
                "row": rows,
                "input_ids": to_list_array(
                    input_ids[rows].astype(np.int32).ravel(),
                    np.full(len(rows), input_ids.shape[1]),
                ),
                "position_resets": to_list_array(resets, boundary_counts - 1),
                **dict(zip(batch.column_names, batch.columns, strict=True)),
            }
        )
