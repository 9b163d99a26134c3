"""Materialise a corpus once as blocks of token ids, so multi-pass operators can join their results back to it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from refundry.llm.arrays import to_list_array, split_batches
from refundry.operators.frames import with_columns, aggregate
from refundry.sources.scratch import materialise_bucketed

# Stride between block ids. The ids in between are reserved for the zones of each block.
NUM_ZONES = 256


def store_blocks(
    texts: DataFrame,
    encode: Callable[[pa.RecordBatch], dict],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Encode ``text`` in chunks of about ``block_bytes`` and materialise one row per chunk with a ``block`` id."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(encode(chunk))
            for chunk in split_batches(batches, block_bytes)
        )

    blocks = with_columns(
        texts.mapInArrow(encode_partition, schema),
        block=f"monotonically_increasing_id() * {NUM_ZONES}",
    )
    return materialise_bucketed(blocks, ["block"])


def join_block_annotations(
    blocks: DataFrame, block_annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each block's ``content`` to its annotations, collected as ``notes``. Only annotations are shuffled."""
    fields = ", ".join(name for name in block_annotations.columns if name != "block")
    grouped = aggregate(
        block_annotations.repartition("block"),
        ["block"],
        notes=f"collect_list(struct({fields}))",
    )
    return blocks.select("block", "content").join(
        grouped.hint("shuffle_hash"), "block", how
    )


def iter_rows(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[tuple[pa.Scalar, ...]]:
    """Yield a tuple of the selected columns for each row."""
    for batch in batches:
        yield from zip(*(batch[name] for name in columns), strict=True)


def pack_arrays(*arrays: np.ndarray | pa.Array) -> pa.Array:
    """Serialise arrays of any length into a binary column holding one compressed Arrow IPC stream."""
    batch = pa.record_batch(
        {str(i): to_list_array(array, [len(array)]) for i, array in enumerate(arrays)}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return pa.array([sink.getvalue().to_pybytes()])


def unpack_arrays(content: pa.BinaryScalar) -> list[pa.Array]:
    """Deserialise the arrays written by ``pack_arrays``."""
    reader = pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return [column.flatten() for column in reader.read_next_batch().columns]
