"""Find the frequent fingerprints in a corpus, shuffling about four bytes per fingerprint.

Each block sorts its distinct fingerprints. A fingerprint's *slot*, its index in that order, identifies its
occurrences in the block. The block emits one packet per *bucket*, a range of fingerprints, and the task that
aggregates a bucket returns the slots of the frequent ones. There are never more packets than fingerprints, and
bucket size is independent of corpus size. Hash collisions can cause false positives but no false negatives, so
callers must verify the results against the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from refundry.llm.arrays import (
    to_list_array,
    get_string_buffers,
    expand_ranges,
    run_bounds,
)
from refundry.llm.blocks import NUM_ZONES

BUCKET_SIZE = 2**21
PACKET_SCHEMA = "kind INT, bucket INT, block BIGINT, first_slot INT, fingerprints BINARY, counts BINARY, zones BINARY"

# Counts are shuffled as one byte. A count that saturates at this value is always treated as frequent.
_SATURATED_COUNT = 255


@dataclass(frozen=True)
class FrequentHashCounter:
    """Finds hashes that occur at least ``min_count`` times among about ``expected`` hashes of each kind.

    A task aggregates about ``bucket_size`` hashes at a time, distinguished by ``bits`` bits (at most 32).
    """

    min_count: int
    expected: int
    bucket_size: int = BUCKET_SIZE
    bits: int = 32

    def fingerprints(self, hashes: np.ndarray) -> np.ndarray:
        """Reduce each hash to a bucket id followed by ``bits`` bits.

        A polynomial hash's high bits are the best mixed, so a byte swap moves them to the low end first.
        """
        return hashes.byteswap() % np.uint64(
            self.expected // self.bucket_size + 1 << self.bits
        )

    def packets(
        self,
        block_id: int,
        unique_fingerprints: np.ndarray,
        counts: np.ndarray,
        *,
        kind: int = 0,
        zones: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        """Pack a block's sorted ``unique_fingerprints`` by bucket, optionally each with a zone where it occurs."""
        buckets = unique_fingerprints >> np.uint64(self.bits)
        boundaries = run_bounds(buckets)
        first_slots = boundaries[:-1].astype(np.int32)

        def pack_by_bucket(values: np.ndarray, dtype: str) -> pa.Array:
            byte_offsets = (boundaries * np.dtype(dtype).itemsize).astype(np.int32)
            data = values.astype(dtype)
            return pa.Array.from_buffers(
                pa.binary(),
                len(first_slots),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
            )

        return pa.record_batch(
            {
                "kind": np.full_like(first_slots, kind),
                "bucket": buckets[first_slots].astype(np.int32),
                "block": np.full(len(first_slots), block_id),
                "first_slot": first_slots,
                "fingerprints": pack_by_bucket(
                    unique_fingerprints & np.uint64(2**self.bits - 1), "<u4"
                ),
                "counts": pack_by_bucket(np.minimum(counts, _SATURATED_COUNT), "u1"),
                "zones": (
                    pa.nulls(len(first_slots), pa.binary())
                    if zones is None
                    else pack_by_bucket(zones, "u1")
                ),
            }
        )

    def frequent(self, packets: DataFrame) -> DataFrame:
        """Return ``block``, ``kind``, the ``slots`` of frequent fingerprints and their routing keys (``homes``).

        A fingerprint's routing key is the id of one zone that contains it, and is the same for all blocks. A retried
        task may choose a different zone, so the result must be materialised if ``homes`` is used.
        """

        def aggregate_bucket(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            bucket = _Bucket(key[0].as_py(), self.min_count)
            for batch in batches:
                if bucket.unsettled > 2 * self.bucket_size:
                    yield bucket.settle()
                bucket.add(batch)
            yield bucket.settle()

        output_schema = "block BIGINT, kind INT, slots ARRAY<INT>, homes ARRAY<BIGINT>"
        return packets.groupBy("kind", "bucket").applyInArrow(
            aggregate_bucket, output_schema
        )


class _Bucket:
    """Aggregation state that buffers a slot only until its fingerprint is known to be frequent.

    Fewer than ``min_count`` slots per fingerprint remain buffered after a flush, even if it occurs in every block.
    """

    def __init__(self, kind: int, min_count: int) -> None:
        self._kind, self._enough = kind, min_count
        self._frequent = np.empty(0, np.uint32)
        self._homes = np.empty(0, np.int64)
        self._held: list[tuple[np.ndarray, ...]] = []
        self.unsettled = 0

    def add(self, packets: pa.RecordBatch) -> None:
        counts, offsets = get_string_buffers(packets["counts"])
        zones = np.repeat(packets["block"].to_numpy(), np.diff(offsets))
        if not packets["zones"].null_count:
            zones += get_string_buffers(packets["zones"])[0]
        slots = expand_ranges(
            packets["first_slot"].to_numpy(), np.diff(offsets)
        ).astype(np.int32)
        self._held.append(
            (
                get_string_buffers(packets["fingerprints"])[0].view("<u4"),
                counts,
                zones,
                slots,
            )
        )
        self.unsettled += len(counts)

    def settle(self) -> pa.RecordBatch:
        """Flush and return the buffered slots of all fingerprints known to be frequent so far."""
        fingerprints, counts, zones, slots = buffered = tuple(
            map(np.concatenate, zip(*self._held, strict=True))
        )
        unique_fingerprints, inverse = np.unique_inverse(fingerprints)
        totals = np.bincount(
            inverse,
            np.where(counts == _SATURATED_COUNT, np.float64(self._enough), counts),
        )
        frequent_indices = (
            pc.index_in(unique_fingerprints, pa.array(self._frequent))
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        newly_frequent = np.flatnonzero(
            (frequent_indices < 0) & (totals >= self._enough)
        )
        frequent_indices[newly_frequent] = len(self._frequent) + np.arange(
            len(newly_frequent)
        )
        is_frequent = (frequent_indices >= 0)[inverse]
        flushed_indices = frequent_indices[inverse[is_frequent]]
        min_zones = np.full(len(self._frequent) + len(newly_frequent), zones.max())
        np.minimum.at(min_zones, flushed_indices, zones[is_frequent])
        self._homes = np.concatenate((self._homes, min_zones[len(self._frequent) :]))
        self._frequent = np.concatenate(
            (self._frequent, unique_fingerprints[newly_frequent])
        )
        self._held, self.unsettled = [
            tuple(column[~is_frequent] for column in buffered)
        ], 0

        block_ids = zones[is_frequent] // NUM_ZONES * NUM_ZONES
        boundaries = run_bounds(block_ids)
        list_columns = {
            "slots": to_list_array(slots[is_frequent], np.diff(boundaries)),
            "homes": to_list_array(self._homes[flushed_indices], np.diff(boundaries)),
        }
        kinds = np.full(len(boundaries) - 1, self._kind, np.int32)
        return pa.record_batch(
            {"block": block_ids[boundaries[:-1]], "kind": kinds, **list_columns}
        )
