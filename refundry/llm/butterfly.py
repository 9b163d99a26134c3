"""Sparse allreduce with bounded fan-in that gives each corpus block the counts of its keys in all other blocks.

Counts are reduced up through levels of nodes, and totals propagate back along the same routes (Zhao and Canny,
"Kylix: a sparse allreduce for commodity clusters", ICPP 2014). Each node owns one *shard* of the keys for one
*group* of blocks. At higher levels, groups grow as shards shrink, so each node stays about the size of two blocks.
Nodes aggregate by key before forwarding, so even a hot key present in every block arrives only once per sender.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from refundry.llm.arrays import (
    to_list_array,
    get_string_buffers,
    flatten_lists,
    lengths_to_offsets,
    run_bounds,
)

PACKET_SCHEMA = "receiver BIGINT, sender BIGINT, keys ARRAY<BIGINT>, counts BINARY"

_REPLY_SCHEMA = "sender BIGINT, receiver BIGINT, elsewhere BINARY"
_BLOCKS_PER_NODE = 2


@dataclass(frozen=True)
class ButterflyNetwork:
    """Topology with ``levels`` levels above the blocks (level 0) and a fan-in and fan-out of at most ``radix``."""

    radix: int
    levels: int

    @classmethod
    def over(cls, block_count: int, max_senders: int) -> ButterflyNetwork:
        """Build the network that connects all blocks with the fewest levels, then the smallest radix."""
        if max_senders < 2:
            raise ValueError("a node must be allowed at least two senders")
        levels = next(
            depth for depth in itertools.count(1) if max_senders**depth >= block_count
        )
        return cls(
            next(radix for radix in itertools.count(1) if radix**levels >= block_count),
            levels,
        )

    def shards(self, level: int) -> int:
        """Return the number of key shards per block group. Each level's count divides the next level's."""
        return (
            (self.radix // _BLOCKS_PER_NODE + 1) * self.radix ** (level - 1)
            if level
            else 1
        )

    def climb(self, packets: DataFrame) -> list[DataFrame]:
        """Reduce upwards and return each level's input packets. At the top, all counts of a key reach one node."""
        packets_by_level = [packets]
        for level in range(1, self.levels):
            packets_by_level.append(self._pass_up(packets_by_level[-1], level))
        return packets_by_level

    def descend(self, packets_by_level: list[DataFrame]) -> DataFrame:
        """Return one reply per block packet, with the counts of its keys outside its ``sender`` in ``elsewhere``."""
        replies = (
            packets_by_level[-1]
            .groupBy("receiver")
            .applyInArrow(_reduce_top_level, _REPLY_SCHEMA)
        )
        for level in reversed(range(1, self.levels)):
            replies = self._pass_down(packets_by_level[level - 1], replies, level)
        return replies

    def _pass_up(self, packets: DataFrame, level: int) -> DataFrame:
        return packets.groupBy("receiver").applyInArrow(
            lambda got: self._merge(got, level)[0].packets(), PACKET_SCHEMA
        )

    def _pass_down(
        self, packets: DataFrame, replies: DataFrame, level: int
    ) -> DataFrame:
        def reply_to_senders(got: pa.Table, parent_replies: pa.Table) -> pa.Table:
            outbox, positions = self._merge(got, level)
            return _build_replies(
                got,
                outbox.totals(parent_replies)[positions] - unpack_counts(got["counts"]),
            )

        return (
            packets.groupBy("receiver")
            .cogroup(replies.groupBy("sender"))
            .applyInArrow(reply_to_senders, _REPLY_SCHEMA)
        )

    def _merge(self, got: pa.Table, level: int) -> tuple[Outbox, np.ndarray]:
        """Merge a node's packets into an outbox, independent of arrival order, and return each key's index in it."""
        keys, key_indices = np.unique_inverse(flatten_lists(got["keys"]))
        counts = _sum_counts_by_key(key_indices, unpack_counts(got["counts"]))
        outbox = Outbox(
            self, level, got["receiver"][0].as_py(), keys.view(np.uint64), counts
        )
        return outbox, outbox.places[key_indices]


class Outbox:
    """A node's hashed keys and count pairs in send order. ``places`` maps each input index to its sorted position.

    Routing ignores the lowest bit of a key, so callers may use it as a tag.
    """

    def __init__(
        self,
        network: ButterflyNetwork,
        level: int,
        node: int,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        shard_count = network.shards(level + 1)
        shards = ((keys >> np.uint64(1)) % np.uint64(shard_count)).astype(
            np.min_scalar_type(shard_count)
        )
        # Sort by count within each shard, since runs of equal counts compress very well in the shuffle.
        order = np.lexsort((*np.minimum(counts, 255).astype(np.uint8).T, shards))
        self.places = np.empty(len(order), np.int32)
        self.places[order] = np.arange(len(order))
        self._keys = keys[order].view(np.int64)
        self._shards = shards[order]
        self._counts = counts[order]
        block_group = node // network.shards(level) // network.radix
        self._node = node
        self._first_receiver = block_group * shard_count

    def packets(self) -> pa.Table:
        """Build one packet for each next-level node that owns any of the keys."""
        offsets = run_bounds(self._shards)
        sizes = np.diff(offsets)
        return pa.table(
            {
                "receiver": self._first_receiver
                + self._shards[offsets[:-1]].astype(np.int64),
                "sender": np.full(len(sizes), self._node, np.int64),
                "keys": to_list_array(self._keys, sizes),
                "counts": pack_counts(self._counts, sizes),
            }
        )

    def totals(self, replies: pa.Table) -> np.ndarray:
        """Return the corpus-wide counts of the keys, given the replies to all packets."""
        return self._counts + unpack_counts(replies.sort_by("receiver")["elsewhere"])


def _reduce_top_level(got: pa.Table) -> pa.Table:
    key_indices = (
        pa.array(flatten_lists(got["keys"])).dictionary_encode().indices.to_numpy()
    )
    counts = unpack_counts(got["counts"])
    return _build_replies(
        got, _sum_counts_by_key(key_indices, counts)[key_indices] - counts
    )


def _sum_counts_by_key(key_indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.bincount(key_indices, column).astype(np.int64) for column in counts.T]
    )


def _build_replies(got: pa.Table, remote_counts: np.ndarray) -> pa.Table:
    sizes = pc.list_value_length(got["keys"]).to_numpy()
    return got.select(["sender", "receiver"]).append_column(
        "elsewhere", pack_counts(remote_counts, sizes)
    )


def pack_counts(pairs: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode groups of count pairs as base-128 varints. Nearly all counts are small, so this halves shuffle size."""
    values = pairs.ravel()
    widths = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >> shift > 0
    offsets = lengths_to_offsets(widths)
    packed = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        has_more = values > 127
        packed[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        values = values[has_more] >> 7
    row_offsets = offsets[2 * lengths_to_offsets(sizes)].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(row_offsets), pa.py_buffer(packed)]
    )


def unpack_counts(encoded: pa.ChunkedArray) -> np.ndarray:
    """Decode a column written by ``pack_counts`` into a single array of count pairs."""
    packed, _ = get_string_buffers(encoded.combine_chunks())
    positions = np.flatnonzero(packed < 128)
    values = packed[positions].astype(np.int64)
    pending = np.flatnonzero(packed[positions - 1] >= 128)
    while len(pending):
        positions[pending] -= 1
        values[pending] = values[pending] << 7 | packed[positions[pending]] & 127
        pending = pending[packed[positions[pending] - 1] >= 128]
    return values.reshape(-1, 2)
