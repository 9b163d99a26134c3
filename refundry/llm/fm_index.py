"""An FM-index built by each task over its shard. All queries are vectorised over NumPy arrays.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000), and Ohlebusch, Gog and
Kügel, "Computing matching statistics and maximal exact matches on compressed full-text indexes" (2010).
"""

from __future__ import annotations

import numpy as np

from refundry.llm.arrays import lengths_to_offsets, expand_ranges


class WaveletTree:
    """A wavelet tree for rank queries over a sequence of symbols.

    The sequence must contain every symbol from 0 to its maximum, which must be at least 1. Nodes are balanced by
    symbol frequency rather than alphabet size, so frequent symbols have short paths and the tree uses at most
    two bits per symbol more than the sequence's entropy.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.smaller = offsets = lengths_to_offsets(np.bincount(symbols))
        midpoints = offsets[:-1] + offsets[1:]
        low = np.array([0])
        high = np.array([len(midpoints)])
        bits = []
        sizes = []
        splits = []
        children = []
        num_nodes = 0
        while len(low):
            num_nodes += len(low)
            sizes.append(offsets[high] - offsets[low])
            splits.append(
                np.clip(
                    np.searchsorted(midpoints, offsets[low] + offsets[high]),
                    low + 1,
                    high - 1,
                )
            )
            bits.append(symbols >= np.repeat(splits[-1], sizes[-1]))
            low = np.concatenate((low, splits[-1]))
            high = np.concatenate((splits[-1], high))
            is_internal = high - low > 1
            children.append(
                np.where(is_internal, num_nodes + np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T.ravel()
            )
            symbols = np.concatenate(
                (symbols.compress(~bits[-1]), symbols.compress(bits[-1]))
            )
            symbols = symbols[np.repeat(is_internal, offsets[high] - offsets[low])]
            low, high = low[is_internal], high[is_internal]
        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self.bits = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self.bits))
        self._splits = np.concatenate(splits)
        self._children = np.concatenate(children)
        self._starts = lengths_to_offsets(np.concatenate(sizes))
        self._ones_at_start = self._ones(self._starts)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Multiple rows of positions share one traversal."""
        ranks, active, nodes = (
            np.empty_like(positions),
            np.arange(len(symbols)),
            np.zeros(len(symbols), np.int64),
        )
        while len(active):
            goes_right = symbols >= self._splits[nodes]
            ones = (
                self._ones(self._starts[nodes] + positions) - self._ones_at_start[nodes]
            )
            positions, nodes = (
                np.abs(positions * ~goes_right - ones),
                self._children[2 * nodes + goes_right],
            )
            if len(leaves := np.flatnonzero(nodes < 0)):
                ranks[..., active[leaves]] = positions.take(leaves, axis=-1)
                internal = np.flatnonzero(nodes >= 0)
                active, symbols, positions, nodes = (
                    arr.take(internal, -1)
                    for arr in (active, symbols, positions, nodes)
                )
        return ranks

    def _ones(self, positions: np.ndarray) -> np.ndarray:
        words = positions >> 6
        return self._ones_before[words + 1] - np.bitwise_count(
            self.bits[words] >> (positions & 63).view(np.uint64)
        )


class MinTree:
    """A segment tree over integers for range minimum and nearest smaller value queries."""

    def __init__(self, values: np.ndarray) -> None:
        self._leaves = width = 1 << len(values).bit_length()
        self._tree = np.full(2 * width, np.iinfo(values.dtype).max, values.dtype)
        self.values = self._tree[width : width + len(values)]
        self.values[:] = values
        while width > 1:
            level = self._tree[width : 2 * width]
            self._tree[width // 2 : width] = np.minimum(level[::2], level[1::2])
            width //= 2

    def least(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``[start, end)``, or the dtype's maximum for an empty range."""
        minima = np.full(len(starts), self._tree[0])
        active = np.arange(len(starts))
        starts = starts + self._leaves
        ends = ends + self._leaves
        while len(remaining := np.flatnonzero(starts < ends)):
            active = active[remaining]
            starts = starts[remaining]
            ends = ends[remaining]
            minima[active] = np.minimum(
                minima[active], np.minimum(self._tree[starts], self._tree[ends - 1])
            )
            starts, ends = (starts + 1) >> 1, ends >> 1
        return minima

    def nearest_below(
        self, positions: np.ndarray, thresholds: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the nearest index to each position, inclusive, whose value is below the threshold.

        ``step`` is the search direction, 1 or -1. Such an index must exist.
        """
        nodes = positions + self._leaves
        near_side = int(step < 0)
        active = np.arange(len(nodes))
        while len(active := active[self._tree[nodes[active]] >= thresholds[active]]):
            adjacent = nodes[active] + step
            nodes[active] = np.where(adjacent & 1 == near_side, adjacent >> 1, adjacent)
        active = np.arange(len(nodes))
        while len(active := active[nodes[active] < self._leaves]):
            near_child = 2 * nodes[active] + near_side
            nodes[active] = np.where(
                self._tree[near_child] < thresholds[active],
                near_child,
                near_child + step,
            )
        return nodes - self._leaves


class FMIndex:
    """An index over concatenated sequences of ``symbols`` that stores neither the sequences nor their suffix array.

    Symbols must be consecutive integers starting at 0, and sequences must be non-empty. Each sequence has an
    integer ordinal, and a search can be restricted to sequences whose ordinal is below a given bound.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, ordinals: np.ndarray
    ) -> None:
        text = np.zeros(len(symbols) + len(lengths), np.int32)
        text[expand_ranges(lengths_to_offsets(lengths + 1)[:-1], lengths)] = symbols + 1
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._shared = MinTree(
            np.concatenate(([-1], lcp, [-1])).astype(
                np.min_scalar_type(-int(lengths.max()) - 1)
            )
        )
        self._ages = MinTree(
            np.repeat(ordinals.astype(np.int32), lengths + 1)[suffix_array]
        )

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, ordinals: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length starting at each query position, among sequences with a lower ordinal.

        All query sequences are scanned backwards in lockstep. A match that cannot be extended to the left is
        truncated on the right until its suffix array interval widens, and then retried.
        """
        statistics = np.zeros(len(symbols), np.int64)
        offsets = lengths_to_offsets(lengths)
        start, pos = offsets[:-1], offsets[1:] - 1
        low, high, match_len = (
            np.zeros_like(pos),
            np.full_like(pos, self._size),
            np.zeros_like(pos),
        )
        while len(active := np.flatnonzero(pos >= start)):
            start, pos, ordinals, low, high, match_len = (
                arr[active] for arr in (start, pos, ordinals, low, high, match_len)
            )
            new_low, new_high = self._prepend(symbols[pos] + 1, low, high)
            extends = self._ages.least(new_low, new_high) < ordinals
            retry = ~extends & (match_len > 0)
            low, high, match_len = (
                np.where(extends, new_low, low),
                np.where(extends, new_high, high),
                match_len + extends,
            )
            low[retry], high[retry], match_len[retry] = self._shorten(
                low[retry], high[retry]
            )
            statistics[pos] = match_len
            pos -= ~retry
        return statistics

    def _prepend(
        self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Run one backward search step, returning the suffix array interval of each match with its symbol prepended."""
        bounds = self._preceding.smaller[np.stack((symbols, symbols + 1))]
        narrowed = np.flatnonzero(high - low < self._size)
        ranks = self._preceding.rank(
            symbols[narrowed], np.stack((low[narrowed], high[narrowed]))
        )
        bounds[:, narrowed] = bounds[0, narrowed] + ranks
        return bounds

    def _shorten(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the parent LCP interval and the length of its common prefix."""
        depth = np.maximum(self._shared.values[low], self._shared.values[high])
        parent_low = np.zeros_like(low)
        parent_high = np.full_like(high, self._size)
        non_root = np.flatnonzero(depth)
        parent_low[non_root] = self._shared.nearest_below(
            low[non_root], depth[non_root], -1
        )
        parent_high[non_root] = self._shared.nearest_below(
            high[non_root], depth[non_root], 1
        )
        return parent_low, parent_high, depth


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and longest common prefix (LCP) arrays by prefix doubling. Each zero is a distinct sentinel."""
    is_sentinel = text == 0
    ranks = [
        np.where(is_sentinel, np.cumsum(is_sentinel), text + is_sentinel.sum()) - 1
    ]
    while ranks[-1].max() < len(text) - 1:
        shifted_ranks = np.roll(ranks[-1], -(1 << len(ranks) - 1))
        ranks.append(
            np.unique(ranks[-1] * len(text) + shifted_ranks, return_inverse=True)[1]
        )
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[ranks.pop()] = np.arange(len(text))
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp
