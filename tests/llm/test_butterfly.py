"""Tests for butterfly network aggregation: exact totals and bounded load per node."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from refundry.llm.butterfly import ButterflyNetwork, Outbox, pack_counts, unpack_counts
from refundry.operators.frames import union_by_name, aggregate

OWN_KEYS, COMMON_KEYS = 200, 100


def make_block_counts(network, blocks):
    """Yield one outbox per block: shared keys, then block-specific keys, each with counts (block index, 1)."""
    rng = np.random.default_rng(7)
    common_keys = rng.integers(2**64, size=COMMON_KEYS, dtype=np.uint64)
    for block in range(blocks):
        keys = np.concatenate(
            (common_keys, rng.integers(2**64, size=OWN_KEYS, dtype=np.uint64))
        )
        yield Outbox(network, 0, block, keys, np.tile([block, 1], (len(keys), 1)))


@pytest.mark.parametrize("blocks", [5, 23, 125])
def test_totals_are_exact_and_node_load_is_bounded(spark, blocks):
    network = ButterflyNetwork.over(blocks, max_senders=5)
    outboxes = list(make_block_counts(network, blocks))
    packets_by_level = network.climb(
        spark.createDataFrame(pa.concat_tables(outbox.packets() for outbox in outboxes))
    )

    replies = network.descend(packets_by_level).toArrow()
    for block, outbox in enumerate(outboxes):
        totals = outbox.totals(replies.filter(pc.equal(replies["sender"], block)))[
            outbox.places
        ]
        assert (
            totals.tolist()
            == [[sum(range(blocks)), blocks]] * COMMON_KEYS + [[block, 1]] * OWN_KEYS
        )

    load_dfs = (
        aggregate(level_df, ["receiver"], senders="count(*)", held="sum(size(keys))")
        for level_df in packets_by_level
    )
    nodes = union_by_name(*load_dfs).collect()
    assert max(node.senders for node in nodes) <= 5
    assert max(node.held for node in nodes) <= 3 * (OWN_KEYS + COMMON_KEYS)
    assert sum(node.senders for node in nodes) <= 5 * blocks * network.levels


@given(st.integers(1, 10**8), st.integers(2, 5000))
def test_network_connects_all_blocks_with_minimum_levels(blocks, max_senders):
    network = ButterflyNetwork.over(blocks, max_senders)
    assert network.radix <= max_senders
    assert network.radix**network.levels >= blocks
    assert network.levels == 1 or max_senders ** (network.levels - 1) < blocks


def test_rejects_max_senders_below_two():
    with pytest.raises(ValueError, match="two senders"):
        ButterflyNetwork.over(10, 1)


@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(0, 2**63 - 1)] * 2), min_size=1), min_size=1
    )
)
def test_pack_and_unpack_counts_round_trip(groups):
    pairs = np.array([pair for group in groups for pair in group], np.int64)
    packed = pack_counts(pairs, np.array([len(group) for group in groups]))
    assert (unpack_counts(pa.chunked_array([packed])) == pairs).all()
