"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from refundry.functions.sql import explode_rows
from refundry.operators.frames import with_columns, aggregate
from refundry.operators.joins import HotKeys, lookup_join
from refundry.sources.scratch import materialise

# Join keys that hold a node id.
_ROLES = (["node"], ["neighbour"], ["via"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` in a two-column DataFrame of undirected edges.

    The label is an arbitrary member of the component. Self-loops and edges with a null endpoint are ignored. Each
    iteration merges nearby nodes and shrinks the graph by a constant factor, so even a long chain converges in
    a logarithmic number of iterations. Adjacency lists are never collected, edges of high-degree nodes are
    salted, and every iteration is materialised, so losing an executor recomputes only one iteration.
    """
    active_edges = _deduplicate_edges(edges.toDF("node", "neighbour"))
    mappings = []
    while not mappings or not active_edges.isEmpty():
        hot_keys = HotKeys(
            _symmetrise_edges(active_edges).selectExpr(
                "node", "node AS neighbour", "node AS via"
            ),
            *_ROLES,
        )
        mappings.append(
            materialise(_find_merge_targets(active_edges, hot_keys, seed=len(mappings)))
        )
        relabelled = _relabel_nodes(
            active_edges, "node", mappings[-1], hot_keys, scatter_by="neighbour"
        )
        active_edges = _deduplicate_edges(
            _relabel_nodes(
                relabelled,
                "neighbour",
                mappings[-1],
                hot_keys,
                scatter_by="former_node",
            )
        )
    labels = mappings.pop()
    while mappings:
        previous_mapping = mappings.pop()
        labels = _relabel_nodes(
            previous_mapping, "component", labels, previous_mapping, scatter_by="node"
        ).select("node", "component")
    return materialise(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered_endpoints = [
        "least(node, neighbour) AS node",
        "greatest(node, neighbour) AS neighbour",
    ]
    return materialise(
        edges.filter("node != neighbour").selectExpr(*ordered_endpoints).distinct()
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        explode_rows(
            ["node", "neighbour"], [["node", "neighbour"], ["neighbour", "node"]]
        )
    )


def _find_merge_targets(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Map each node to the minimum, by seeded hash, of itself, its minimum neighbour and that node's minimum neighbour.

    The second hop contracts a star, such as the one around a shared account, in a single iteration.
    """

    def priority_expr(node: str) -> str:
        return f"named_struct('luck', xxhash64({seed}, {node}), 'id', {node})"

    min_neighbours = aggregate(
        _symmetrise_edges(edges), ["node"], near=f"min({priority_expr('neighbour')})"
    )
    second_hops = min_neighbours.selectExpr("node AS via", "near AS far")
    candidates = lookup_join(
        min_neighbours.selectExpr("*", "near.id AS via"),
        second_hops,
        ["via"],
        scatter_by="node",
        keys_like=hot_keys,
    )
    return candidates.selectExpr(
        "node", f"least({priority_expr('node')}, near, far).id AS component"
    )


def _relabel_nodes(
    df: DataFrame,
    column: str,
    mapping: DataFrame,
    hot_keys: DataFrame | HotKeys,
    scatter_by: str,
) -> DataFrame:
    targets = mapping.selectExpr(f"node AS {column}", "component AS _target")
    joined = lookup_join(
        df, targets, [column], scatter_by=scatter_by, keys_like=hot_keys
    )
    return with_columns(
        joined, **{f"former_{column}": column, column: f"coalesce(_target, {column})"}
    ).drop("_target")
