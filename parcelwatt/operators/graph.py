"""Connected components and greedy one-to-one matching for graphs of any size and topology.

Neither algorithm needs to collect a component into a single task. Both alternate between joins and
bounded-size batch processing, and checkpoint to shared storage after each iteration to truncate lineage.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct

from parcelwatt.operators.joins import join_lookup, union_all
from parcelwatt.operators.ranking import POSITION, Order, with_position
from parcelwatt.storage.checkpoints import (
    materialize,
    materialize_as_table,
    materialize_counted,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matching processes each block of 2**16 consecutive edges in a single task.
BLOCK_BITS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the lowest node ID in its component, given edges as two ID columns.

    Root nodes get no row of their own. Uses the large-star/small-star algorithm of Kiveris et al.
    (2014), whose iteration count grows logarithmically with path length. Before each iteration, every
    batch of neighbouring edges is reduced to stars, which resolves most components immediately.
    """
    edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while True:
        sorted_edges = (
            edges.filter("node != root")
            .distinct()
            .repartitionByRange("root", "node")
            .sortWithinPartitions("root", "node")
        )
        edges = materialize(
            sorted_edges.mapInArrow(_to_stars, "node bigint, root bigint")
        )
        if _is_star_forest(edges):
            return edges.distinct()
        edges = _small_star(materialize_as_table(_large_star(edges)))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-ID neighbour has no other neighbours."""
    neighbour_ranges = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest"))
    )
    return neighbour_ranges.filter("lowest < centre AND highest != lowest").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher-ID neighbours to the lowest ID in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return join_lookup(edges, min_neighbours, "root").selectExpr(
        "node", "least(root, lowest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-ID neighbours to the lowest ID among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return join_lookup(edges, min_neighbours, "node").selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )


def _to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges with star graphs that preserve its connected components."""
    for batch in batches:
        nodes, endpoints = np.unique(
            np.stack(batch.columns).astype(np.int64), return_inverse=True
        )
        parent = np.arange(len(nodes))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        is_leaf = nodes != nodes[parent]
        yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent][is_leaf]})


def greedy_matching(
    edges: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    order: Order,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Compute a greedy matching: visit edges in ``order`` and select those with two unmatched endpoints.

    Edges that share no endpoint are selected immediately. The rest are sorted by connected component,
    split into bounded-size blocks and processed in parallel. An edge that depends on an earlier block
    is deferred, so a component needs at most one iteration per block it spans.
    """
    ranked = with_position(edges, order)
    endpoints = ranked.select(
        POSITION,
        struct(*left_keys).alias("left_end"),
        struct(*right_keys).alias("right_end"),
    )
    relabelled = materialize_as_table(_relabel_endpoints_by_first_edge(endpoints))
    # Endpoints are now labelled with edge positions, so linking each edge to both labels connects its component.
    stars = connected_components(
        relabelled.selectExpr(POSITION, "explode(array(left_end, right_end))")
    )
    components = stars.union(stars.selectExpr("root AS node", "root").distinct()).toDF(
        POSITION, "component"
    )
    conflicting = relabelled.join(components, POSITION).withColumnRenamed(
        POSITION, "rank"
    )
    conflicting = with_position(conflicting, ["component", "rank"])
    selected = _select_greedy_edges(
        conflicting.select(POSITION, "left_end", "right_end"), block_bits
    )
    rejected = conflicting.join(selected, POSITION, "left_anti").select(
        col("rank").alias(POSITION)
    )
    return ranked.join(rejected, POSITION, "left_anti").drop(POSITION)


def _select_greedy_edges(pending_edges: DataFrame, block_bits: int) -> DataFrame:
    """Return the positions of the edges selected by greedy matching."""
    selected_positions = []
    while True:
        pending_edges = materialize_as_table(
            _relabel_endpoints_by_first_edge(pending_edges)
        )
        blocks = pending_edges.groupBy(shiftright(POSITION, block_bits))
        selected = materialize(blocks.applyInArrow(_match_block, pending_edges.schema))
        selected_positions.append(selected.select(POSITION))
        for endpoint in ("left_end", "right_end"):
            pending_edges = pending_edges.join(
                selected.select(endpoint), endpoint, "left_anti"
            )
        pending_edges, n_pending = materialize_counted(pending_edges)
        if not n_pending:
            return union_all(selected_positions)


def _relabel_endpoints_by_first_edge(edges: DataFrame) -> DataFrame:
    """Relabel each endpoint with the position of its first pending edge, which also identifies its first block."""
    relabelled = edges
    for endpoint in ("left_end", "right_end"):
        first_edges = edges.groupBy(endpoint).agg(F.min(POSITION).alias("first_edge"))
        relabelled = (
            join_lookup(relabelled, first_edges, endpoint)
            .drop(endpoint)
            .withColumnRenamed("first_edge", endpoint)
        )
    return relabelled


def _match_block(block: pa.Table) -> pa.Table:
    """Return the edges in a block that are selected regardless of the results of earlier blocks."""
    block = block.sort_by(POSITION)
    block_start = block[POSITION][0].as_py()
    left_nodes, right_nodes = (
        block[endpoint].to_numpy().tolist() for endpoint in ("left_end", "right_end")
    )
    matched_left = set()
    matched_right = set()
    selected_indices = []
    deferred_left = {node for node in left_nodes if node < block_start}
    deferred_right = {node for node in right_nodes if node < block_start}
    for index, (left, right) in enumerate(zip(left_nodes, right_nodes, strict=True)):
        if left in matched_left or right in matched_right:
            continue
        if left in deferred_left or right in deferred_right:
            deferred_left.add(left)
            deferred_right.add(right)
        else:
            matched_left.add(left)
            matched_right.add(right)
            selected_indices.append(index)
    return block.take(np.array(selected_indices, np.int64))
