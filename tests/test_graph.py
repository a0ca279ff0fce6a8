"""Tests for connected components and greedy matching, using many small batches and blocks."""

import random

import pytest

from parcelwatt.operators import graph
from parcelwatt.operators.graph import connected_components, greedy_matching
from tests.support import make_df, tuples

EDGES_SCHEMA = "a bigint, b bigint"


def assert_size_estimate_is_bounded(df):
    """Assert that the plan's size estimate is bounded; growth on each pass would stall planning after many passes."""
    assert (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length()
        < 1000
    )


def test_connected_components_of_long_chains_and_stars(
    spark, like_a_cluster, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    ids = random.Random(3).sample(range(-(10**12), 10**12), 1500)
    chain = ids[:600]
    sorted_chain = sorted(ids[600:900])
    star = ids[900:1400]
    pairs = ids[1400:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *zip(sorted_chain, sorted_chain[1:], strict=False),
        *[(star[0], node) for node in star],
        *zip(pairs[::2], pairs[1::2], strict=True),
    ]
    components = [chain, sorted_chain, star, *zip(pairs[::2], pairs[1::2], strict=True)]
    expected = [(node, min(c)) for c in components for node in c if node != min(c)]
    roots_df = connected_components(make_df(spark, EDGES_SCHEMA, edges * 2))
    assert sorted(tuples(roots_df)) == sorted(expected)
    assert_size_estimate_is_bounded(roots_df)


def reference_greedy_matching(edges):
    matched_nodes, matched_edges = set(), []
    for rank, a, b in sorted(edges):
        if not matched_nodes & {("left", a), ("right", b)}:
            matched_nodes |= {("left", a), ("right", b)}
            matched_edges.append((rank, a, b))
    return matched_edges


RNG = random.Random(4)
GRAPHS = {
    "each edge waits on the one before": [
        (n, n // 2, (n + 1) // 2) for n in range(200)
    ],
    "random with a hub": [
        (RNG.randrange(50), RNG.randrange(90) * (n % 3 > 0), RNG.randrange(90))
        for n in range(300)
    ],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_greedy_matching_equals_sequential_reference(spark, name):
    edges_df = make_df(spark, f"rank int, {EDGES_SCHEMA}", GRAPHS[name])
    matched_df = greedy_matching(
        edges_df, ["a"], ["b"], ["rank", "a", "b"], block_bits=5
    )
    assert sorted(tuples(matched_df)) == reference_greedy_matching(GRAPHS[name])
    assert_size_estimate_is_bounded(matched_df)


def test_short_chains_spanning_all_blocks_converge_within_two_passes(
    spark, monkeypatch
):
    edges = [
        (n, 100 * chain + n // 2, 100 * chain + (n + 1) // 2)
        for chain in range(40)
        for n in range(chain % 14)
    ]
    passes = []
    original_materialize = graph.materialize_counted
    monkeypatch.setattr(
        graph,
        "materialize_counted",
        lambda df: passes.append(1) or original_materialize(df),
    )
    matched_df = greedy_matching(
        make_df(spark, f"rank int, {EDGES_SCHEMA}", edges),
        ["a"],
        ["b"],
        ["rank", "a"],
        block_bits=4,
    )
    assert sorted(tuples(matched_df)) == reference_greedy_matching(edges)
    assert len(passes) <= 2


def test_empty_graph_returns_no_rows(spark):
    empty_df = make_df(spark, EDGES_SCHEMA, [])
    assert connected_components(empty_df).count() == 0
    assert greedy_matching(empty_df, ["a"], ["b"], ["a"]).count() == 0
