"""Tests for connected components and k-cores on graphs that need many iterations."""

from random import Random

import pytest

from reelrank.operators import graph
from reelrank.operators.graph import item_components, rating_components, find_k_core
from reelrank.storage.scratch import iterate
from tests.helpers import assert_rows_equal, create_df


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_converge_on_long_chains(spark, shuffled):
    items = list(range(-50, 250))
    if shuffled:
        Random(5).shuffle(items)
    chains = [items[:200], items[200:299], items[299:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (items[0], items[0])
    ]
    nodes = create_df(spark, zip(items), "item_id long")
    components = item_components(nodes, create_df(spark, edges, "a long, b long"))
    assert_rows_equal(
        components, [(item, min(chain)) for chain in chains for item in chain]
    )


def test_user_and_item_with_same_id_are_distinct_nodes(spark):
    ratings = create_df(
        spark, [(1, 2, 3.0, 0), (2, 1, 3.0, 0), (3, 1, 3.0, 0), (3, 7, 3.0, 0)]
    )
    assert_rows_equal(
        rating_components(ratings), [(1, 1, 2, 2), (7, 1, 2, 2), (2, 2, 1, 1)]
    )


@pytest.mark.parametrize("closes_ring", [True, False])
def test_k_core_pruning_cascades_along_chain(spark, closes_ring):
    chain_edges = [(user, item) for user in range(1, 6) for item in (user, user + 1)]
    cycle_edges = [(0, 0), (0, 1), (1, 0)] if closes_ring else []
    core = find_k_core(
        create_df(spark, [(*edge, 3.0, 0) for edge in 2 * (chain_edges + cycle_edges)]),
        2,
        2,
    )
    expected = [
        ("user", 0, 2, 2),
        ("user", 1, 2, 3),
        ("item", 0, 2, 2),
        ("item", 1, 2, 2),
    ]
    assert_rows_equal(core, expected if closes_ring else [])


def test_k_core_iterations_read_only_remaining_edges(spark, monkeypatch):
    edge_counts = []

    def iterate_with_counts(initial_df, step, has_converged):
        return iterate(
            initial_df,
            step,
            lambda df: edge_counts.append(df.count()) or has_converged(df),
        )

    monkeypatch.setattr(graph, "iterate", iterate_with_counts)
    chain_edges = [(user, item) for user in range(1, 14) for item in (user, user + 1)]
    leaf_edges = [(user, 0) for user in range(100, 600)]
    edges = [(0, 0), (0, 1), (1, 0), *chain_edges, *leaf_edges]
    core = find_k_core(create_df(spark, [(*edge, 3.0, 0) for edge in edges]), 2, 2)
    expected = [
        ("user", 0, 2, 2),
        ("user", 1, 2, 3),
        ("item", 0, 2, 502),
        ("item", 1, 2, 2),
    ]
    assert_rows_equal(core, expected)
    assert edge_counts == list(range(28, 2, -2))
