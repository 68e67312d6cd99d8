from random import Random

import numpy as np
import pytest

from fleetgauge.operators.topology import (
    build_graph,
    find_connected_components,
    compute_degrees,
    compute_page_rank,
)
from tests.builders import make_host, trigger
from tests.comparison import collect_sorted_tuples


@pytest.fixture
def graph_of(export_of):
    def build(host_count: int, *hyperedges):
        export = export_of(
            api_hosts=[make_host(hostid) for hostid in range(host_count)],
            api_triggers=[
                trigger(triggerid, *hostids)
                for triggerid, hostids in enumerate(hyperedges)
            ],
        )
        return build_graph(export.hosts(), export.triggers())

    return build


def test_long_chain_forms_one_connected_component(graph_of):
    shuffled_host_ids = Random(4).sample(range(2_000), 2_000)
    components_df = find_connected_components(
        graph_of(2_001, *zip(shuffled_host_ids, shuffled_host_ids[1:]))
    )
    assert collect_sorted_tuples(
        components_df.groupBy("group_id", "group_size").count()
    ) == [(0, 2_000, 2_000), (2_000, 1, 1)]


def test_large_hyperedges_are_not_expanded_into_pairwise_edges(graph_of):
    graph = graph_of(10_000, range(6_000), range(5_000, 10_000), (0, 1), (0, 9_999))
    assert (graph.links.count(), graph.wide.reach.count()) == (4, 3)
    degree_counts = collect_sorted_tuples(
        compute_degrees(graph).groupBy("links").count()
    )
    assert degree_counts == [
        (4_999, 3_999),
        (5_000, 1),
        (5_999, 4_999),
        (6_000, 1),
        (9_999, 1_000),
    ]


def test_page_rank_aggregates_overlapping_large_hyperedges_with_bitmaps(graph_of):
    hyperedges = [
        Random(seed).sample(range(500), 250 if seed < 4 else 40) for seed in range(14)
    ]
    adjacency = np.zeros((500, 500), bool)
    for hyperedge in hyperedges:
        adjacency[np.ix_(hyperedge, hyperedge)] = True
    np.fill_diagonal(adjacency, False)
    degrees = adjacency.sum(axis=1)
    scores = np.full(500, 1 / 500)
    for _ in range(2):
        scores = 0.15 / 500 + 0.85 * (
            adjacency @ (scores / np.maximum(degrees, 1))
            + scores[degrees == 0].sum() / 500
        )

    graph = graph_of(500, *hyperedges)
    _, actual_degrees, actual_scores = zip(
        *collect_sorted_tuples(compute_page_rank(graph, iterations=2))
    )
    assert list(actual_degrees) == degrees.tolist() and np.allclose(
        actual_scores, scores, rtol=1e-12
    )
    assert graph.wide.reach.count() < degrees.sum() / 100


def test_star_graph_hub_ranks_highest_and_scores_sum_to_one(graph_of):
    scores = dict(
        collect_sorted_tuples(
            compute_page_rank(graph_of(7, *((0, leaf) for leaf in range(1, 5)))),
            "hostid",
            "score",
        )
    )
    assert scores[0] > scores[1] > scores[6] > 0
    assert sum(scores.values()) == pytest.approx(1)
