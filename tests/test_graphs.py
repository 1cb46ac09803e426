import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from ledgerloom.operators import graphs
from ledgerloom.operators.graphs import (
    find_connected_components,
    find_cycles,
    find_reachable_nodes,
)
from ledgerloom.operators.pairs import find_frequent_pairs
from tests.support import make_df, rows

pytestmark = pytest.mark.usefixtures("spark")


def compute_reference_distances(edges, source):
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            dst for node in frontier for dst in successors[node]
        } - distances.keys()
        hops += 1
    return distances


def generate_edges(seed):
    """Generate random edges plus a long path, a long cycle, chained cycles and a self-loop."""
    rng = random.Random(seed)
    path = rng.sample(range(100, 200), 100)
    cycle = rng.sample(range(200, 240), 40)
    edges = {(rng.randrange(30), rng.randrange(30)) for _ in range(40)}
    edges |= {
        *pairwise(path),
        *pairwise(cycle + cycle[:1]),
        (path[-1], 200),
        (300, 300),
    }
    for node in range(400, 412, 2):
        edges |= {(node, node + 1), (node + 1, node), (node, node + 2)}
    return sorted(edges)


def test_reachable_finds_shortest_paths():
    edges = generate_edges(0)
    sources = [*range(0, 420, 7), 999]
    actual = find_reachable_nodes(
        make_df("src int, dst int", *edges), make_df("source int", *zip(sources))
    )
    assert rows(actual) == sorted(
        (s, *node_hops)
        for s in sources
        for node_hops in compute_reference_distances(edges, s).items()
    )


def test_reachable_falls_back_to_bfs_when_path_doubling_exceeds_row_limit(monkeypatch):
    monkeypatch.setattr(graphs, "_DOUBLING_ROWS_FLOOR", 0)
    monkeypatch.setattr(graphs, "_DOUBLING_ROWS_PER_EDGE", 2)
    monkeypatch.setattr(graphs, "_MAX_UNION_PARTS", 3)
    hub_edges = [(n, 0) for n in range(100, 120)] + [(2, n) for n in range(200, 220)]
    edges = [*hub_edges, *pairwise(range(10))]
    actual = find_reachable_nodes(
        make_df("src int, dst int", *edges), make_df("source int", (100,))
    )
    assert dict(rows(actual, "node", "hops")) == compute_reference_distances(edges, 100)


def test_cycles_match_strongly_connected_components():
    edges = generate_edges(1)
    reachable = {
        node: compute_reference_distances(edges, node)
        for edge in edges
        for node in edge
    }
    cycle_nodes = {src for src, dst in edges if src in reachable[dst]}
    expected = {
        frozenset(n for n in reachable[node] if node in reachable[n])
        for node in cycle_nodes
    }

    nodes_by_cycle = defaultdict(list)
    for node, cycle_id in rows(find_cycles(make_df("src int, dst int", *edges))):
        nodes_by_cycle[cycle_id].append(node)
    assert sorted(nodes_by_cycle.values()) == sorted(map(sorted, expected))


def test_connected_components_use_minimum_node_as_root():
    edges = generate_edges(2)
    undirected = edges + [edge[::-1] for edge in edges]
    roots = {
        node: min(compute_reference_distances(undirected, node))
        for edge in edges
        for node in edge
    }
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        rows(find_connected_components(make_df("src int, dst int", *edges))) == expected
    )


@pytest.mark.parametrize(("support", "block_items"), [(3, 256), (3, 4), (1, 4)])
def test_frequent_pairs_match_brute_force_counts(support, block_items):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 4, 5, 12, 35])) for _ in range(40)
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= support
    ]

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = find_frequent_pairs(
        make_df("basket int, item int", *basket_items), support, block_items
    )
    assert rows(actual) == sorted(expected)


def test_oversized_baskets_are_probed_without_pair_expansion(spark):
    items = spark.range(200_000).withColumnRenamed("id", "item")
    basket_items = items.selectExpr(
        "explode(array(-1, -2, item DIV 2)) AS basket", "item"
    )
    actual = find_frequent_pairs(basket_items, support=3)
    assert rows(
        actual.selectExpr("count(*)", "max(item_b - item_a)", "min(pair_baskets)")
    ) == [(100_000, 1, 3)]
