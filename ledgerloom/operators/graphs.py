"""Reachability, cycle detection and connected components over a `src, dst` edge table.

Each iteration is a join whose result is materialized in the shared scratch folder, which keeps
query plans short and limits recomputation after an executor failure to one iteration. Path doubling
is used where possible, so a chain of a thousand edges takes about ten iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ledgerloom.concurrency import run_in_background
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import materialize, materialize_and_count

# Path doubling continues only while the self-join stays within this many rows per edge, or is
# small in absolute terms. Dense graphs exceed the limit but have short paths anyway.
_DOUBLING_ROWS_PER_EDGE = 16
_DOUBLING_ROWS_FLOOR = 1_000_000
_MAX_UNION_PARTS = 16


def find_reachable_nodes(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return `source, node, hops` for each reachable node, where `hops` is the shortest distance.

    Each source reaches itself in 0 hops. `sources` must be distinct.
    """
    parts = [materialize(sources.selectExpr("source", "source AS node", "0 AS hops"))]
    depth = 1
    for stride, shortcuts in _iter_shortcut_edges(*materialize_and_count(edges)):
        # All paths shorter than `depth` are known, so only the last `stride` levels need expanding.
        visited = reduce(DataFrame.union, parts)
        frontier, frontier_size = materialize_and_count(
            visited.filter(f"hops >= {depth - stride}")
            .join(shortcuts.withColumnRenamed("src", "node"), "node")
            .groupBy("source", col("dst").alias("node"))
            .agg((F.min("hops") + stride).alias("hops"))
            .join(visited, ["source", "node"], "left_anti")
        )
        if not frontier_size:
            break
        parts = (
            [*parts, frontier]
            if len(parts) < _MAX_UNION_PARTS
            else [materialize(visited), frontier]
        )
        depth += stride
    return visited


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return `node, circle` for each node on a cycle; `circle` is its strongly connected component.

    Each node is labelled with its lowest-ranked descendant and ancestor. If they are the same node,
    it belongs to that node's component. An edge whose endpoints have different labels cannot be on
    a cycle and is removed. The search then repeats on the remaining edges. Ranks are hashes, so the
    subgraphs shrink geometrically regardless of the node IDs.
    """
    edges, edge_count = materialize_and_count(edges)
    components = [edges.selectExpr("src AS node", "src AS circle").limit(0)]
    while edge_count:
        labels = _propagate_min_labels(edges, edge_count)
        components.append(
            labels.filter("ahead = behind").selectExpr("node", "ahead.node AS circle")
        )
        unresolved = labels.filter("ahead != behind").selectExpr(
            "node", "struct(ahead, behind)"
        )
        edges, edge_count = materialize_and_count(
            edges.join(unresolved.toDF("src", "src_label"), "src")
            .join(unresolved.toDF("dst", "dst_label"), "dst")
            .filter("src_label = dst_label")
            .select("src", "dst")
        )
    return reduce(DataFrame.union, components)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, root` for each connected non-root node; `root` is its component's minimum node.

    Edges are undirected. Uses the alternating large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which never increases the edge
    count.
    """
    links = materialize(
        edges.filter("src != dst")
        .selectExpr("greatest(src, dst) AS node", "least(src, dst) AS root")
        .distinct()
    )
    while not _is_star_forest(links):
        min_neighbours = links.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("lowest")
        )
        large_star = materialize(
            lookup_join(links, min_neighbours, "root", "left")
            .selectExpr("node", "coalesce(lowest, root) AS root")
            .distinct()
        )
        min_neighbours = large_star.groupBy("node").agg(F.min("root").alias("lowest"))
        root_links = (
            lookup_join(large_star, min_neighbours, "node")
            .filter("root != lowest")
            .select("root", "lowest")
        )
        links = materialize(
            min_neighbours.union(root_links).toDF("node", "root").distinct()
        )
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("uses"), F.max("has_root").alias("has_root")
    )
    return degrees.filter("has_root AND uses > 1").isEmpty()


def _propagate_min_labels(edges: DataFrame, size: int) -> DataFrame:
    """Label each `node` with its lowest-ranked descendant (`ahead`) and ancestor (`behind`).

    Some nodes that cannot be on a cycle are omitted.
    """
    rank = "struct(xxhash64(other) AS rank, other AS node)"
    labels = materialize(
        _add_reverse_edges(edges)
        .groupBy("node", "forward")
        .agg(expr(f"min({rank}) AS label"))
    )
    for _, shortcuts in _iter_shortcut_edges(edges, size):
        messages = _add_reverse_edges(shortcuts).join(
            labels.selectExpr("node AS other", "forward", "label AS offer"),
            ["other", "forward"],
        )
        min_labels = messages.groupBy("node", "forward").agg(
            F.min("offer").alias("offer")
        )
        labels, updated_count = materialize_and_count(
            labels.join(min_labels, ["node", "forward"], "left").selectExpr(
                "node",
                "forward",
                "least(label, offer) AS label",
                "offer < label AS improved",
                "offer IS NOT NULL AS can_leap",
            ),
            where="improved",
        )
        if not updated_count:
            break
    # A node on a cycle starts and ends walks of every length, so prune those with no shortcut edge.
    return (
        labels.filter("can_leap")
        .groupBy("node")
        .agg(
            expr("min(label) FILTER (WHERE forward) AS ahead"),
            expr("min(label) FILTER (WHERE NOT forward) AS behind"),
        )
    )


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (node, other, forward)"
    )


def _iter_shortcut_edges(
    edges: DataFrame, size: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield `(stride, shortcuts)` indefinitely, linking the endpoints of all `stride`-edge walks.

    The next table is computed in the background while the caller uses the current one.
    """
    budget = max(_DOUBLING_ROWS_FLOOR, _DOUBLING_ROWS_PER_EDGE * size)
    stride, shortcuts = 1, edges
    while True:
        future = run_in_background(
            edges.sparkSession, partial(_doubled, shortcuts, budget)
        )
        try:
            yield stride, shortcuts
        finally:
            doubled = future.result()
        if doubled is None:
            break
        stride, shortcuts = 2 * stride, doubled
    while True:
        yield stride, shortcuts


def _doubled(leaps: DataFrame, budget: int) -> DataFrame | None:
    """Self-join shortcut edges to double their stride.

    Return None if the join would produce more than `budget` rows.
    """
    walk_counts = (
        _add_reverse_edges(leaps)
        .groupBy("node")
        .agg(expr("double(count_if(forward)) * count_if(NOT forward) AS walks"))
    )
    if (walk_counts.agg(F.sum("walks")).first()[0] or 0) > budget:
        return None
    left = leaps.selectExpr("src", "dst AS via")
    right = leaps.selectExpr("src AS via", "dst")
    return materialize(left.join(right, "via").select("src", "dst").distinct())
