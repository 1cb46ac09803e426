"""Near-duplicate detection: MinHash LSH candidates, a bit-count prefilter, then exact verification.

Identical texts are first collapsed into one node. Nodes in the same LSH bucket are compared with a
single pivot instead of pairwise, which connects a component of any size in linear time. In buckets
that still span several components, nodes outside the largest one are then compared with all other
nodes. Both steps run in bounded-size tiles that emit only the few edges needed to merge components,
not every pair. No bucket is capped, and the result matches an all-pairs comparison in each bucket.

Skewed buckets that would need many tiles are pruned first, without losing any edges. Texts that
share only boilerplate are removed, and extra pivots merge large components the first one missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from ledgerloom.llm.corpus import (
    select_kept_rows,
    map_texts,
    text_key,
    sanitized_text,
    join_dedup_decisions,
)
from ledgerloom.llm.minhash import SKETCH_SCHEMA, MinHash
from ledgerloom.operators.graphs import find_connected_components
from ledgerloom.operators.joins import lookup_join
from ledgerloom.session import use_eager_shuffle_cleanup
from ledgerloom.sources.scratch import materialize, materialize_and_count

# When sizing tiles, a long text counts as one row per this many shingles.
_SHINGLES_PER_ROW = 1000
_EDGES_PER_TASK = 1_000_000


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_rows: int = 512
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept, text_key` for every row of `docs`.

    `component_id` is the smallest `doc_id` in the connected component, with nulls last. Exactly one
    row with that id is marked `kept` per component, even if the row is duplicated. Texts are not
    truncated. A null or blank text has no shingles and forms its own component. Other columns are
    ignored, and empty input returns an empty result. `tile_rows` does not affect the result.
    """
    texts = docs.select("doc_id", sanitized_text())
    keyed = texts.select("*", text_key(), unhex(sha2("text", 256)).alias("digest"))
    sketches = map_texts(
        keyed, minhash.sketch, SKETCH_SCHEMA, ["doc_id", "text_key", "digest"]
    )
    rows = materialize(sketches.withColumn("row_no", monotonically_increasing_id()))

    duplicate_rank = row_number().over(
        Window.partitionBy("digest").orderBy(_canonical_sort_key())
    )
    deduplicated = (
        rows.filter("n_shingles > 0")
        .withColumn("place", duplicate_rank)
        .filter("place = 1")
    )
    with use_eager_shuffle_cleanup(docs.sparkSession):
        nodes = materialize(
            deduplicated.select(*sketches.columns, col("row_no").alias("node"))
        )
        members = materialize(_find_bucket_collisions(nodes))
        candidates = nodes.drop("buckets").join(
            members.select("node").distinct(), "node", "left_semi"
        )
        details = join_dedup_decisions(texts, candidates).select(
            "node", "n_shingles", "signature", "row.text"
        )
        components = _BucketClusterer(minhash, materialize(details), tile_rows).groups(
            members
        )
    return _assign_components(rows, nodes, components)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, each at most once and with all columns."""
    return select_kept_rows(docs, find_near_duplicates(docs, minhash))


@dataclass(frozen=True)
class _BucketClusterer:
    """Clusters LSH bucket members into components. `details` holds each node's sketch and text."""

    minhash: MinHash
    details: DataFrame
    tile_rows: int

    def groups(self, members: DataFrame) -> DataFrame:
        """Return `node, root` for the connected nodes in `members`, excluding the roots."""
        components = _find_connected_components(
            self._links(self._around_pivots(members))
        )
        # The pivot pass has already compared the only pair in a two-node bucket.
        members, skew_count = self._unsettled(members.filter("nodes > 2"), components)
        if skew_count:
            members, skew_count = self._unsettled(
                self._without_loners(members), components
            )
        while previous_count := skew_count:
            components = _merged(
                components, self._links(self._around_pivots(members.filter("crowded")))
            )
            members, skew_count = self._unsettled(
                members, components, seed=previous_count
            )
            if skew_count > 0.9 * previous_count:
                break
        return _merged(components, self._links(self._outsiders_against_all(members)))

    def _links(self, tiles: DataFrame) -> DataFrame:
        minhash = self.minhash
        return (
            lookup_join(tiles, self.details.drop("n_shingles"), "node")
            .groupBy("bucket", "tile")
            .applyInArrow(lambda tile: minhash.links(tile), "src long, dst long")
        )

    def _around_pivots(self, members: DataFrame) -> DataFrame:
        """Build tiles that each compare a pivot with a subset of the nodes in its buckets."""
        # Round up to a power of two so similar-sized buckets put a node in the same tile, only once.
        num_tiles_expr = (
            f"shiftleft(1L, int(ceil(log2(greatest(size / {self.tile_rows}, 1)))))"
        )
        return (
            members.filter("node != pivot")
            .selectExpr(
                "pivot AS bucket",
                f"pmod(xxhash64(node), {num_tiles_expr}) AS tile",
                "stack(2, node, true, pivot, false) AS (node, asks)",
            )
            .distinct()
            .selectExpr("*", "NOT asks AS answers", "node AS root")
        )

    def _outsiders_against_all(self, members: DataFrame) -> DataFrame:
        """Build a tile grid per bucket to compare nodes outside its largest component with all nodes.

        The probe side (`asks`) is replicated across a row, and all nodes (`answers`) down a column.
        """
        return (
            members.selectExpr(
                "*",
                f"ceil(outsiders / {self.tile_rows}) AS height",
                f"ceil(size / {self.tile_rows}) AS width",
                "IF(root = main, NULL, pmod(xxhash64(node), height)) AS y",
                "pmod(hash(node), width) AS x",
            )
            .selectExpr(
                "*",
                """explode(array_union(sequence(x, height * width - 1, width),
                    nvl(sequence(y * width, y * width + width - 1), array()))) AS tile""",
            )
            .selectExpr(
                *("bucket", "tile", "node", "root"),
                "tile DIV width <=> y AS asks",
                "tile % width = x AS answers",
            )
        )

    def _unsettled(
        self, members: DataFrame, components: DataFrame, seed: int = 0
    ) -> tuple[DataFrame, int]:
        """Return the members of multi-component buckets and the outsider count in skewed buckets.

        An outsider is a node outside its bucket's largest component (`main`). Skewed buckets are
        flagged as `crowded`, and each bucket gets a new random `pivot`.
        """
        labelled = _with_root(
            members.select("bucket", "node", "weight"), components, "node", "root"
        )
        sampling_key = xxhash64(lit(seed), "node")
        component_stats = labelled.groupBy("bucket", "root").agg(
            F.sum("weight").alias("size"), min_by("node", sampling_key).alias("node")
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            F.sum("size").alias("size"),
            (F.sum("size") - F.max("size")).alias("outsiders"),
            F.max(struct("size", "root"))["root"].alias("main"),
            min_by("node", sampling_key).alias("pivot"),
        )
        unresolved = lookup_join(
            labelled, bucket_stats.filter("outsiders > 0"), "bucket"
        )
        flagged = unresolved.withColumn(
            "crowded", col("outsiders") > 2 * self.tile_rows
        )
        return materialize_and_count(flagged, where="crowded AND root != main")

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune nodes from skewed buckets if they have too many unique shingles to match another."""
        minhash = self.minhash

        def compute_shingles(texts: pa.Array) -> list[pa.Array]:
            hashes, offsets = minhash.shingles(texts)
            return [pa.LargeListArray.from_arrays(offsets, hashes.view("int64"))]

        skewed_details = self.details.join(
            members.filter("crowded"), "node", "left_semi"
        )
        isolated_nodes = (
            map_texts(
                skewed_details,
                compute_shingles,
                "shingles array<long>",
                ["node", "n_shingles"],
            )
            .select("node", "n_shingles", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(
                count("*").alias("uses"),
                *(F.min(c).alias(c) for c in ("node", "n_shingles")),
            )
            .filter("uses = 1")
            .groupBy("node", "n_shingles")
            .count()
            .filter(f"100 * (n_shingles - count) < {minhash.percent} * n_shingles")
        )
        remaining_members = members.filter("crowded").join(
            isolated_nodes, "node", "left_anti"
        )
        return members.filter("NOT crowded").unionByName(remaining_members)


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return `bucket, node, weight` for multi-node buckets, plus their `nodes, size, pivot`."""
    weight = ceil(col("n_shingles") / _SHINGLES_PER_ROW).alias("weight")
    members = nodes.select("node", weight, explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("nodes"),
        F.sum("weight").alias("size"),
        F.min("node").alias("pivot"),
    )
    return lookup_join(members, bucket_stats.filter("nodes > 1"), "bucket")


def _with_root(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set `output_col` to the component root of the node in `node_col`."""
    joined = lookup_join(df, components.toDF(node_col, "_root"), node_col, "left")
    return joined.withColumn(output_col, coalesce("_root", node_col)).drop("_root")


def _merged(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the `components` connected by `edges`, searching only the edges between their roots."""
    edges, edge_count = materialize_and_count(edges)
    if not edge_count:
        return components
    for endpoint in ("src", "dst"):
        edges = _with_root(edges, components, endpoint, endpoint)
    root_mapping = _find_connected_components(edges)
    relabelled = _with_root(components, root_mapping, "root", "root")
    return materialize(root_mapping.unionByName(relabelled))


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Run `find_connected_components` after reducing each partition's edges to star graphs."""
    edges, edge_count = materialize_and_count(edges.select("src", "dst"))
    coalesced = edges.coalesce(edge_count // _EDGES_PER_TASK + 1)
    return find_connected_components(
        coalesced.mapInArrow(_to_star_edges, "src long, dst long")
    )


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.empty((2, 0), np.int64), *(batch.columns for batch in batches)]
    )
    nodes, endpoints = np.unique_inverse(edges)
    parent = np.arange(len(nodes))
    while np.diff(roots := parent[endpoints], axis=0).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    yield pa.record_batch({"src": nodes, "dst": nodes[parent]})


def _assign_components(
    rows: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    labelled = _with_root(nodes, components, "node", "root")
    canonical_by_root = labelled.groupBy("root").agg(
        F.min(_canonical_sort_key("node")).alias("leader")
    )
    canonical_by_digest = lookup_join(labelled, canonical_by_root, "root").select(
        "digest", "leader"
    )
    return lookup_join(rows, canonical_by_digest, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "coalesce(leader.node = row_no, true) AS kept",
        "text_key",
    )


def _canonical_sort_key(tiebreaker_col: str = "row_no") -> Column:
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", "text_key", tiebreaker_col
    )
