"""Count links within dense clusters of near-duplicate vectors without a pairwise search.

A dense cluster pushes its shards over the block size, so each oversized shard is sampled to find
cluster centroids. The vectors within half the angular threshold of a centroid form a ball, and by
the triangle inequality every pair of them is linked. Sampling only determines which comparisons
are skipped; it never changes the resulting links.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundgauge.functions.sql import exprs
from fundgauge.llm.frames import arrow_schema, materialize, uniform
from fundgauge.llm.vectors import chunks, to_unit_matrix
from fundgauge.operators.skew import skew_aware_join

NO_BALL = -1
SAMPLE_PER_SHARD = 1024
# Minimum number of sampled vectors averaged to compute a centroid.
MIN_SAMPLED_MEMBERS = 8

_CENTRES_SCHEMA = "shard long, centre array<double>"


def assign_balls(
    nodes: DataFrame, shards: DataFrame, min_cosine: float, block_size: int
) -> DataFrame:
    """Add a ``ball`` column with the largest ball that contains each node across its ``shards``.

    Nodes with a negative id are probes, which require an explicit search and are never assigned.
    """
    shards = shards.filter("node >= 0")
    oversized_shards = materialize(
        shards.groupBy("shard").count().filter(f"count > {block_size}")
    )
    unassigned_nodes = nodes.selectExpr("*", f"{NO_BALL}L AS ball")
    if oversized_shards.isEmpty():
        return unassigned_nodes
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-12
    members = skew_aware_join(shards, oversized_shards, ["shard"]).join(
        nodes.select("node", "vector"), "node"
    )
    centroids = materialize(
        _find_ball_centres(members, min_cosine, half_angle_cosine, block_size // 2)
    )
    if centroids.isEmpty():
        return unassigned_nodes

    def filter_within_radius(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunk in chunks(batches):
            cosines = (to_unit_matrix(chunk) * to_unit_matrix(chunk, "centre")).sum(
                axis=1
            )
            yield from chunk.select(["node", "ball"]).filter(
                cosines >= half_angle_cosine
            ).to_batches()

    memberships = materialize(
        skew_aware_join(members, centroids, ["shard"]).mapInArrow(
            filter_within_radius, "node long, ball long"
        )
    )
    largest_balls = (
        skew_aware_join(
            memberships, materialize(memberships.groupBy("ball").count()), ["ball"]
        )
        .groupBy("node")
        .agg(*exprs("max(struct(count, ball)).ball AS ball"))
    )
    ball_expr = f"coalesce(ball, {NO_BALL}) AS ball"
    return materialize(
        nodes.join(largest_balls, "node", "left").selectExpr(*nodes.columns, ball_expr)
    )


def link_within_balls(nodes: DataFrame) -> DataFrame:
    """Count each node's links within its ball as ``node, linked_nodes, linked_rows, root``."""
    members = nodes.filter(f"ball != {NO_BALL}").select("ball", "node", "copies")
    ball_aggs = exprs("count(*) AS nodes", "sum(copies) AS rows", "min(node) AS root")
    return skew_aware_join(
        members, materialize(members.groupBy("ball").agg(*ball_aggs)), ["ball"]
    ).selectExpr(
        "node", "nodes - 1 AS linked_nodes", "rows - copies AS linked_rows", "root"
    )


def _find_ball_centres(
    members: DataFrame, min_cosine: float, half_angle_cosine: float, min_members: int
) -> DataFrame:
    """Return ``shard, centre, ball`` for balls estimated to hold ``min_members`` or more nodes."""
    output_schema = arrow_schema(_CENTRES_SCHEMA)

    def find_centroids(sample: pa.Table) -> pa.Table:
        vectors = to_unit_matrix(sample.sort_by("node"))
        centroids = []
        min_samples = max(
            MIN_SAMPLED_MEMBERS, len(sample) * min_members / sample["count"][0].as_py()
        )
        adjacency = vectors @ vectors.T >= min_cosine
        while (
            cluster_mask := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= min_samples:
            centroid = vectors[cluster_mask].mean(axis=0)
            if (
                vectors[cluster_mask] @ centroid
                >= half_angle_cosine * np.linalg.norm(centroid)
            ).sum() >= min_samples:
                centroids.append(
                    {"shard": sample["shard"][0].as_py(), "centre": centroid}
                )
            adjacency[cluster_mask] = adjacency[:, cluster_mask] = False
        return pa.Table.from_pylist(centroids, output_schema)

    return (
        members.filter(f"{uniform('node', 'shard')} * count < {SAMPLE_PER_SHARD}")
        .groupBy("shard")
        .applyInArrow(find_centroids, _CENTRES_SCHEMA)
        .selectExpr("*", "monotonically_increasing_id() AS ball")
    )
