"""Near-duplicate vectors by a robust-pruned graph over overlapping cluster shards.

Every vector descends a tree of k-means centroids and joins its nearest few shards. Each shard
builds a graph, a vector's adjacency lists are united, and every vector then searches its shards'
part of that graph. A shard that is too large for one task is cut into blocks, and its vectors
search every one of them. What they find is verified in double precision. Those with a link then
meet again, knowing where each found any, so a link is counted once and pairs never become rows.

A huge crowd of near copies would make that quadratic, so :mod:`crowds` only counts its links.
:mod:`recall_audit` measures what the search finds.

Vectors are stored once and travel in the precision they came in. A task scales them to length 1 in
double precision, and a vector is copied for its shards only on the way into their tasks.
"""

import logging
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from fundgauge.functions.sql import exprs, over
from fundgauge.llm.crowds import NO_BALL, link_within_balls, assign_balls
from fundgauge.llm.frames import (
    arrow_schema,
    to_list_array,
    scratch_tables,
    materialize,
    uniform,
)
from fundgauge.llm.proximity_graph import (
    ProximityGraph,
    fit_centroids,
    nearest_neighbours,
    robust_edges,
)
from fundgauge.llm.recall_audit import prepare_audit
from fundgauge.llm.vectors import DIGEST, to_unit_matrix
from fundgauge.operators.components import find_connected_components
from fundgauge.operators.skew import skew_aware_join
from fundgauge.session import get_shuffle_partitions

log = logging.getLogger(__name__)

# The search goes on through points that are this much less similar than a link must be.
RANGE_SLACK = 0.03


class IndexSettings(NamedTuple):
    """The shape of the index and of its audit. Every vector is indexed and searched.

    The audit compares ``audit_sample`` vectors with all others, and plants ``audit_probes``.
    """

    overlap: int = 3
    shard_size: int = 1024
    block_size: int = 2048
    degree: int = 16
    alpha: float = 1.2
    beam: int = 8
    fan_out: int = 512
    sample_per_centroid: int = 32
    audit_sample: int = 2_048
    min_recall: float = 0.98
    audit_probes: int = 1_024


class LinkResult(NamedTuple):
    """Each vector's links and component, and the shares of true and of planted links found."""

    vectors: DataFrame
    recall: float
    planted_recall: float


DEFAULT_SETTINGS = IndexSettings()


def link_embeddings(
    embeddings: DataFrame,
    cosine: float = 0.95,
    settings: IndexSettings = DEFAULT_SETTINGS,
) -> LinkResult:
    """``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding``.

    No link is made below ``cosine``. While the audit finds a recall under ``settings.min_recall``,
    for true or for planted links, the search is repeated with twice the overlap and beam. After
    four attempts a ``RuntimeError`` is raised.

    A vector that is null, empty or zero, or has a null or non-finite component, links with nothing,
    and neither do vectors of different lengths. A repeated row is another vector. A null id names
    a component only if that has no other id. Other columns are ignored, and an empty table gives
    no rows.
    """
    rows = _prepare_vectors(embeddings)
    with scratch_tables(embeddings.sparkSession) as keep:
        # Equal vectors are one node, however many they are.
        nodes = materialize(
            rows.filter("vector IS NOT NULL")
            .groupBy("digest")
            .agg(
                *exprs(
                    "first(vector) AS vector",
                    "count(*) AS copies",
                    "min(vec_id) AS first_id",
                )
            )
            .selectExpr("*", "monotonically_increasing_id() AS node")
        )
        audit = prepare_audit(
            nodes, cosine, settings.audit_sample, settings.audit_probes
        )
        for _ in range(4):
            found = _find_links(nodes.unionByName(audit.probes), cosine, settings)
            recalls = audit.recalls(found)
            log.info("The recall is %.4f, and %.4f for planted links", *recalls)
            if min(recalls) >= settings.min_recall:
                return LinkResult(
                    keep(
                        _build_vector_results(
                            materialize(rows.drop("vector")), nodes, found
                        )
                    ),
                    *recalls,
                )
            settings = settings._replace(
                overlap=2 * settings.overlap, beam=2 * settings.beam
            )
    raise RuntimeError(f"The graph search reached a recall of only {min(recalls):.3f}")


def _find_links(nodes: DataFrame, cosine: float, settings: IndexSettings) -> DataFrame:
    """``node, linked_nodes, linked_rows, root``, in rows that add up to each node's links."""
    shards = _shards(nodes, cosine, settings)
    nodes = assign_balls(nodes, shards, cosine, settings.block_size)
    places = _places(nodes, shards, settings.block_size)
    hits = _search(_build_graph_index(nodes, places, settings), cosine, settings)
    return materialize(_link_hits(hits, nodes, cosine)).unionByName(
        link_within_balls(nodes)
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector, digest``, with a null vector where there is no direction to compare."""
    single = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    values = f"CAST(embedding AS array<{'float' if single else 'double'}>) AS values"
    # NaN sorts above infinity, so it is the largest wherever it occurs.
    largest = "greatest(array_max(values), -array_min(values)) AS largest"
    usable = (
        "forall(values, x -> x IS NOT NULL) AND largest > 0 AND largest < double('inf')"
    )
    return (
        embeddings.selectExpr("bigint(vec_id) AS vec_id", values)
        .selectExpr("*", largest)
        .selectExpr("vec_id", f"if({usable}, values, NULL) AS vector")
        .selectExpr("*", DIGEST)
    )


def _shards(nodes: DataFrame, cosine: float, settings: IndexSettings) -> DataFrame:
    """``node, shard`` for the nearest leaves of a k-means tree, descended along several paths."""
    leaves = max(2, DEFAULT_SETTINGS.overlap * nodes.count() / settings.shard_size)
    levels = math.ceil(math.log(leaves, settings.fan_out))
    children = math.ceil(leaves ** (1 / levels))
    sampled = children * settings.sample_per_centroid

    def fit(sample: pa.Table) -> pa.Table:
        centres = fit_centroids(
            to_unit_matrix(sample.sort_by("lot")), children, 2 * cosine**2 - 1
        )
        return sample.select(["shard", "parts"])[:1].append_column(
            "centres", [[centres.tobytes()]]
        )

    def descend(rows: pa.Table, parent: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({})
        points = to_unit_matrix(rows)
        centres = np.frombuffer(parent["centres"][0].as_py()).reshape(
            -1, points.shape[1]
        )
        best = nearest_neighbours(points, centres, settings.overlap)
        closeness = np.einsum("pd,pcd->pc", points, centres[best])
        rows = rows.select(["node", "shard"]).take(
            np.arange(len(rows)).repeat(best.shape[1])
        )
        rows = rows.append_column("child", [best.ravel()])
        return rows.append_column("closeness", [closeness.ravel()])

    vectors = nodes.select("node", "vector")
    rows = vectors.selectExpr("*", "bigint(size(vector)) AS shard")
    for _ in range(levels):
        rows = rows.selectExpr("*", f"{uniform('vector', 'shard')} AS lot")
        sizes = rows.groupBy("shard").agg(
            *exprs(
                f"greatest(min(lot), {sampled} / count(*)) AS share",
                f"ceil(count(*) / {settings.block_size}) AS parts",
            )
        )
        rows = skew_aware_join(rows, materialize(sizes), ["shard"])
        parents = materialize(
            rows.filter("lot <= share")
            .groupBy("shard")
            .applyInArrow(fit, "shard long, parts long, centres binary")
        ).selectExpr("shard", "explode(sequence(0, parts - 1)) AS part", "centres")
        placed = materialize(
            rows.selectExpr(
                "shard", "pmod(xxhash64(node), parts) AS part", "node", "vector"
            )
            .groupBy("shard", "part")
            .cogroup(parents.groupBy("shard", "part"))
            .applyInArrow(
                descend, "node long, shard long, child long, closeness double"
            )
            .selectExpr("node", "xxhash64(shard, child) AS shard", "closeness")
            .selectExpr(
                "*",
                f"row_number() {over(['node'], ['closeness DESC', 'shard'])} AS place",
            )
            .filter(f"place <= {settings.overlap}")
            .select("node", "shard")
        )
        rows = placed.join(vectors, "node")
    return placed


def _places(nodes: DataFrame, shards: DataFrame, block_size: int) -> DataFrame:
    """``node, places``: for each ``shard`` of a node, its ``block`` among the ``blocks`` there.

    A ball has blocks of its own, ``own_blocks`` in a row from ``first_block``.
    """
    placed = shards.join(nodes.select("node", "ball", "digest"), "node")
    layout = (
        placed.groupBy("shard", "ball")
        .agg(*exprs(f"ceil(count(*) / {block_size}) AS own_blocks"))
        .selectExpr(
            "*",
            f"sum(own_blocks) {over(['shard'], ['ball'])} - own_blocks AS first_block",
            f"sum(own_blocks) {over(['shard'])} AS blocks",
        )
    )
    block = "first_block + pmod(digest.low, own_blocks) AS block"
    places = f"collect_list(struct(shard, {block}, blocks, first_block, own_blocks)) AS places"
    placed = skew_aware_join(placed, materialize(layout), ["shard", "ball"])
    return materialize(placed.groupBy("node").agg(*exprs(places)))


def _repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` over all partitions, since few bytes mean much work here."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys).groupBy(
        *keys
    )


def _build_graph_index(
    nodes: DataFrame, places: DataFrame, settings: IndexSettings
) -> DataFrame:
    """Each node in each of its places, with ``neighbours``: its adjacency lists there, united."""

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        sources, targets = robust_edges(
            to_unit_matrix(block), settings.degree, settings.alpha
        )
        degrees = np.bincount(sources, minlength=len(block))
        lists = to_list_array(block["node"].to_numpy()[targets], degrees)
        return pa.table({"node": block["node"], "neighbours": lists})

    placed = nodes.select("node", "ball", "copies", "vector").join(places, "node")
    blocks = placed.selectExpr("node", "vector", "inline(places)")
    adjacency = (
        _repartition_and_group(
            blocks.select("shard", "block", "node", "vector"), "shard", "block"
        )
        .applyInArrow(build, "node long, neighbours array<long>")
        .groupBy("node")
        .agg(*exprs("array_distinct(flatten(collect_list(neighbours))) AS neighbours"))
    )
    return placed.join(materialize(adjacency), "node").selectExpr(
        "* EXCEPT (places)", "inline(places)"
    )


def _graph(block: pa.Table) -> ProximityGraph:
    """The part of the united graph that lies within a block, whose rows are sorted by node."""
    lists = block["neighbours"].combine_chunks()
    targets = pc.index_in(lists.flatten(), block["node"].combine_chunks())
    sources = np.repeat(np.arange(len(block)), lists.value_lengths())[
        targets.is_valid()
    ]
    degrees = np.bincount(sources, minlength=len(block))
    return ProximityGraph(
        to_unit_matrix(block), degrees, targets.drop_null().to_numpy()
    )


def _group_by_tile(rows: DataFrame) -> GroupedData:
    """Group each shard's rows by the pair of their own ``block`` and the ``other`` one."""
    rows = rows.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )
    return _repartition_and_group(rows, "shard", "low", "high")


def _split_tile(tile: pa.Table) -> list[np.ndarray]:
    """The rows of a tile's two blocks, which may be the same one."""
    blocks = tile["block"].to_numpy()
    return [np.flatnonzero(blocks == tile[side].to_numpy()) for side in ("low", "high")]


def _search(blocks: DataFrame, cosine: float, settings: IndexSettings) -> DataFrame:
    """``node, hits``: each ``shard``, own ``block`` and ``other`` block where a link was found."""
    schema = "node long, shard long, block long, other long"
    fields = arrow_schema(schema)

    def search(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        low, high = _split_tile(tile)
        if not (len(low) and len(high)):
            return fields.empty_table()
        points = to_unit_matrix(tile)
        same = low[0] == high[0]

        def in_range(queries: np.ndarray, among: np.ndarray) -> np.ndarray:
            graph = _graph(tile.take(among))
            return graph.in_range(
                points[queries], cosine - RANGE_SLACK, settings.beam, same
            )

        found = in_range(low, high)
        found = np.triu(found | found.T, 1) if same else found | in_range(high, low).T
        rows = np.flatnonzero(found.any(1))
        columns = np.flatnonzero(found.any(0))
        exact = points[low[rows]] @ points[high[columns]].T
        one, other = np.nonzero(found[np.ix_(rows, columns)] & (exact >= cosine))
        ends = np.flatnonzero(np.bincount(np.r_[low[rows][one], high[columns][other]]))
        return tile.select(fields.names).take(ends).cast(fields)

    outside = (
        "transform(array_repeat(0, int(blocks - own_blocks)), (_, n) -> bigint(n))"
    )
    outside = f"transform({outside}, n -> if(n < first_block, n, n + own_blocks))"
    others = (
        f"explode(if(ball = {NO_BALL}, sequence(0, blocks - 1), {outside})) AS other"
    )
    hits = _group_by_tile(blocks.selectExpr("*", others)).applyInArrow(search, schema)
    return hits.groupBy("node").agg(
        *exprs("collect_list(struct(shard, block, other)) AS hits")
    )


def _link_hits(hits: DataFrame, nodes: DataFrame, cosine: float) -> DataFrame:
    """Per tile and node with a hit in it: its links to the others, and the smallest it reaches.

    All links between those nodes are taken, so two nodes' hits tell which tiles have their link.
    """
    schema = "node long, linked_nodes long, linked_rows long, root long"
    fields = arrow_schema(schema)

    def link(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        (low, high), points = _split_tile(tile), to_unit_matrix(tile)
        linked = points[low] @ points[high].T >= cosine
        one, other = np.nonzero(np.triu(linked, 1) if low[0] == high[0] else linked)
        return _summarise(tile, low[one], high[other]).cast(fields)

    rows = nodes.select("node", "ball", "copies", "vector").join(
        materialize(hits), "node"
    )
    return _group_by_tile(rows.selectExpr("*", "inline(hits)")).applyInArrow(
        link, schema
    )


def _found_in_earlier_shard(
    tile: pa.Table, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Which links have both ends among the hits of one tile of an earlier shard."""
    lists = tile["hits"].combine_chunks()
    owners = np.repeat(np.arange(len(tile)), lists.value_lengths())
    shards, blocks, others = (field.to_numpy() for field in lists.flatten().flatten())
    earlier = np.zeros(len(one), bool)
    for shard in np.unique(shards[shards < tile["shard"][0].as_py()]):
        there = shards == shard
        block = np.zeros(len(tile), np.int64)
        block[owners[there]] = blocks[there]
        hit = np.zeros((len(tile), max(block.max(), others[there].max()) + 1), bool)
        hit[owners[there], others[there]] = True
        earlier |= hit[one, block[other]] & hit[other, block[one]]
    return earlier


def _summarise(tile: pa.Table, one: np.ndarray, other: np.ndarray) -> pa.Table:
    """Count and connect a tile's links, each only in the first shard that found it.

    A probe notes the link to the vector beside which it was planted, and connects nothing.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    probes = np.minimum(one, other)[nodes[one] + nodes[other] == -1]
    new = (
        (nodes[one] >= 0)
        & (nodes[other] >= 0)
        & ~_found_in_earlier_shard(tile, one, other)
    )
    one, other = one[new], other[new]
    ends = np.r_[one, other]
    partners = np.r_[other, one]
    roots = np.arange(len(tile))
    while (roots[ends] != roots[partners]).any():
        np.minimum.at(roots, ends, roots[partners])
        roots = roots[roots]
    links = np.bincount(np.r_[ends, probes], minlength=len(tile))
    columns = {
        "node": nodes,
        "linked_nodes": links,
        "linked_rows": np.bincount(ends, copies[partners], len(tile)),
        "root": nodes[roots],
    }
    return pa.table(columns).filter(links > 0)


def _build_vector_results(
    rows: DataFrame, nodes: DataFrame, found: DataFrame
) -> DataFrame:
    links = found.groupBy("node").agg(*exprs("sum(linked_rows) AS linked_rows"))
    placed = materialize(
        nodes.join(links, "node", "left")
        .join(find_connected_components(found.select("node", "root")), "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(linked_rows, 0) + copies - 1 AS n_links",
            "coalesce(root, node) AS root",
        )
    )
    smallest = materialize(
        placed.groupBy("root").agg(*exprs("min(first_id) AS smallest"))
    )
    component = "coalesce(smallest, vec_id)"
    return skew_aware_join(
        rows,
        materialize(skew_aware_join(placed, smallest, ["root"])),
        ["digest"],
        "left",
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        f"{component} AS component_id",
        f"vec_id <=> {component} AS kept",
    )
