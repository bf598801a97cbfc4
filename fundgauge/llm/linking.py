"""Find connected components of similar sets within candidate groups without enumerating pairs.

Each task processes one size-bounded block of a group and emits one edge per member, to the first
member of its component. An oversized group is split into blocks, with a few pivots replicated to
each. Members connected to the pivots form the group's ``core``. They are never compared with each
other again, so the cost is linear in the number of near-duplicates.

The remaining non-core members are the rim. If the rim is large, the split groups are regrouped by
prefix filtering on each set's rarest values (Xiao et al., 2008). For each prefix value, a member's
``oddness`` is the fraction of the allowed dissimilarity already consumed by its rarer values. Two
members whose oddness sums to more than 1 cannot be similar, so a member is pruned if its oddness
plus the group minimum exceeds 1. Any remaining rim is then compared with the other blocks in tiles
of two blocks each. None of these steps loses a link.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundgauge.functions.sql import exprs, over
from fundgauge.llm.frames import arrow_schema, materialize, materialize_aggregate
from fundgauge.operators.components import find_connected_components
from fundgauge.operators.skew import skew_aware_join

# Maps (set index, candidate indices, intersection sizes) to a mask of the similar candidates.
Test = Callable[[int, np.ndarray, np.ndarray], np.ndarray]
Similarity = Callable[[Sequence[np.ndarray]], Test]

BLOCK_MEMBERS = 1024
# A set counts as one extra member per this many values, which bounds the block size in bytes.
VALUES_PER_MEMBER = 512
NUM_PIVOTS = 16
# Up to this many blocks of non-core members are cheaper to tile than to regroup.
SMALL_RIM_BLOCKS = 4

# Slightly above 1 so that rounding errors do not prune pairs exactly at the threshold.
_MOST_ODDNESS = 1.000001
_WEIGHT = f"1 + size DIV {VALUES_PER_MEMBER}"


def jaccard_at_least(threshold: float) -> Similarity:
    """Build an exact Jaccard threshold test that uses integer arithmetic."""
    numerator, denominator = (
        Fraction(str(threshold)).limit_denominator().as_integer_ratio()
    )

    def build_predicate(sets: Sequence[np.ndarray]) -> Test:
        sizes = np.array([len(values) for values in sets])
        return lambda index, candidates, overlap: (
            denominator * overlap
            >= numerator * (sizes[index] + sizes[candidates] - overlap)
        )

    return build_predicate


def assign_blocks(members: DataFrame, block: int = BLOCK_MEMBERS) -> DataFrame:
    """Hash-partition groups into blocks of about ``block`` members, replicating pivots to each.

    ``members`` has one row per ``group`` and ``node``, with the set's ``size`` and ``oddness``.
    Single-member groups are dropped.
    """
    is_sampled = f"pmod(xxhash64(node, group), members) < {min(NUM_PIVOTS, block // 2)}"
    is_pivot = f"blocks > 1 AND (node = hub OR {is_sampled})"
    block_id = "pmod(xxhash64(node), blocks)"
    return (
        _filter_candidates(members, block)
        .selectExpr(
            "*",
            f"explode(if({is_pivot}, sequence(0, blocks - 1), array({block_id}))) AS tile",
        )
        .selectExpr(
            "group",
            "node",
            "tile",
            f"{is_pivot} AS leads",
            f"blocks > 1 AND tile = {block_id} AS split",
            f"2 * oddness > {_MOST_ODDNESS} AS remote",
        )
    )


def candidate_groups(
    buckets: DataFrame,
    sketches: DataFrame,
    estimator: Similarity,
    block: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Return ``group, node`` rows in which bucket members that pass ``estimator`` share a group.

    ``buckets`` has the input schema of :func:`assign_blocks`, and ``sketches`` has each ``node``'s
    ``values``. Buckets larger than one block are pruned by oddness alone, since estimating their
    pairwise similarity would be quadratic.
    """
    members = _filter_candidates(buckets, block)
    flags = (f"false AS {name}" for name in ("leads", "split", "remote"))
    small_buckets = members.filter("blocks = 1").selectExpr(
        "group", "node", "0L AS tile", *flags
    )
    labelled = sketches.selectExpr("node", "node AS label", "values")
    matches = _classify(
        small_buckets, labelled, estimator, leaders_joined=False
    ).select("node", "root")
    edges = matches.union(
        members.filter("blocks > 1 AND node != hub").select("node", "hub")
    )
    endpoints = edges.selectExpr("root AS hub", "explode(array(node, root)) AS node")
    return _merge_groups_by_hub(
        endpoints.selectExpr("*", "0 AS size", "0D AS oddness")
    ).select("group", "node")


def link_blocks(
    blocks: DataFrame, sets: DataFrame, threshold: float, block: int = BLOCK_MEMBERS
) -> DataFrame:
    """Return the connected components formed by similar members of the groups in ``blocks``.

    ``sets`` has each ``node``'s sorted ``values`` and a unique ``label`` of any orderable type.
    The result maps each label (``node``) to the smallest label in its component (``root``), and
    omits the roots themselves. Sets are similar if their Jaccard similarity is at least
    ``threshold``. A task holds one block in memory at a time, or two for a tile.
    """
    similarity = jaccard_at_least(threshold)
    components = materialize(_classify(blocks, sets, similarity, leaders_joined=False))
    edges = components.select("label", "root")
    non_core_count = components.filter("split AND NOT core").count()
    if non_core_count > SMALL_RIM_BLOCKS * block:
        unresolved_sets = sets.join(components.filter("split"), "node", "left_semi")
        prefix_groups = materialize(_prefix_filter_groups(unresolved_sets, threshold))
        blocks = assign_blocks(
            _merge_groups_by_hub(_filter_candidates(prefix_groups, block)), block
        )
        components = materialize(
            _classify(blocks, sets, similarity, leaders_joined=False)
        )
        edges = edges.union(components.select("label", "root"))
        non_core_count = components.filter("split AND NOT core").count()
    if non_core_count:
        tiles = _rim_tiles(components.filter("split"), block)
        tile_components = _classify(tiles, sets, similarity, leaders_joined=True)
        edges = edges.union(tile_components.select("label", "root"))
    return find_connected_components(edges)


def _filter_candidates(members: DataFrame, block: int) -> DataFrame:
    """Keep members that may have a match, adding their group's ``members, blocks`` and ``hub``."""
    group_stats = (
        members.groupBy("group")
        .agg(
            *exprs(
                "count(*) AS members",
                "min(oddness) AS least_oddness",
                "coalesce(min(node) FILTER (WHERE oddness = 0), min_by(node, oddness)) AS hub",
                "min(node) AS first",
                "bit_xor(xxhash64(node, oddness)) AS roster",
                f"ceil(sum({_WEIGHT}) / {block}) AS blocks",
            )
        )
        .filter(f"members > 1 AND 2 * least_oddness <= {_MOST_ODDNESS}")
        # Deduplicate groups with identical members and oddness values.
        .groupBy("first", "members", "roster", "blocks")
        .agg(
            *exprs(
                *(
                    f"min({name}) AS {name}"
                    for name in ("group", "least_oddness", "hub")
                )
            )
        )
    )
    joined = skew_aware_join(
        members, materialize_aggregate(group_stats.drop("first", "roster")), ["group"]
    )
    return joined.filter(f"oddness + least_oddness <= {_MOST_ODDNESS}")


def _merge_groups_by_hub(members: DataFrame) -> DataFrame:
    """Merge the groups of each ``hub`` into those of the smallest hub it is a member of.

    A dense cluster becomes one group, so its sets are shuffled only once. This is a single step,
    not a transitive closure, so a chain of overlapping sets remains a series of small groups.
    """
    min_oddness = exprs("min(oddness) AS oddness")
    members = materialize_aggregate(
        members.groupBy("hub", "node", "size").agg(*min_oddness)
    )
    hub_to_group = materialize_aggregate(
        members.groupBy("node").agg(*exprs("min(hub)")).toDF("hub", "group")
    )
    return materialize_aggregate(
        skew_aware_join(members, hub_to_group, ["hub"])
        .groupBy("group", "node", "size")
        .agg(*min_oddness)
    )


def _prefix_filter_groups(sets: DataFrame, threshold: float) -> DataFrame:
    """Group each set under every value that could be the rarest it shares with a similar set.

    Values with identical posting lists form one group. If r and s are two sets' ratios of rarer
    values to remaining values (including the shared one), similarity is at most 1 / (1 + r + s).
    """
    postings = sets.selectExpr(
        "node", "size(values) AS size", "explode(values) AS value"
    )
    posting_aggs = exprs("count(*) AS holders", "bit_xor(xxhash64(node)) AS group")
    shared_values = materialize(
        postings.groupBy("value").agg(*posting_aggs).filter("holders > 1")
    )
    frequency_window = over(["node"], ["holders DESC", "group"])
    oddness_expr = f"(size / rest - 1) / {max(1 / threshold - 1, 1e-9)}D AS oddness"
    return (
        skew_aware_join(postings, shared_values, ["value"])
        .groupBy("node", "size", "holders", "group")
        .count()
        .selectExpr("*", f"sum(count) {frequency_window} AS rest")
        .selectExpr("group", "node", "size", oddness_expr)
        .filter(f"oddness <= {_MOST_ODDNESS}")
    )


def _rim_tiles(members: DataFrame, block: int) -> DataFrame:
    """Tile split groups so that each pair of blocks that could add an edge is compared once.

    The ``core`` and ``remote`` flags define four kinds of block. Core-core pairs are skipped as
    already connected, and remote-remote pairs because their combined oddness exceeds the limit.
    """
    members = members.selectExpr("*", "int(core) + 2 * int(remote) AS kind")
    block_counts = ", ".join(
        f"ceil(sum(if(kind = {kind}, {_WEIGHT}, 0)) / {block})" for kind in range(4)
    )
    groups = members.groupBy("group").agg(*exprs(f"array({block_counts}) AS blocks"))
    return (
        skew_aware_join(
            members,
            materialize_aggregate(groups.filter("blocks[0] + blocks[2] > 0")),
            ["group"],
        )
        .selectExpr(
            "*",
            "4 * pmod(xxhash64(node), blocks[kind]) + kind AS own",
            "posexplode(blocks) AS (other_kind, others)",
        )
        .filter("others > 0 AND kind & other_kind = 0")
        .selectExpr("*", "explode(sequence(other_kind, 4 * others - 1, 4)) AS other")
        .selectExpr(
            "group",
            "node",
            "shiftleft(greatest(own, other), 32) + least(own, other) AS tile",
            "core AS leads",
            "false AS split",
            "remote",
        )
    )


def _classify(
    tiles: DataFrame, sets: DataFrame, similarity: Similarity, leaders_joined: bool
) -> DataFrame:
    """Find the components in each tile, flagging the one with the most ``leads`` rows as core."""
    label_type = sets.schema["label"].dataType.simpleString()
    flag_fields = "split boolean, remote boolean, core boolean"
    schema = f"group long, node long, size long, label {label_type}, root {label_type}, {flag_fields}"
    output_schema = arrow_schema(schema)

    def classify_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (group, _), tile in groupby(_rows(batches), itemgetter(0, 1)):
            *_, nodes, labels, is_split, is_remote, is_leader, values = zip(*tile)
            num_leaders = sum(is_leader)
            num_connected = num_leaders if leaders_joined else 0
            roots = _connected_components(values, similarity, num_connected).tolist()
            core_root = None
            if num_leaders:
                core_root = roots[
                    np.bincount(
                        _connected_components(
                            values[:num_leaders], similarity, num_connected
                        )
                    ).argmax()
                ]
            for i, root in enumerate(roots):
                if i != root or is_split[i]:
                    member = group, nodes[i], len(values[i]), labels[i]
                    yield *member, labels[root], is_split[i], is_remote[
                        i
                    ], root == core_root

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(classify_rows(batches), 10_000):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=output_schema)

    return (
        tiles.join(sets.select("node", "label", "values"), "node")
        .select("group", "tile", "node", "label", "split", "remote", "leads", "values")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", *exprs("NOT leads"), "label")
        .mapInArrow(classify_partition, schema)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        *scalar_columns, list_column = batch.columns
        flat_values, offsets = (
            list_column.values.to_numpy(),
            list_column.offsets.to_pylist(),
        )
        values = (flat_values[start:end] for start, end in zip(offsets, offsets[1:]))
        yield from zip(*(column.to_pylist() for column in scalar_columns), values)


def _connected_components(
    sets: Sequence[np.ndarray], similarity: Similarity, num_connected: int
) -> np.ndarray:
    """Return each set's root index, treating the first ``num_connected`` sets as one component."""
    is_similar = similarity(sets)
    bitsets = _shared_value_bitsets(sets)
    roots = np.zeros(len(sets), np.int64)
    stack = list(range(num_connected))
    unvisited = np.arange(num_connected, len(sets))
    while len(unvisited):
        if not stack:
            roots[unvisited[0]] = unvisited[0]
            stack, unvisited = [unvisited[0]], unvisited[1:]
            continue
        current = stack.pop()
        overlap = np.bitwise_count(bitsets[unvisited] & bitsets[current]).sum(
            axis=1, dtype=np.int64
        )
        is_match = is_similar(current, unvisited, overlap)
        roots[unvisited[is_match]] = roots[current]
        stack.extend(unvisited[is_match])
        unvisited = unvisited[~is_match]
    return roots


def _shared_value_bitsets(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitset over the values that occur in at least two sets."""
    set_indices = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    bit_positions = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    bitsets = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    masks = np.uint64(1) << (bit_positions % 64).astype(np.uint64)
    np.bitwise_or.at(
        bitsets, (set_indices[is_shared[codes]], bit_positions // 64), masks
    )
    return bitsets
