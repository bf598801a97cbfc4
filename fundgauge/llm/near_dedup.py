"""Near-duplicate detection with bottom-k sketches (Cohen and Kaplan, 2007) and exact Jaccard.

Shingles are hashed with a single function, and each document's sketch holds its k smallest hashes.
An inverted index finds overlapping sketches, and pairs whose similarity estimate from the sketch
union passes the filter become candidates. Only candidate texts are shingled a second time. Each
document's candidates are verified together on the full sets; candidates are never chained.
"""

from collections.abc import Sequence
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from fundgauge.functions.sql import exprs
from fundgauge.llm.fetching import KeyBloomFilter, select_kept_rows, fetch_texts
from fundgauge.llm.frames import (
    ROW_KEY,
    ROW_KEY_FIELD,
    TEXT,
    map_texts,
    scratch_tables,
    materialize,
    materialize_aggregate,
)
from fundgauge.llm.linking import (
    BLOCK_MEMBERS,
    Similarity,
    Test,
    candidate_groups,
    assign_blocks,
    jaccard_at_least,
    link_blocks,
)
from fundgauge.llm.text import Words
from fundgauge.operators.skew import skew_aware_join


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    sketch_size: int = 64,
    miss_rate: float = 1e-6,
    block: int = BLOCK_MEMBERS,
) -> DataFrame:
    """Group rows of ``doc_id, text`` into connected components of near-duplicates.

    Returns ``doc_id, n_shingles, component_id, kept, row_key`` for each input row. Documents are
    linked if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``. There are no false positives. The false negative rate is below ``miss_rate``
    exactly at the threshold, and much lower above it. ``component_id`` is the smallest id in the
    component, and that document is kept.

    A text shorter than ``width`` words is a single shingle. A null or blank text has no shingles
    and is never linked. Duplicate rows get the same result. ``component_id`` is null only if the
    component has no non-null id. Other columns are ignored, and empty input returns no rows.
    """
    min_overlap = min_sketch_overlap(sketch_size, threshold, miss_rate)
    sketch_filter = _union_sketch_filter(sketch_size, min_overlap, threshold)
    with scratch_tables(docs.sparkSession) as keep:
        sketches = materialize(_compute_sketches(docs, width, sketch_size))
        nodes = materialize(_deduplicate_sets(sketches))
        inverted_index = _build_inverted_index(
            nodes, sketch_size, min_overlap, threshold
        )
        groups = candidate_groups(inverted_index, nodes, sketch_filter, block)
        shingle_sets = _fetch_shingle_sets(
            nodes.join(groups, "node", "left_semi"), docs, width
        )
        sizes = shingle_sets.selectExpr("node", "size(values) AS size", "0D AS oddness")
        blocks = assign_blocks(materialize(groups.join(sizes, "node")), block)
        return keep(
            _build_dedup_decisions(
                sketches, nodes, link_blocks(blocks, shingle_sets, threshold, block)
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all columns and no duplicates."""
    return select_kept_rows(docs, find_near_duplicates(docs, **options))


def min_sketch_overlap(sketch_size: int, threshold: float, miss_rate: float) -> int:
    """Return the minimum number of shared values required in the union sketch of two sets.

    Sets with similarity ``threshold`` fall short of it with probability at most ``miss_rate``.
    """
    binomial_pmf = (
        comb(sketch_size, shared)
        * threshold**shared
        * (1 - threshold) ** (sketch_size - shared)
        for shared in range(sketch_size)
    )
    return max(1, sum(tail <= miss_rate for tail in accumulate(binomial_pmf)))


def _shingle_sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    words = Words(batch["text"])
    return words.shingle_sets(words.firsts, words.counts, width)


def _compute_sketches(docs: DataFrame, width: int, sketch_size: int) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = _shingle_sets(batch, width)
        return {
            "row_key": batch["row_key"],
            "n_shingles": [len(values) for values in shingle_sets],
            "digest": [
                xxhash.xxh3_128_digest(values.tobytes()) for values in shingle_sets
            ],
            "sketch": [values[:sketch_size] for values in shingle_sets],
        }

    schema = f"{ROW_KEY_FIELD}, n_shingles long, digest binary, sketch array<long>"
    sketches = map_texts(docs.selectExpr(ROW_KEY, TEXT), lambda: sketch_batch, schema)
    return sketches.selectExpr("*", "monotonically_increasing_id() AS row_no")


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Collapse documents with identical shingle sets into a single node."""
    label = "min(struct(row_key.doc_id IS NULL AS unnamed, row_key, row_no, digest)) AS label"
    aggregations = exprs("min(row_no) AS node", label, "first(sketch) AS values")
    return sketches.filter("n_shingles > 0").groupBy("digest").agg(*aggregations)


def _build_inverted_index(
    nodes: DataFrame, sketch_size: int, min_overlap: int, threshold: float
) -> DataFrame:
    """Index each node by the sketch values that could be the rarest it shares with a match.

    This is prefix filtering: matching sketches share at least ``min_shared`` values, so each can
    omit its ``min_shared - 1`` most frequent ones. That keeps boilerplate out of the index.
    ``oddness`` is the number of values unique to a node that precede its ``min_shared``-th shared
    value, divided by the number of mismatches allowed in a union sketch.
    """
    postings = nodes.selectExpr(
        "node", "size(values) AS size", "posexplode(values) (place, value)"
    )
    shared_values = materialize(postings.groupBy("value").count().filter("count > 1"))
    min_shared = f"int(least({min_overlap}, ceil({threshold} * size)))"
    return materialize(
        skew_aware_join(
            KeyBloomFilter(shared_values, "value").passed(postings),
            shared_values,
            ["value"],
        )
        .groupBy("node", "size")
        .agg(
            *exprs("sort_array(collect_list(struct(count, value, place))) AS by_rarity")
        )
        .filter(f"size(by_rarity) >= {min_shared}")
        .selectExpr(
            "*",
            f"sort_array(by_rarity.place)[{min_shared} - 1] - ({min_shared} - 1) AS own_values",
        )
        .selectExpr(
            "node",
            "size",
            f"own_values / {max(1, sketch_size - min_overlap)} AS oddness",
            f"explode(slice(by_rarity.value, 1, size(by_rarity) - {min_shared} + 1)) AS group",
        )
    )


def _union_sketch_filter(
    sketch_size: int, min_overlap: int, threshold: float
) -> Similarity:
    """Build a filter that estimates similarity over the hash range both sketches fully cover."""
    unbounded = np.iinfo(np.int64).max
    exact_jaccard = jaccard_at_least(threshold)

    def build_predicate(sketches: Sequence[np.ndarray]) -> Test:
        padded = np.full((len(sketches), sketch_size), unbounded)
        for row, values in zip(padded, sketches):
            row[: len(values)] = values
        is_similar_exact = exact_jaccard(sketches)

        def is_similar(
            anchor: int, others: np.ndarray, shared: np.ndarray
        ) -> np.ndarray:
            cutoff = np.minimum(padded[anchor, -1], padded[others, -1])
            passed = (cutoff == unbounded) & is_similar_exact(anchor, others, shared)
            undecided = np.flatnonzero((cutoff != unbounded) & (shared >= min_overlap))
            cutoff = cutoff[undecided, None]
            shared = shared[undecided]
            retained = (padded[anchor] <= cutoff).sum(1) + (
                padded[others[undecided]] <= cutoff
            ).sum(1)
            passed[undecided] = shared * sketch_size >= min_overlap * (
                retained - shared
            )
            return passed

        return is_similar

    return build_predicate


def _fetch_shingle_sets(nodes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Return ``node, label, values``, where ``values`` is the node's full shingle set."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = _shingle_sets(batch, width)
        return {"node": batch["node"], "label": batch["label"], "values": shingle_sets}

    texts = fetch_texts(nodes.select("node", "label", "label.row_key"), docs)
    schema = f"node long, label {nodes.schema['label'].dataType.simpleString()}, values array<long>"
    return materialize(
        map_texts(texts.dropDuplicates(["row_key"]), lambda: shingle_batch, schema)
    )


def _build_dedup_decisions(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    min_ids = components.selectExpr("node.digest", "root.row_key.doc_id AS smallest")
    min_ids = nodes.selectExpr("digest", "label.row_key.doc_id AS smallest").union(
        min_ids
    )
    min_ids = materialize_aggregate(
        min_ids.groupBy("digest").agg(*exprs("min(smallest) AS smallest"))
    )
    component_id = "coalesce(smallest, row_key.doc_id)"
    return skew_aware_join(sketches, min_ids, ["digest"], "left").selectExpr(
        "row_key.doc_id AS doc_id",
        "n_shingles",
        f"{component_id} AS component_id",
        f"row_key.doc_id <=> {component_id} AS kept",
        "row_key",
    )
