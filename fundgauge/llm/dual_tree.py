"""Dual-tree maximum inner product search over sparse vectors (Ram and Gray, 2012).

Each node of either tree stores the element-wise maximum of the vectors in its subtree. Values are
non-negative, so the inner product of two nodes is an upper bound for every pair of their leaves. A
node pair is pruned if that bound is below the lowest k-th best score among its items, so the
search stays exact.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from fundgauge.llm.text import concat_ranges

FAN_OUT = 4
# Approximate number of coordinates per batch when computing bounds for node pairs.
PORTION = 1 << 18


class Level:
    """The sparse vectors of one tree level. Each key packs a node index and a coordinate."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, num_nodes: int):
        self.keys = keys
        self.values = np.append(values, 0)
        self.nodes = num_nodes
        self.sizes = np.bincount(keys >> 32, minlength=num_nodes)
        self._firsts = np.cumsum(self.sizes) - self.sizes
        self._coordinates = keys & 0xFFFFFFFF
        self._places = pd.Index(keys)

    def parents(self) -> "Level":
        """Build the parent level from the element-wise maxima of ``FAN_OUT`` consecutive nodes."""
        keys = (self.keys >> 32) // FAN_OUT << 32 | self._coordinates
        order = np.argsort(keys, stable=True)
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        maxima = np.maximum.reduceat(self.values[order], group_starts)
        return Level(keys[order[group_starts]], maxima, -(-self.nodes // FAN_OUT))

    def products(
        self, nodes: np.ndarray, other: "Level", other_nodes: np.ndarray
    ) -> np.ndarray:
        """Return the inner product of each of ``nodes`` with its counterpart in ``other_nodes``."""
        sizes = self.sizes[nodes]
        indices = concat_ranges(self._firsts[nodes], sizes)
        other_indices = other._places.get_indexer(
            np.repeat(other_nodes << 32, sizes) | self._coordinates[indices]
        )
        return np.add.reduceat(
            self.values[indices] * other.values[other_indices], np.cumsum(sizes) - sizes
        )


def build_tree_levels(
    sizes: np.ndarray, coordinates: np.ndarray, values: np.ndarray
) -> list[Level]:
    """Build the tree levels, from leaves to root, over vectors of the given non-zero ``sizes``.

    Consecutive vectors share a parent, so similar vectors should be adjacent in the input.
    """
    keys = np.repeat(np.arange(len(sizes)) << 32, sizes) | coordinates
    levels = [Level(keys, values, len(sizes))]
    while levels[-1].nodes > 1:
        levels.append(levels[-1].parents())
    return levels


class _NodePairs(NamedTuple):
    item_level: int
    doc_level: int
    items: np.ndarray
    docs: np.ndarray


class TopKSearch:
    """Track each item's top ``k`` documents across all document trees searched so far.

    ``best`` has one row per item, sorted by descending ``score`` with ties broken by the document's
    ``unnamed`` and ``id``. Empty slots have a score of 0.
    """

    def __init__(self, item_levels: list[Level], k: int):
        self._items = item_levels
        self.best = np.zeros(
            (item_levels[0].nodes, k), [("score", int), ("unnamed", bool), ("id", int)]
        )
        self._floors = [np.ones(level.nodes, np.int64) for level in item_levels]
        self.scored_pairs = 0

    def visit(
        self, doc_levels: list[Level], is_unnamed: np.ndarray, ids: np.ndarray
    ) -> None:
        """Search a document tree depth first, so that early results prune later node pairs."""
        root = np.zeros(1, np.int64)
        stack = [_NodePairs(len(self._items) - 1, len(doc_levels) - 1, root, root)]
        while stack:
            item_level, doc_level, item_nodes, doc_nodes = stack.pop()
            bounds = self._items[item_level].products(
                item_nodes, doc_levels[doc_level], doc_nodes
            )
            is_candidate = bounds >= self._floors[item_level][item_nodes]
            item_nodes = item_nodes[is_candidate]
            doc_nodes = doc_nodes[is_candidate]
            if item_level or doc_level:
                stack += self._below(
                    _NodePairs(item_level, doc_level, item_nodes, doc_nodes), doc_levels
                )
            else:
                self.scored_pairs += len(bounds)
                candidates = [
                    bounds[is_candidate],
                    is_unnamed[doc_nodes],
                    ids[doc_nodes],
                ]
                self._offer(item_nodes, np.rec.fromarrays(candidates, self.best.dtype))

    def _below(self, pairs: _NodePairs, doc_levels: list[Level]) -> list[_NodePairs]:
        """Descend one tree, favouring items, since an item node sums the terms of all its items."""
        item_level, doc_level, item_nodes, doc_nodes = pairs
        if item_level and item_level + 2 > doc_level:
            item_level -= 1
            item_nodes, doc_nodes = _expand_children(
                item_nodes, doc_nodes, self._items[item_level].nodes
            )
        else:
            doc_level -= 1
            doc_nodes, item_nodes = _expand_children(
                doc_nodes, item_nodes, doc_levels[doc_level].nodes
            )
        batch_ids = np.cumsum(self._items[item_level].sizes[item_nodes]) // PORTION
        split_points = np.flatnonzero(np.diff(batch_ids)) + 1
        batches = zip(
            np.split(item_nodes, split_points), np.split(doc_nodes, split_points)
        )
        return [
            _NodePairs(item_level, doc_level, *batch)
            for batch in batches
            if len(batch[0])
        ]

    def _offer(self, items: np.ndarray, candidates: np.ndarray) -> None:
        updated_items = np.unique(items)
        k = self.best.shape[1]
        items = np.r_[np.repeat(updated_items, k), items]
        candidates = np.concatenate([self.best[updated_items].ravel(), candidates])
        order = np.lexsort(
            (candidates["id"], candidates["unnamed"], -candidates["score"], items)
        )
        group_starts = np.searchsorted(items[order], updated_items)
        self.best[updated_items] = candidates[
            order[group_starts[:, None] + np.arange(k)]
        ]
        self._floors[0][updated_items] = self.best["score"][updated_items, -1].clip(1)
        for child_thresholds, parent_thresholds in zip(self._floors, self._floors[1:]):
            parent_thresholds[:] = np.minimum.reduceat(
                child_thresholds, np.arange(0, len(child_thresholds), FAN_OUT)
            )


def _expand_children(
    nodes: np.ndarray, paired_nodes: np.ndarray, level_size: int
) -> tuple[np.ndarray, np.ndarray]:
    children = (FAN_OUT * nodes[:, None] + np.arange(FAN_OUT)).ravel()
    return (
        children[children < level_size],
        np.repeat(paired_nodes, FAN_OUT)[children < level_size],
    )
