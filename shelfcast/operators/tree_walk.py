"""Vectorized traversal of one model's trees for a batch of encoded rows. This code runs in Python workers."""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Serialize this module with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = -1


class TreeTraversal:
    """A model's nodes stored as flat arrays, so a whole batch of rows can traverse a tree at once.

    Leaves point to themselves, so every row can take the same number of steps. Only feature slots used in a split
    get their own index in a row's vector; all other slots share one dummy index.
    """

    def __init__(
        self, nodes: pd.DataFrame, slot_count: int, number_slots: Sequence[int]
    ) -> None:
        nodes = nodes.sort_values(["tree_no", "node_no"])
        slots = nodes["slot"].to_numpy()
        is_split = slots != LEAF
        split_slots = np.unique(slots[is_split])

        self.number_slots = list(number_slots)
        self.width = len(split_slots) + 1
        self.place_of_slot = np.full(slot_count, len(split_slots))
        self.place_of_slot[split_slots] = np.arange(len(split_slots))
        self.tested_places = self.place_of_slot[slots]
        self.thresholds = nodes["threshold"].to_numpy()
        self.values = nodes["node_value"].to_numpy()
        self.roots = np.flatnonzero(nodes["node_no"] == 0)
        self.children = _find_child_indices(nodes, is_split)
        self.depth = _compute_max_depth(self.roots, self.children, is_split)

    def leaf_sums(
        self, hot_slots: Sequence[np.ndarray], numeric_features: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return each row's leaf values summed over all trees."""
        return sum(
            self.leaves(hot_slots, numeric_features), np.zeros(len(numeric_features[0]))
        )

    def leaves(
        self, hot_slots: Sequence[np.ndarray], numeric_features: Sequence[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield, for each tree, the value of the leaf that each row reaches."""
        row_count = len(numeric_features[0])
        row_offsets = np.arange(row_count) * self.width
        vectors = np.zeros(row_count * self.width)
        for slots in hot_slots:
            vectors[row_offsets + self.place_of_slot.take(slots)] = 1
        for slot, values in zip(self.number_slots, numeric_features):
            vectors[self.place_of_slot[slot] :: self.width] = values

        for node in self.roots:
            for _ in range(self.depth):
                goes_right = vectors.take(
                    row_offsets + self.tested_places.take(node)
                ) > self.thresholds.take(node)
                node = self.children.take(2 * node + goes_right)
            yield self.values.take(node)


def _find_child_indices(nodes: pd.DataFrame, is_split: np.ndarray) -> np.ndarray:
    """Return the positional indices in ``nodes`` of each node's left and right child."""
    node_index = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])
    indices_by_side = []
    for child_column in ("left_no", "right_no"):
        child_indices = node_index.get_indexer(
            pd.MultiIndex.from_frame(nodes[["tree_no", child_column]])
        )
        indices_by_side.append(np.where(is_split, child_indices, np.arange(len(nodes))))
    children = np.column_stack(indices_by_side)
    if (children < 0).any():
        raise ValueError("a tree leads to a node that it does not have")
    return children


def _compute_max_depth(
    roots: np.ndarray, children: np.ndarray, is_split: np.ndarray
) -> int:
    level_nodes = roots
    for depth in range(len(children)):
        split_nodes = level_nodes[is_split[level_nodes]]
        if not len(split_nodes):
            return depth
        level_nodes = np.unique(children[split_nodes])
    raise ValueError("a tree has a path that never reaches a leaf")
