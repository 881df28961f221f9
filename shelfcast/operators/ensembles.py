"""Tree ensembles stored as node tables, and inference on encoded rows.

Tree traversal is the only scoring step that runs in Python, on Arrow batches. As nested CASE expressions,
even twenty shallow trees per segment exceed the JVM method size limit.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import CATEGORICAL_COLUMNS, ENCODED_COLUMNS, LABEL_COLUMN
from shelfcast.operators.encoding import Encoding
from shelfcast.operators.tree_walk import LEAF, TreeTraversal

FOREST = "forest"
BOOSTED = "boosted"
FAMILIES = (FOREST, BOOSTED)


class Node(NamedTuple):
    """A tree node. Splits go to ``left_no`` if the value at ``slot`` is <= ``threshold``; leaves hold ``node_value``."""

    tree_no: int
    node_no: int
    slot: int = LEAF
    threshold: float = 0.0
    left_no: int = LEAF
    right_no: int = LEAF
    node_value: float = 0.0


_NODE_TYPES = dict.fromkeys(Node._fields, "int32") | {
    "threshold": "float64",
    "node_value": "float64",
}


@dataclass(frozen=True, eq=False)
class Ensemble:
    """Trees whose outputs are averaged (forest) or summed (boosted). An empty ensemble predicts null."""

    family: str
    nodes: pd.DataFrame

    def __post_init__(self) -> None:
        if self.family not in FAMILIES:
            raise ValueError(f"unknown model family {self.family!r}")

    @classmethod
    def of(cls, family: str, nodes: Iterable[Node] = ()) -> "Ensemble":
        """Build an ensemble from the given nodes."""
        return cls(
            family, pd.DataFrame(list(nodes), columns=Node._fields).astype(_NODE_TYPES)
        )

    @property
    def tree_count(self) -> int:
        """The number of trees in the ensemble."""
        return self.nodes["tree_no"].nunique()

    def first_trees(self, num_trees: int) -> "Ensemble":
        """Return the ensemble truncated to its first ``num_trees`` trees, as if training had stopped there."""
        return Ensemble(self.family, self.nodes[self.nodes["tree_no"] < num_trees])


def predict_with_ensembles(
    encoding: Encoding, ensembles: Mapping[int, Ensemble], key: Column | str
) -> Column:
    """Score each encoded row with the ensemble for its ``key``, returning null if there is none.

    All keys are scored in a single pass, which avoids filtering, shuffling or unioning by key.
    """
    models = [
        (
            ensemble_key,
            TreeTraversal(
                ensemble.nodes, encoding.blank_slot + 1, encoding.number_slots
            ),
            ensemble.tree_count if ensemble.family == FOREST else 1,
        )
        for ensemble_key, ensemble in ensembles.items()
        if ensemble.tree_count
    ]

    @F.arrow_udf("double")
    def walk_trees(*columns: pa.Array) -> pa.Array:
        has_key = columns[0].is_valid().to_numpy(zero_copy_only=False)
        keys, *inputs = (column.fill_null(0).to_numpy() for column in columns)
        predictions = np.full(len(keys), np.nan)
        for ensemble_key, traversal, divisor in models:
            row_indices = np.flatnonzero(has_key & (keys == ensemble_key))
            if len(row_indices):
                values = [column.take(row_indices) for column in inputs]
                predictions[row_indices] = (
                    traversal.leaf_sums(
                        values[: len(CATEGORICAL_COLUMNS)],
                        values[len(CATEGORICAL_COLUMNS) :],
                    )
                    / divisor
                )
        return pa.array(predictions, mask=np.isnan(predictions))

    return walk_trees(key, *ENCODED_COLUMNS)


def compute_staged_mse(
    df: DataFrame, encoding: Encoding, boosted: Ensemble
) -> list[float]:
    """Compute the mean squared error after each boosting stage in one pass over labelled, encoded rows.

    Returns an empty list if there are no rows or no trees.
    """
    if not boosted.tree_count:
        return []
    traversal = TreeTraversal(
        boosted.nodes, encoding.blank_slot + 1, encoding.number_slots
    )

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            residuals, *inputs = (column.to_numpy() for column in batch.columns)
            partial_sums = []
            for num_trees, leaf_values in enumerate(
                traversal.leaves(
                    inputs[: len(CATEGORICAL_COLUMNS)],
                    inputs[len(CATEGORICAL_COLUMNS) :],
                ),
                start=1,
            ):
                residuals = residuals - leaf_values
                partial_sums.append(
                    {
                        "trees": num_trees,
                        "squares": residuals @ residuals,
                        "row_count": len(residuals),
                    }
                )
            yield pa.RecordBatch.from_pylist(partial_sums)

    partial_sums_df = df.select(LABEL_COLUMN, *ENCODED_COLUMNS).mapInArrow(
        sum_squared_errors, "trees bigint, squares double, row_count bigint"
    )
    return [
        mse
        for _, mse in sorted(
            partial_sums_df.groupBy("trees")
            .agg(F.sum("squares") / F.sum("row_count"))
            .collect()
        )
    ]
