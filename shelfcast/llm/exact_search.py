"""Exact top-k inner product search, pruned by segment statistics at several resolutions.

Each vector is split into segments, summarized by their mean and standard deviation and scaled to preserve the vector's
norm. The distance between two summaries never exceeds the distance between their vectors. Since
``2 <q, x> = |q|^2 + |x|^2 - |q - x|^2``, this lower bound on the distance gives an upper bound on the score: the inner
product of the summaries. Candidates are pruned from coarse to fine resolution, and the rest are scored exactly.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

BLOCK_COMPONENTS = 1 << 20
SEGMENT_LENGTHS = (16, 4, 2)
_TILE_QUERIES, _TILE_CANDIDATES = 128, 1024
# Below this fraction of unpruned pairs, gathering them is cheaper than a dense multiplication of the whole tile.
_SPARSE_FRACTION = 1 / 32
_NO_SCORE = np.iinfo(np.int64).min


class _Vectors(NamedTuple):
    ids: np.ndarray
    components: np.ndarray
    lengths: np.ndarray
    summaries: list[np.ndarray]


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is null, non-finite or overflows a long."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates, excluding its own id: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have a ``vec_id`` and an integer ``vector``. They are partitioned into blocks of about
    ``block_components`` values. Each query block is cogrouped with each candidate block, so neither table is broadcast.

    Ties go to the smaller id. Rows are dropped if the id, vector or any component is null, or if the squared norm
    overflows a long. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector.
    """
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    n_query_blocks, n_candidate_blocks = (
        _block_count(df, block_components) for df in (queries, candidates)
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = max(n_query_blocks, math.ceil(parallelism / n_candidate_blocks))

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ) -> GroupedData:
        return (
            df.groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
            .withColumn(block_col, F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int"))
            .withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1))),
            )
            .groupBy("query_block", "candidate_block")
        )

    block_top_k_df = (
        group_by_block_pair(
            queries,
            "query_block",
            n_query_blocks,
            "candidate_block",
            n_candidate_blocks,
        )
        .cogroup(
            group_by_block_pair(
                candidates,
                "candidate_block",
                n_candidate_blocks,
                "query_block",
                n_query_blocks,
            )
        )
        .applyInArrow(
            lambda left, right: _search_block(left, right, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return block_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def compute_segment_summaries(
    components: np.ndarray, segment_length: int
) -> np.ndarray:
    """Return the mean and standard deviation of each segment, both scaled by ``sqrt(segment_length)``."""
    segments = components.reshape(len(components), -1, segment_length).astype(float)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(
        segment_length
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**63))


def _block_count(df: DataFrame, block_components: int) -> int:
    return math.ceil(
        (df.agg(F.sum(F.size("vector") + 1)).first()[0] or 1) / block_components
    )


def _search_block(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates in ``candidate_block`` for each query in ``query_block``."""
    results = [np.empty((3, 0), np.int64)]
    if query_block.num_rows and candidate_block.num_rows:
        max_dim = max(
            pc.max(pc.list_value_length(block["vector"])).as_py()
            for block in (query_block, candidate_block)
        )
        padded_dim = (
            math.ceil(max(max_dim, 1) / SEGMENT_LENGTHS[0]) * SEGMENT_LENGTHS[0]
        )
        candidate_tiles = _split_into_tiles(
            candidate_block, padded_dim, _TILE_CANDIDATES
        )
        results += [
            _scan(queries, candidate_tiles, k)
            for queries in _split_into_tiles(query_block, padded_dim, _TILE_QUERIES)
        ]
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _split_into_tiles(
    block: pa.Table, padded_dim: int, tile_size: int
) -> list[_Vectors]:
    tiles = []
    for batch in block.sort_by("vec_id").combine_chunks().to_batches(tile_size):
        vectors = batch["vector"]
        components = np.zeros((len(vectors), padded_dim), np.int64)
        components[
            np.arange(padded_dim) < vectors.value_lengths().to_numpy()[:, None]
        ] = vectors.flatten().to_numpy()
        summaries = [
            compute_segment_summaries(components, length) for length in SEGMENT_LENGTHS
        ]
        tiles.append(
            _Vectors(
                batch["vec_id"].to_numpy(),
                components,
                np.linalg.norm(components, axis=1),
                summaries,
            )
        )
    return tiles


def _scan(queries: _Vectors, candidate_tiles: list[_Vectors], k: int) -> np.ndarray:
    """Scan candidates in ascending id order, so a later candidate must strictly exceed the k-th best score."""
    scores = np.full((len(queries.ids), k), _NO_SCORE)
    ids = np.zeros_like(scores)
    query_indices = np.repeat(np.arange(len(scores)), k)
    for tile in candidate_tiles:
        rows, columns, new_scores = _find_top_k_candidates(
            queries, tile, scores[:, -1], k
        )
        all_rows = np.append(query_indices, rows)
        all_scores = np.append(scores, new_scores)
        order = np.lexsort((~all_scores, all_rows))
        top_k_indices = order[
            np.searchsorted(all_rows[order], np.arange(len(scores)))[:, None]
            + np.arange(k)
        ]
        scores = all_scores[top_k_indices]
        ids = np.append(ids, tile.ids[columns])[top_k_indices]
    return np.stack([queries.ids[query_indices], ids.ravel(), scores.ravel()])[
        :, scores.ravel() > _NO_SCORE
    ]


def _find_top_k_candidates(
    queries: _Vectors, tile: _Vectors, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query indices, candidate indices and exact scores of the tile's pairs that can enter the top k."""
    score_bounds = queries.lengths * tile.lengths.max()
    tolerance = 1e-9 * score_bounds
    pair_mask = queries.ids[:, None] != tile.ids
    for query_summary, candidate_summary in zip(queries.summaries, tile.summaries):
        pair_mask &= (
            _compute_inner_products(query_summary, candidate_summary, pair_mask)
            > (thresholds + 0.5 - tolerance)[:, None]
        )

    exact_dtype = float if score_bounds.max() < 2**52 else np.int64
    products = _compute_inner_products(
        queries.components.astype(exact_dtype),
        tile.components.astype(exact_dtype),
        pair_mask,
    )
    scores = products.astype(np.int64)
    pair_mask &= scores > thresholds[:, None]
    if np.count_nonzero(pair_mask) > k * len(scores):
        pair_mask &= (
            scores
            >= np.partition(np.where(pair_mask, scores, _NO_SCORE), -k, axis=1)[:, [-k]]
        )
    rows, columns = np.divmod(np.flatnonzero(pair_mask), pair_mask.shape[1])
    return rows, columns, scores[rows, columns]


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> np.ndarray:
    """Return a matrix of inner products, computed for at least the row pairs selected by ``pair_mask``."""
    if np.count_nonzero(pair_mask) > _SPARSE_FRACTION * pair_mask.size:
        return left @ right.T
    rows, columns = np.nonzero(pair_mask)
    products = np.zeros(pair_mask.shape, left.dtype)
    products[rows, columns] = np.einsum("ij,ij->i", left[rows], right[columns])
    return products
