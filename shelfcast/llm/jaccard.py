"""Exact Jaccard similarity self-join on word shingles, using rarest-first prefix filtering (Xiao et al., 2008).

Shingles are ordered by document frequency over distinct texts. Two sets can reach the similarity threshold only if
their prefixes in that order overlap, so only prefix shingles are used as join keys. Length, positional and suffix
filters are applied as join conditions, and each remaining candidate pair is verified once on its 64-bit shingle hashes.
"""

from collections.abc import Sequence
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from shelfcast.llm.blocks import BLOCK_BYTES, Block, Corpus
from shelfcast.llm.components import connected_components
from shelfcast.llm.staging import broadcast_if_small, prepare_for_skew_join, store
from shelfcast.llm.words import Words

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
# Number of hash buckets for the suffix filter, which compares the per-bucket counts of two suffixes.
_SUFFIX_PARTS = 8
# Values per pivot row: the shingle, two ids, two sizes and the suffix bucket counts.
_PIVOT_VALUES = 5 + _SUFFIX_PARTS
# Documents that share a prefix shingle are salted into tiles of about this size.
_TILE_DOCUMENTS = 256
# Another pivot pass is not worthwhile once at most this many comparisons remain per document on average.
_AFFORDABLE_COMPARISONS = 200

_SHINGLE_SETS_SCHEMA = (
    "doc_id long, original_id long, n_shingles long, n_shared long, shared array<long>, "
    "prefix array<struct<shingle: long, suffix: array<int>>>"
)


class JaccardJoin:
    """Self-join that links documents whose shingle sets have a Jaccard similarity of at least ``min_percent`` / 100.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle yields a single shingle. A
    null or blank text has no shingles and is never linked, even to its duplicates. The threshold is inclusive.
    Duplicate rows count once, and rows with a null id are dropped. Distinct texts that share an id each produce a row,
    and that id gets the links of all those texts that are not exact duplicates.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        min_percent: int = MIN_SIMILARITY_PERCENT,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        if not 0 < min_percent <= 100:
            raise ValueError("min_percent must be between 1 and 100")
        corpus = Corpus(docs, block_bytes)
        shingle_counts = corpus.count(
            lambda block: _build_shingle_sets(
                block.texts.filter(block.is_original), shingle_words
            )[0]
        )
        self._sets = store(
            corpus.map(
                partial(_build_ordered_sets, shingle_words, min_percent),
                _SHINGLE_SETS_SCHEMA,
                shingle_counts,
            )
        )
        self._contenders = self._sets.filter("n_shared > 0")
        self._document_count = corpus.document_count
        self._min_percent = min_percent

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``original_id``, the first (canonical) document with the same text."""
        return self._sets.select("doc_id", "n_shingles", "original_id")

    def links(self) -> DataFrame:
        """Return all links between canonical documents: ``left_id`` < ``right_id`` and their ``similarity``.

        The output is quadratic in the size of a near-duplicate cluster. Use ``components`` if only the clusters matter.
        """
        postings = self._postings()
        pairs = self._pairs_across_components(
            self._in_contest(postings, self._contested(postings))
        )
        return self._verify(pairs).filter("linked").drop("linked")

    def link_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_links``, the number of other documents linked to it, including exact duplicates."""
        copy_counts = store(
            self.members().groupBy("original_id").agg(F.count("*").alias("copies")),
            self._document_count,
        )
        links = store(self.links()).select("left_id", "right_id")
        neighbors = links.union(links.select("right_id", "left_id")).toDF(
            "owner_id", "original_id"
        )
        neighbor_counts = neighbors.join(copy_counts, "original_id").select(
            "owner_id", "copies"
        )
        totals = (
            copy_counts.union(neighbor_counts)
            .groupBy("original_id")
            .agg((F.sum("copies") - 1).alias("n_links"))
        )
        totals = prepare_for_skew_join(
            totals, len(totals.columns) * self._document_count
        )
        return self.members().join(totals, "original_id").select("doc_id", "n_links")

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component.

        Documents that are already connected need no comparison, so each is first compared with one pivot per prefix
        shingle, which merges a near-duplicate cluster in linear time. All candidate pairs that still span different
        components are then checked, so no link that affects the result is missed.
        """
        postings = self._postings()
        unique_ratio = 1 - F.col("n_shared") / F.col("n_shingles")
        verified_dfs = [
            store(
                self._verify(self._pairs_with_pivots(postings, postings, unique_ratio)),
                self._document_count,
            )
        ]
        labels = connected_components(_select_linked_pairs(verified_dfs[0]))

        comparison_budget = _AFFORDABLE_COMPARISONS * self._document_count
        prev_comparisons = float("inf")
        for iteration in count():
            postings = self._postings(labels)
            candidate_shingles = self._contested(postings)
            comparisons = candidate_shingles.agg(
                F.sum(F.col("outsiders") * F.col("documents").cast("double"))
            ).first()[0]
            if not comparisons:
                break
            postings = self._in_contest(postings, candidate_shingles)
            is_exhaustive = (
                comparisons <= comparison_budget or comparisons > prev_comparisons / 2
            )
            if is_exhaustive:
                pairs = self._pairs_across_components(postings)
            else:
                random_priority = F.xxhash64("doc_id", F.lit(iteration))
                pairs = self._pairs_with_pivots(
                    postings, postings.filter("is_outsider"), random_priority
                )
            verified_dfs.append(
                store(self._verify(pairs, verified_dfs), self._document_count)
            )
            if _select_linked_pairs(verified_dfs[-1]).count():
                labels = connected_components(
                    labels.union(_select_linked_pairs(verified_dfs[-1]))
                )
            if is_exhaustive:
                break
            prev_comparisons = comparisons

        labelled = self.members().join(
            labels.withColumnRenamed("doc_id", "original_id"), "original_id", "left"
        )
        return labelled.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "original_id").alias("component_id"),
        )

    def _postings(self, labels: DataFrame | None = None) -> DataFrame:
        """Return one row per document and prefix shingle; ``rest`` counts that shingle and all that follow it."""
        documents = self._contenders
        component_id = F.col("doc_id")
        if labels is not None:
            documents = documents.join(
                broadcast_if_small(labels, labels.count()), "doc_id", "left"
            )
            component_id = F.coalesce("component_id", "doc_id")
        entries = F.posexplode("prefix").alias("place", "entry")
        exploded = documents.select(
            "doc_id",
            component_id.alias("component_id"),
            "n_shingles",
            "n_shared",
            entries,
        )
        n_remaining = F.col("n_shared") - F.col("place")
        # The smaller set of a pair needs at least as much overlap as with an equal-sized set, so its prefix is shorter.
        in_index_prefix = self._suffices(n_remaining, 2 * F.col("n_shingles"))
        return exploded.select(
            "*", "entry.*", n_remaining.alias("rest"), in_index_prefix.alias("can_lead")
        ).drop("entry", "place")

    def _contested(self, postings: DataFrame) -> DataFrame:
        """Find prefix shingles that could still merge components; ``outsiders`` counts documents not in the largest."""
        component_stats = postings.groupBy("shingle", "component_id").agg(
            F.count("*").alias("members"),
            F.min(F.when(F.col("can_lead"), F.col("n_shingles"))).alias("shortest"),
        )
        shingle_stats = component_stats.groupBy("shingle").agg(
            F.max_by("component_id", "members").alias("largest_id"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.sum("members").alias("documents"),
            F.min("shortest").alias("shortest"),
        )
        return store(
            shingle_stats.filter("outsiders > 0 AND shortest IS NOT NULL"),
            self._document_count,
        )

    def _in_contest(
        self, postings: DataFrame, candidate_shingles: DataFrame
    ) -> DataFrame:
        """Keep postings of candidate shingles that pass the positional filter against the smallest eligible set."""
        return (
            postings.join(
                broadcast_if_small(
                    candidate_shingles,
                    candidate_shingles.count() * len(candidate_shingles.columns),
                ),
                "shingle",
            )
            .filter(
                self._suffices(F.col("rest"), F.col("n_shingles") + F.col("shortest"))
            )
            .withColumn("is_outsider", F.col("component_id") != F.col("largest_id"))
        )

    def _pairs_with_pivots(
        self, postings: DataFrame, pivot_candidates: DataFrame, priority: Column
    ) -> DataFrame:
        """Pair each posting with its shingle's pivot, the candidate with the lowest ``priority`` value.

        Pivots are materialized because AQE cannot split a hot shingle's postings in a join against an aggregation.
        """
        pivot = F.min(
            F.struct(priority.alias("priority"), _join_side_struct().alias("side"))
        )["side"]
        pivots = store(
            pivot_candidates.filter("can_lead")
            .groupBy("shingle")
            .agg(pivot.alias("a")),
            self._document_count,
        )
        pivots = broadcast_if_small(pivots, _PIVOT_VALUES * pivots.count())
        pairs = pivots.join(
            postings.select("shingle", _join_side_struct().alias("b")), "shingle"
        ).filter(self._passes_filters())
        return pairs.select(
            F.col("a.doc_id").alias("left_id"), F.col("b.doc_id").alias("right_id")
        )

    def _pairs_across_components(self, postings: DataFrame) -> DataFrame:
        """Pair each posting outside a shingle's largest component with all of its postings, using a salted join."""
        n_tiles = F.ceil(F.col("documents") / _TILE_DOCUMENTS)
        all_salts = F.explode(F.sequence(F.lit(0), n_tiles - 1))
        salt = F.pmod(F.xxhash64("doc_id"), n_tiles)
        replicated = postings.filter("is_outsider").select(
            "shingle", all_salts.alias("tile"), _join_side_struct().alias("a")
        )
        salted = postings.select(
            "shingle", salt.alias("tile"), "is_outsider", _join_side_struct().alias("b")
        )
        dedup_condition = ~F.col("is_outsider") | (
            F.col("a.doc_id") < F.col("b.doc_id")
        )
        pairs = replicated.join(salted, ["shingle", "tile"]).filter(
            dedup_condition & self._passes_filters()
        )
        id_cols = "a.doc_id", "b.doc_id"
        return pairs.select(
            F.least(*id_cols).alias("left_id"), F.greatest(*id_cols).alias("right_id")
        )

    def _passes_filters(self) -> Column:
        """Check three increasingly tight bounds on the overlap of ``a`` and ``b``, valid at their first shared shingle."""
        a, b = F.col("a"), F.col("b")
        total_size = a["n_shingles"] + b["n_shingles"]
        length_bound = F.least(a["n_shingles"], b["n_shingles"])
        position_bound = F.least(a["rest"], b["rest"])
        suffix_bound = 1 + sum(
            F.least(a["suffix"][bucket], b["suffix"][bucket])
            for bucket in range(_SUFFIX_PARTS)
        )
        return (
            (a["component_id"] != b["component_id"])
            & self._suffices(length_bound, total_size)
            & self._suffices(position_bound, total_size)
            & self._suffices(suffix_bound, total_size)
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return (100 + self._min_percent) * overlap.cast(
            "long"
        ) >= self._min_percent * total_size

    def _verify(
        self, pairs: DataFrame, verified_dfs: Sequence[DataFrame] = ()
    ) -> DataFrame:
        """Compute the Jaccard similarity of each distinct pair that is not already in ``verified_dfs``."""
        min_id = F.least("left_id", "right_id").alias("low")
        max_id = F.greatest("left_id", "right_id").alias("high")
        new_pairs = pairs.groupBy(min_id, max_id).agg(
            F.min("left_id").alias("left_id"), F.max("right_id").alias("right_id")
        )
        for verified_df in verified_dfs:
            new_pairs = new_pairs.join(
                verified_df.select(min_id, max_id), ["low", "high"], "left_anti"
            )
        # A pivot (left side) can appear in a very large number of pairs. Join it last, when its rows are large enough
        # for AQE to detect and split the skewed partitions.
        shingle_sets = self._contenders.select(
            "doc_id", F.struct("n_shingles", "shared")
        )
        new_pairs = new_pairs.join(shingle_sets.toDF("right_id", "b"), "right_id").join(
            shingle_sets.toDF("left_id", "a"), "left_id"
        )
        with_overlap = new_pairs.withColumn(
            "overlap", F.size(F.array_intersect("a.shared", "b.shared"))
        )
        overlap = F.col("overlap")
        total_size = F.col("a.n_shingles") + F.col("b.n_shingles")
        similarity = overlap / (total_size - overlap)
        is_linked = self._suffices(overlap, total_size)
        return with_overlap.select(
            "left_id",
            "right_id",
            similarity.alias("similarity"),
            is_linked.alias("linked"),
        )


def _join_side_struct() -> Column:
    return F.struct("doc_id", "component_id", "n_shingles", "rest", "suffix")


def _select_linked_pairs(verified_df: DataFrame) -> DataFrame:
    return verified_df.filter("linked").select("left_id", "right_id")


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the text index of each hash."""
    words = Words(pc.ascii_lower(texts))
    shingle_lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(
        shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
    )
    hashes = words.run_hashes(
        concat_ranges(words.offsets[:-1], shingle_counts),
        np.repeat(shingle_lengths, shingle_counts),
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first], lengths_to_parent_indices(shingle_counts)[is_first]


def _build_ordered_sets(shingle_words: int, min_percent: int, block: Block) -> list:
    """Build each document's list of shingles shared with other texts, rarest first, and the prefix of that list.

    Shingles unique to one text sort first and cannot match, so only their count is kept. When they fill the whole
    prefix, as in most documents, the document cannot match any other and none of its shingles are kept.
    """
    hashes, doc_indices = _build_shingle_sets(block.texts, shingle_words)
    sizes = np.bincount(doc_indices, minlength=len(block.doc_ids))
    frequencies = block.counts(hashes)
    shared_sizes = np.bincount(doc_indices[frequencies > 1], minlength=len(sizes))
    min_overlap = np.maximum(-(-min_percent * sizes // 100), 1)
    prefix_sizes = np.where(block.is_original, shared_sizes - min_overlap + 1, 0).clip(
        min=0
    )
    shared_sizes[prefix_sizes == 0] = 0

    shared_indices = np.flatnonzero((frequencies > 1) & (prefix_sizes > 0)[doc_indices])
    shared_hashes = hashes[
        shared_indices[
            np.argsort(
                doc_indices[shared_indices] << 32 | frequencies[shared_indices],
                kind="stable",
            )
        ]
    ].view(np.int64)
    offsets = lengths_to_offsets(shared_sizes)
    positions = concat_ranges(offsets[:-1], prefix_sizes)
    set_ends = np.repeat(offsets[1:], prefix_sizes)
    buckets = shared_hashes % _SUFFIX_PARTS
    running_counts = (
        lengths_to_offsets(buckets == bucket) for bucket in range(_SUFFIX_PARTS)
    )
    suffix_counts = np.column_stack(
        [counts[set_ends] - counts[positions + 1] for counts in running_counts]
    )
    suffixes = to_list_array(
        suffix_counts.astype(np.int32).ravel(),
        _SUFFIX_PARTS * np.arange(len(positions) + 1),
    )
    prefix = pa.StructArray.from_arrays(
        [shared_hashes[positions], suffixes], ["shingle", "suffix"]
    )
    return [
        block.doc_ids,
        np.where(sizes > 0, block.original_ids, block.doc_ids),
        sizes,
        shared_sizes,
        to_list_array(shared_hashes, offsets),
        to_list_array(prefix, lengths_to_offsets(prefix_sizes)),
    ]
