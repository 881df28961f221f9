"""Cross-document substring deduplication using difference-cover anchors.

A difference cover modulo ``period`` is a set of residues whose differences give every residue. Any window shared by
two texts therefore has a word among its first ``period`` that is at a cover position in both. Only the n-grams that
start at these positions, the anchors, are hashed and counted across the corpus. Each duplicate anchor is extended to
the windows that contain it, and only those candidate windows are compared.
"""

import math
from functools import partial
from itertools import combinations, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import (
    to_list_array,
    split_bytes,
    lengths_to_parent_indices,
    concat_ranges,
)
from shelfcast.llm.blocks import BLOCK_BYTES, Block, Corpus, Occurrences
from shelfcast.llm.words import SECOND_HASH_BASE, Words

WINDOW_WORDS = 50
# Periods with a perfect difference cover, where every difference occurs once: 31 needs only 6 positions.
_PERIODS = (1, 3, 7, 13, 21, 31)
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


class _DifferenceCover(NamedTuple):
    window_words: int
    period: int
    residues: tuple[int, ...]

    @property
    def anchor_words(self) -> int:
        return self.window_words - self.period + 1


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation, using hashes of at least 64 bits. Returns
    each document's ``n_words``, ``n_removed``, ``removed`` word index ranges (end exclusive) and ``kept_text``, the
    remaining words joined by single spaces.

    Null text is treated as empty. Texts shorter than a window keep all their words, even if they are duplicates, as
    do passages repeated only under the same id. Duplicate rows produce one row, distinct texts that share an id
    produce one row each, and rows with a null id are dropped.
    """
    period = max(
        period for period in _PERIODS if period <= math.ceil(2 * window_words / 3)
    )
    cover = _DifferenceCover(window_words, period, difference_cover(period))
    corpus = Corpus(docs, block_bytes)
    anchor_counts = corpus.count(
        lambda block: _find_anchors(cover, block, Words(block.texts))[2]
    )
    first_doc_ids = corpus.find_first_holders(
        lambda block: _extend_anchors(cover, block, Words(block.texts))[1],
        anchor_counts,
    )
    return corpus.map(
        partial(_remove_repeated_windows, cover),
        _RESULT_SCHEMA,
        anchor_counts,
        first_doc_ids,
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Find a minimum-size set of residues whose differences give every residue modulo ``period``."""
    candidates = (
        (0, *rest)
        for size in count(math.isqrt(period - 1))
        for rest in combinations(range(1, period), size)
    )
    return next(
        residues
        for residues in candidates
        if len({(a - b) % period for a in residues for b in residues}) == period
    )


def _find_anchors(
    cover: _DifferenceCover, block: Block, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's document index, start word index and hash. Exact duplicate documents need no anchors."""
    is_eligible = block.is_original & (words.counts >= cover.window_words)
    last_starts = np.where(is_eligible, words.counts - cover.anchor_words, -1)
    period_counts = last_starts // cover.period + 1
    doc_indices = np.repeat(
        lengths_to_parent_indices(period_counts), len(cover.residues)
    )
    positions = np.add.outer(
        cover.period * concat_ranges(0, period_counts), cover.residues
    ).ravel()
    in_bounds = positions <= last_starts[doc_indices]
    anchor_starts = (words.offsets[doc_indices] + positions)[in_bounds]
    return (
        doc_indices[in_bounds],
        anchor_starts,
        words.run_hashes(anchor_starts, cover.anchor_words),
    )


def _extend_anchors(
    cover: _DifferenceCover, block: Block, words: Words
) -> tuple[np.ndarray, Occurrences]:
    """Return the start word indices and occurrences of the windows that contain a duplicate anchor."""
    doc_indices, anchor_starts, hashes = _find_anchors(cover, block, words)
    is_duplicate = block.counts(hashes) > 1
    doc_indices = doc_indices[is_duplicate]
    anchor_starts = anchor_starts[is_duplicate]
    min_starts = np.maximum(
        anchor_starts - cover.period + 1, words.offsets[doc_indices]
    )
    max_starts = np.minimum(
        anchor_starts, words.offsets[doc_indices + 1] - cover.window_words
    )
    starts, ends = _merge_ranges(min_starts, max_starts + 1, doc_indices)

    window_starts = concat_ranges(starts, ends - starts)
    doc_ids = np.repeat(
        block.doc_ids[_get_document_indices(words, starts)], ends - starts
    )
    hashes = words.run_hashes(window_starts, cover.window_words)
    return window_starts, Occurrences(
        doc_ids,
        hashes,
        words.run_hashes(window_starts, cover.window_words, SECOND_HASH_BASE),
    )


def _remove_repeated_windows(cover: _DifferenceCover, block: Block) -> list:
    words = Words(block.texts)
    window_starts, occurrences = _extend_anchors(cover, block, words)
    duplicate_doc_window_counts = np.where(
        block.is_original, 0, words.counts - cover.window_words + 1
    ).clip(min=0)
    duplicate_starts = window_starts[
        block.first_holders(occurrences) < occurrences.doc_ids
    ]
    duplicate_starts = np.sort(
        np.concatenate(
            [
                duplicate_starts,
                concat_ranges(words.offsets[:-1], duplicate_doc_window_counts),
            ]
        )
    )
    starts, ends = _merge_ranges(
        duplicate_starts,
        duplicate_starts + cover.window_words,
        _get_document_indices(words, duplicate_starts),
    )

    doc_offsets = words.offsets[_get_document_indices(words, starts)]
    removed_ranges = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    kept_indices = np.delete(
        np.arange(len(words.starts)), concat_ranges(starts, ends - starts)
    )
    kept_offsets = np.searchsorted(kept_indices, words.offsets)
    gaps_and_words = split_bytes(
        words.data, np.append(0, np.column_stack([words.starts, words.ends]))
    )
    kept_words = to_list_array(
        gaps_and_words.take(2 * kept_indices + 1).cast(pa.binary()), kept_offsets
    )
    return [
        block.doc_ids,
        words.counts,
        words.counts - np.diff(kept_offsets),
        to_list_array(removed_ranges, np.searchsorted(starts, words.offsets)),
        pc.binary_join(kept_words, b" ").view(pa.string()),
    ]


def _get_document_indices(words: Words, word_indices: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.offsets, word_indices, side="right") - 1


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each document. Starts and ends must both be sorted ascending."""
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    return starts[is_new_range], ends[np.roll(is_new_range, -1)]
