"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Features are unigrams and bigrams of both words and word shapes. Shape features let the model detect all-caps text,
symbol noise and repeated words even when the words are out of vocabulary.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    splitmix64_finalize,
    lengths_to_parent_indices,
    sliced_udf,
    iter_slices,
)
from shelfcast.llm.staging import store
from shelfcast.llm.tables import select_id_and_text
from shelfcast.llm.words import Words, hash_bigrams

FEATURE_BITS = 19
NUM_FEATURES = 1 << FEATURE_BITS
_INTERCEPT_INDEX = NUM_FEATURES


class TrainingConfig(NamedTuple):
    """Training sample limit, target shard size and FTRL hyperparameters."""

    max_documents: int = 16_000
    shard_documents: int = 2_000
    epochs: int = 4
    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.1


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Return the fitted feature weights, intercept last. ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1.

    Up to ``config.max_documents`` labelled documents are sampled by hash. Shards are trained in parallel, each in a
    deterministic order, and their weights are averaged, so the model does not depend on the partitioning.

    Null ids and invalid labels are ignored. Duplicate rows count once, and conflicting labels are averaged.
    All weights are 0 if there are no labelled documents.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    targets = matched_labels.groupBy("doc_id").agg(F.avg("quality").alias("target"))
    sample = store(
        targets.orderBy(F.xxhash64("doc_id"), "doc_id").limit(config.max_documents)
    )
    shard_count = math.ceil(max(sample.count(), 1) / config.shard_documents)

    examples = select_id_and_text(docs).join(F.broadcast(sample), "doc_id").distinct()
    averaged_weights = (
        examples.withColumn("shard", F.pmod(F.hash("doc_id"), shard_count))
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _train_shard(shard, config), "feature long, weight double"
        )
        .groupBy("feature")
        .agg(F.round(F.sum("weight") / shard_count, 9).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(NUM_FEATURES + 1)
    weights[averaged_weights["feature"].to_numpy()] = averaged_weights[
        "weight"
    ].to_numpy()
    return weights


def predict_quality(text: Column | str, weights: np.ndarray) -> Column:
    """Predict the probability of quality 1 from the full text. Null or wordless texts use only the intercept."""

    def score(texts: pa.Array) -> pa.Array:
        row_indices, features, values = _build_sparse_vectors(texts)
        return pa.array(
            _sigmoid(
                weights[_INTERCEPT_INDEX]
                + np.bincount(row_indices, weights[features] * values, len(texts))
            )
        )

    return sliced_udf(score, "double")(text)


def _train_shard(shard: pa.Table, config: TrainingConfig) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    examples = []
    for texts in iter_slices(shard["text"].combine_chunks()):
        row_indices, features, values = _build_sparse_vectors(texts)
        for start, end in pairwise(
            np.searchsorted(row_indices, np.arange(len(texts) + 1))
        ):
            examples.append(
                (
                    np.append(features[start:end], _INTERCEPT_INDEX),
                    np.append(values[start:end], 1),
                )
            )
    targets = shard["target"].to_numpy()

    def compute_weights(linear_terms: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Minimise the cumulative regularised loss. A weight is exactly 0 where ``abs(linear_terms) <= l1``."""
        quadratic_terms = (config.beta + norms) / config.alpha + config.l2
        return (
            linear_terms.clip(-config.l1, config.l1) - linear_terms
        ) / quadratic_terms

    linear_terms, gradient_norms = np.zeros((2, NUM_FEATURES + 1))
    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for example_index in rng.permutation(len(examples)):
            features, values = examples[example_index]
            linear_term = linear_terms[features]
            norm = gradient_norms[features]
            weights = compute_weights(linear_term, norm)
            gradient = (_sigmoid(weights @ values) - targets[example_index]) * values
            updated_norm = np.sqrt(norm**2 + gradient**2)
            linear_terms[features] = (
                linear_term + gradient - (updated_norm - norm) / config.alpha * weights
            )
            gradient_norms[features] = updated_norm

    weights = compute_weights(linear_terms, gradient_norms)
    return pa.table(
        {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
    )


def _build_sparse_vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO row indices, feature indices and values. Each value is sqrt(n-gram count / word count)."""
    words = Words(texts)
    bigram_starts = np.flatnonzero(words.has_successor())
    row_prefixes = lengths_to_parent_indices(words.counts).view(np.uint64) << np.uint64(
        FEATURE_BITS
    )
    keys = []
    for hashes in (words.hashes, _hash_word_shapes(words, bigram_starts)):
        for prefixes, ngram_hashes in (
            (row_prefixes, hashes),
            (row_prefixes[bigram_starts], hash_bigrams(hashes, bigram_starts)),
        ):
            keys.append(prefixes | ngram_hashes >> np.uint64(64 - FEATURE_BITS))
    unique_keys, counts = np.unique(
        np.concatenate(keys).view(np.int64), return_counts=True
    )
    row_indices = unique_keys >> FEATURE_BITS
    return (
        row_indices,
        unique_keys & (NUM_FEATURES - 1),
        np.sqrt(counts / words.counts[row_indices]),
    )


def _hash_word_shapes(words: Words, bigram_starts: np.ndarray) -> np.ndarray:
    """Hash the character classes of each word's first and last byte, and whether it repeats the previous word."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last, symbol in (
        ("a", "z", "a"),
        ("A", "Z", "A"),
        ("0", "9", "0"),
        ("\x80", "\xff", "a"),
    ):
        char_classes[ord(first) : ord(last) + 1] = ord(symbol)
    is_repeat = np.zeros(len(words.hashes), np.uint64)
    is_repeat[bigram_starts + 1] = (
        words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
    )
    return splitmix64_finalize(
        char_classes[words.data[words.starts]] * 512
        + char_classes[words.data[words.ends - 1]] * 2
        + is_repeat
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
