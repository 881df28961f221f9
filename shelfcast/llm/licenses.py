"""License notice detection using a paragraph classifier whose predictions are confirmed against templates.

The classifier is a multinomial logistic regression over the unigrams and bigrams found in license phrases. License
families are trained on their templates, augmented with random context, and the ``UNKNOWN`` class on paragraphs from the
corpus itself. The temperature and the ``UNKNOWN`` bias are calibrated on held-out examples.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.execution import collect_bounded
from shelfcast.llm.arrays import (
    to_list_array,
    split_bytes,
    to_bytes_and_offsets,
    lengths_to_parent_indices,
    find_indices,
    sliced_udf,
)
from shelfcast.llm.license_templates import (
    NOTICE_SUFFIXES,
    HARD_NEGATIVES,
    NOTICE_PREFIXES,
    TEMPLATES,
)
from shelfcast.llm.words import ALPHANUMERIC_MASK, Words, hash_bigrams

UNKNOWN = "unknown"
SAMPLE_PARAGRAPHS = 1000
MIN_SIMILARITY = 0.7
_EXAMPLES_PER_TEMPLATE = 30
# Minimum number of shared bigrams for a paragraph that is only a fragment of a template to reach full similarity.
_MIN_FRAGMENT_PAIRS = 12
_NOTICE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
        "confirmed": pa.bool_(),
    }
)


class _ParagraphVectors(NamedTuple):
    """Sparse binary vectors: paragraph ``p`` has the feature indices ``features[offsets[p]:offsets[p + 1]]``."""

    features: np.ndarray
    offsets: np.ndarray
    word_counts: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return one row per paragraph, containing its dot product with each row of ``weights``."""
        paragraph_indices = lengths_to_parent_indices(np.diff(self.offsets))
        return np.column_stack(
            [
                np.bincount(
                    paragraph_indices, row[self.features], len(self.word_counts)
                )
                for row in weights
            ]
        )


class _Vocabulary:
    """The classifier's n-gram vocabulary and the bigram features of each template."""

    def __init__(self, templates: Mapping[str, Sequence[str]]) -> None:
        phrases = [
            phrase for family_phrases in templates.values() for phrase in family_phrases
        ]
        words = _words(
            pa.array([*phrases, *NOTICE_PREFIXES, *NOTICE_SUFFIXES, *HARD_NEGATIVES])
        )
        self._words = np.unique(words.hashes)
        self._pairs = np.unique(
            hash_bigrams(words.hashes, np.flatnonzero(words.has_successor()))
        )
        self.size = len(self._words) + len(self._pairs)
        self._templates = {}
        for family, phrases in templates.items():
            vectors = self.vectors(pa.array(phrases))
            self._templates[family] = [
                self._pairs_of(vectors, index) for index in range(len(phrases))
            ]

    def vectors(self, paragraphs: pa.Array) -> _ParagraphVectors:
        """Encode each paragraph as a sparse binary vector over the vocabulary."""
        words = _words(paragraphs)
        row_offsets = lengths_to_parent_indices(words.counts) * self.size
        unigrams = find_indices(self._words, words.hashes)
        in_vocab = unigrams >= 0
        bigram_starts = np.flatnonzero(
            in_vocab & np.roll(in_vocab, -1) & words.has_successor()
        )
        bigrams = find_indices(self._pairs, hash_bigrams(words.hashes, bigram_starts))
        flat_indices = np.sort(
            np.append(
                (row_offsets + unigrams)[in_vocab],
                (row_offsets[bigram_starts] + len(self._words) + bigrams)[bigrams >= 0],
            )
        )
        flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
        offsets = np.searchsorted(
            flat_indices, np.arange(len(paragraphs) + 1) * self.size
        )
        return _ParagraphVectors(flat_indices % self.size, offsets, words.counts)

    def similarity(self, vectors: _ParagraphVectors, index: int, family: str) -> float:
        """Return the best bigram containment, in either direction, between a paragraph and the family's templates."""
        bigrams = self._pairs_of(vectors, index)
        size = max(vectors.word_counts[index] - 1, _MIN_FRAGMENT_PAIRS)
        return max(
            len(bigrams & template) / min(len(template) or 1, size)
            for template in self._templates[family]
        )

    def _pairs_of(self, vectors: _ParagraphVectors, index: int) -> set[int]:
        features = vectors.features[vectors.offsets[index] : vectors.offsets[index + 1]]
        return set(features[features >= len(self._words)].tolist())


class LicenseModel(NamedTuple):
    """A trained classifier: its classes, ``UNKNOWN`` first, each with a calibrated weight row and intercept."""

    classes: tuple[str, ...]
    wordings: _Vocabulary
    weights: np.ndarray
    intercepts: np.ndarray


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    sample_paragraphs: int = SAMPLE_PARAGRAPHS,
) -> LicenseModel:
    """Train on ``templates``, using one line from each of about ``sample_paragraphs`` documents as negative examples.

    Lines are sampled by hash, and those similar to a template are excluded. The corpus may be empty.
    """
    vocabulary = _Vocabulary(templates)
    classes = (UNKNOWN, *templates)
    sampled_lines = _sample_lines(docs, sample_paragraphs)
    sampled_vectors = vocabulary.vectors(pa.array(sampled_lines, pa.string()))
    negative_lines = [
        line
        for index, line in enumerate(sampled_lines)
        if all(
            vocabulary.similarity(sampled_vectors, index, family) < MIN_SIMILARITY
            for family in templates
        )
    ]
    class_names, texts = zip(*_generate_training_examples(templates, negative_lines))
    labels = np.array([classes.index(name) for name in class_names])
    vectors = vocabulary.vectors(pa.array(texts))
    holdout_mask = np.arange(len(labels)) % 5 == 0

    weights, intercepts = _fit(
        docs.sparkSession, vectors, labels, ~holdout_mask, vocabulary.size
    )
    scale, bias = _calibrate(
        (vectors.dot(weights) + intercepts)[holdout_mask], labels[holdout_mask]
    )
    return LicenseModel(classes, vocabulary, scale * weights, scale * intercepts + bias)


def find_license_notices(
    text: Column | str, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> Column:
    """Scan the full text and return a span for each paragraph classified as a license family, in text order.

    Each span has the family as its ``kind``, its ``probability``, its ``similarity`` to the family's closest template,
    and ``confirmed``, which is true if that reaches ``min_similarity``. A paragraph ends at an empty line or at a line
    that ends a sentence, so notices may be line-wrapped. Each paragraph gets one class; ties go to ``UNKNOWN``, then to
    the earlier family. A null or empty text has no notices.
    """

    def scan(texts: pa.Array) -> pa.Array:
        data, text_offsets = to_bytes_and_offsets(texts)
        offsets = np.union1d(text_offsets, _find_paragraph_breaks(data))
        vectors = model.wordings.vectors(split_bytes(data, offsets))
        probabilities = _softmax(vectors.dot(model.weights) + model.intercepts)
        predictions = probabilities.argmax(axis=1)
        notice_indices = np.flatnonzero(predictions)
        text_indices = (
            np.searchsorted(text_offsets, offsets[notice_indices], side="right") - 1
        )

        continuation_offsets = np.flatnonzero(
            np.frombuffer(data, np.uint8) & 0xC0 == 0x80
        )
        notices = []
        for index, text_index in zip(notice_indices, text_indices):
            start = offsets[index]
            byte_offsets = np.array(
                [
                    text_offsets[text_index],
                    start,
                    start + len(data[start : offsets[index + 1]].rstrip()),
                ]
            )
            text_start, start, end = byte_offsets - np.searchsorted(
                continuation_offsets, byte_offsets
            )
            family = model.classes[predictions[index]]
            similarity = model.wordings.similarity(vectors, index, family)
            confirmed = bool(similarity >= min_similarity)
            notices.append(
                (
                    family,
                    start - text_start,
                    end - text_start,
                    probabilities[index].max(),
                    similarity,
                    confirmed,
                )
            )
        return to_list_array(
            pa.array(notices, _NOTICE_TYPE),
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        )

    return sliced_udf(scan, from_arrow_type(pa.list_(_NOTICE_TYPE)).simpleString())(
        text
    )


def _words(paragraphs: pa.Array) -> Words:
    data, offsets = to_bytes_and_offsets(paragraphs)
    return Words(
        split_bytes(data.lower().replace(b"licence", b"license"), offsets),
        ALPHANUMERIC_MASK,
    )


def _find_paragraph_breaks(data: bytes) -> np.ndarray:
    values = np.frombuffer(data, np.uint8)
    line_ends = np.flatnonzero(values[2:] == ord("\n")) + 2
    last_bytes = np.where(
        values[line_ends - 1] == ord("\r"), values[line_ends - 2], values[line_ends - 1]
    )
    return line_ends[np.isin(last_bytes, list(b".!?\n"))] + 1


def _sample_lines(docs: DataFrame, sample_size: int) -> list[str]:
    """Sample lines by rate, because a limit would make every task emit up to ``sample_size`` full documents."""
    sampled = docs.where(
        F.pmod(F.xxhash64("doc_id", "text"), max(docs.count(), 1)) < sample_size
    ).where(F.col("text") != "")
    lines = F.split("text", "\n")
    line = F.get(lines, F.pmod(F.hash("text"), F.size(lines))).alias("line")
    return sorted(
        collect_bounded(
            sampled.select(line).distinct(), 2 * sample_size + 100, "sampled lines"
        )["line"].to_pylist()
    )


def _generate_training_examples(
    templates: Mapping[str, Sequence[str]], negative_lines: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Yield (label, paragraph) examples. Notices and negatives get the same context, so it cannot leak the label."""
    rng = random.Random(0)

    def maybe_choose(options: Sequence[str]) -> str:
        return rng.choice(options) if options and rng.random() < 0.4 else ""

    def add_context(text: str) -> str:
        return " ".join(
            [
                maybe_choose(negative_lines),
                maybe_choose(NOTICE_PREFIXES),
                text,
                maybe_choose(NOTICE_SUFFIXES),
            ]
        )

    for family, phrases in templates.items():
        for phrase, _ in product(phrases, range(_EXAMPLES_PER_TEMPLATE)):
            # Open licenses often include "All rights reserved" too, in which case the license grant takes precedence.
            yield family, f"{maybe_choose(['All rights reserved.', ''])} {add_context(phrase)}"
    for sentence, _ in product(
        ("", *HARD_NEGATIVES, *NOTICE_PREFIXES), range(_EXAMPLES_PER_TEMPLATE)
    ):
        yield UNKNOWN, add_context(sentence)
    for line in negative_lines:
        yield UNKNOWN, line


def _fit(
    spark: SparkSession,
    vectors: _ParagraphVectors,
    labels: np.ndarray,
    train_mask: np.ndarray,
    n_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    rows = [
        (
            float(label),
            Vectors.sparse(
                n_features, vectors.features[start:end], np.ones(end - start)
            ),
        )
        for label, (start, end), is_train in zip(
            labels, pairwise(vectors.offsets), train_mask
        )
        if is_train
    ]
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    model = estimator.fit(
        spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    )
    return (
        model.coefficientMatrix.toArray().copy(order="C"),
        model.interceptVector.toArray(),
    )


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and ``UNKNOWN`` bias that minimize log loss.

    As in Platt scaling, targets are smoothed by class size, so a finite sample never yields a probability of 1.
    """
    class_count = logits.shape[1]
    smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
    targets = np.where(
        np.arange(class_count) == labels[:, None],
        1 - smoothing,
        smoothing / (class_count - 1),
    )

    def log_loss(params: tuple[float, np.ndarray]) -> float:
        return -np.sum(
            targets * np.log(_softmax(params[0] * logits + params[1]) + 1e-300)
        )

    biases = np.outer(np.linspace(-3, 3, 13), np.arange(class_count) == 0)
    return min(product(np.geomspace(0.25, 4, 17), biases), key=log_loss)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
