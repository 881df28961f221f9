"""Tests for the language, quality and license classifiers on held-out texts."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.language import UNDETERMINED, detect_language, train_dictionaries
from shelfcast.llm.licenses import find_license_notices, train_license_model
from shelfcast.llm.quality import TrainingConfig, predict_quality, train_quality_model
from shelfcast.llm.queries import document_languages, license_scan, quality_scores
from shelfcast.llm.tables import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    table,
    with_edge_case_rows,
    generate_words,
)
from tests.support import to_pandas

LABELS_SCHEMA = "doc_id long, quality int"
# Two synthetic languages.
SYLLABLES = {
    "north": "skri vald horn gust bjer".split(),
    "south": "lama pelo cito nuna reza".split(),
}


def generate_text(rng, language, word_count):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(word_count)
    )


def evaluate_column(spark, texts, column):
    """Evaluate a column expression on the texts and edge cases, and return the results keyed by text."""
    rows = with_edge_case_rows(texts)
    results = table(spark, rows).select("text", column).collect()
    assert len(results) == len(rows)
    return dict(results)


def test_detects_language_of_held_out_documents(spark, sample):
    result_pdf = to_pandas(
        document_languages(spark, sample).join(
            read_corpus_table(spark, sample, "documents"), "doc_id"
        )
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.98
    assert result_pdf.score.between(0, 1).all() and result_pdf.rejected.mean() < 0.01


def test_language_detection_uses_full_text_and_handles_edge_cases(spark):
    rng = random.Random(1)
    train_rows = [
        (doc_id, generate_text(rng, language, 80), language)
        for doc_id, language in enumerate([*SYLLABLES] * 10)
    ]
    train_rows += [
        train_rows[0],
        (None, None, "north"),
        (50, "words", None),
        (51, "123", "digits"),
    ]
    dictionaries = train_dictionaries(
        table(spark, train_rows, "doc_id long, text string, lang string"),
        sample_documents=5,
    )
    assert dictionaries.keys() == SYLLABLES.keys()

    short_text = generate_text(rng, "north", 8).upper()
    long_text = (
        f"{generate_text(rng, 'north', 2000)} {generate_text(rng, 'south', 30_000)}"
    )
    predictions = evaluate_column(
        spark, [short_text, long_text], detect_language("text", dictionaries)
    )
    assert [predictions[text][::2] for text in (short_text, long_text, "x")] == [
        ("north", False),
        ("south", False),
        ("north", True),
    ]
    assert {predictions[text] for text in (None, "", "!!! 123 ???")} == {
        (UNDETERMINED, 0.0, True)
    }

    def detect_with(**custom_dictionaries):
        return evaluate_column(
            spark, [short_text], detect_language("text", custom_dictionaries)
        )[short_text]

    assert detect_with(b=dictionaries["north"], a=dictionaries["north"]) == (
        "a",
        0.0,
        True,
    )
    assert detect_with(north=dictionaries["north"])[::2] == ("north", False)
    assert detect_with() == (UNDETERMINED, 0.0, True)


def test_predicts_quality_of_held_out_documents(spark, sample):
    result_pdf = to_pandas(
        quality_scores(spark, sample).join(
            read_corpus_table(spark, sample, "labels"), "doc_id"
        )
    )
    assert (result_pdf.predicted == result_pdf.quality)[
        result_pdf.held_out
    ].mean() > 0.97
    assert result_pdf.score.between(0, 1).all()


def test_quality_model_learns_word_order_regardless_of_partitioning(spark):
    rng = random.Random(2)
    phrases = ["good not bad", "bad not good"]
    rows = with_edge_case_rows(
        " ".join([*generate_words(rng, 5), phrases[i % 2]]) for i in range(600)
    )
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(-2, 598)] + [
        (None, 1),
        (0, None),
        (2, 0),
        (4, 7),
        (598, 0),
    ]
    docs_df = table(spark, rows)
    config = TrainingConfig(max_documents=500, shard_documents=200)
    weights = train_quality_model(docs_df, table(spark, labels, LABELS_SCHEMA), config)
    assert np.allclose(
        weights,
        train_quality_model(
            docs_df.coalesce(1), table(spark, labels[::-1], LABELS_SCHEMA), config
        ),
    )

    texts = [f"some other words {phrase}" for phrase in phrases] + [
        f"{phrases[1]} " * 30_000
    ]
    scores = evaluate_column(spark, texts, predict_quality("text", weights))
    assert scores[texts[0]] > 0.8 > 0.2 > max(scores[texts[1]], scores[texts[2]])
    assert scores[None] == scores[""] == scores[" \t\n"] and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_quality_score_defaults_to_half_without_labels(spark):
    weights = train_quality_model(
        table(spark, [(1, "text")]), table(spark, [], LABELS_SCHEMA)
    )
    assert set(
        evaluate_column(spark, ["text"], predict_quality("text", weights)).values()
    ) == {0.5}


@pytest.fixture(scope="module")
def notices(spark):
    return find_license_notices(
        "text",
        train_license_model(
            table(spark, with_edge_case_rows(["Plain words in the corpus."]))
        ),
    )


def test_classifies_unseen_license_notices_without_false_positives(spark, notices):
    expected = {
        "Use of this library is subject to the MIT licence.": ["MIT"],
        "Copyright 2011 Somebody. All rights reserved.": ["proprietary"],
        "All rights reserved. Use of this source code is governed by a\nBSD-style license.": [
            "BSD"
        ],
        "# Published under the GNU Lesser\n# General Public License, v2.1.": ["LGPL"],
        "Covered by the GNU General Public License v3.\nPhotos: CC BY-SA 4.0.": [
            "GPL",
            "CC-BY-SA",
        ],
        'Licensed under the Apache License, Version 2.0 (the "License");': ["Apache"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
            "MPL"
        ],
        "Text is shared under Creative Commons Attribution-NonCommercial 3.0.": [
            "CC-BY-NC"
        ],
        "Released under the Frobnitz License.": [],
        "The MIT campus is open to the general public.": [],
        "Your fishing license is valid under the terms of the park.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    actual = evaluate_column(
        spark, expected, F.filter(notices, lambda notice: notice["confirmed"])["kind"]
    )
    assert actual == expected


def test_locates_license_notice_at_end_of_long_text(spark, notices):
    text = "Ünrelated 😀 words.\n" * 20_000 + "Released under the MIT License.\r\n"
    (notice,) = evaluate_column(spark, ["é", text], notices)[text]
    assert text[notice.start : notice.end] == "Released under the MIT License."
    assert 0.5 < notice.probability < 1 and notice.similarity == 1


def test_license_scan_finds_notices_in_sample_corpus(spark, sample):
    patterns = {
        "Apache": "apache",
        "CC-BY-NC": "by-nc",
        "GPL": "gnu",
        "MIT": r"mit\W+license",
        "proprietary": "reserved",
    }
    result_pdf = to_pandas(
        license_scan(spark, sample).join(
            read_corpus_table(spark, sample, "documents"), "doc_id"
        )
    )
    for family, pattern in patterns.items():
        has_match = result_pdf.text.str.contains(rf"(?i)\b{pattern}\b")
        assert has_match.any()
        assert (result_pdf.licenses.str.contains(family) != has_match).sum() <= 1
    assert set(",".join(result_pdf.licenses).split(",")) == {"", *patterns}
