"""Test substring deduplication against a brute-force index of all token windows."""

import random
from collections import Counter

import pytest

from shelfcast.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.corpora import table, with_edge_case_rows, generate_words


def brute_force(rows, window_size):
    distinct_docs = {
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    }
    first_doc_by_window, results = {}, Counter()
    for doc_id, text in sorted(distinct_docs):
        tokens, removed_positions = text.encode().split(), set()
        for start in range(len(tokens) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(tokens[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        deduped_text = b" ".join(
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        ).decode()
        results[
            doc_id,
            len(tokens),
            len(removed_positions),
            frozenset(removed_positions),
            deduped_text,
        ] += 1
    return results


def test_difference_cover_of_31_has_six_offsets():
    assert difference_cover(31) == (0, 1, 3, 8, 12, 18)


@pytest.mark.parametrize("size", [50, 4])
def test_removes_repeated_passages_at_every_alignment(spark, size):
    rng = random.Random(size)
    passage = generate_words(rng, size)
    long_doc = generate_words(rng, 30_000)
    self_repeated = generate_words(rng, 2 * size)
    texts = [
        passage,
        long_doc,
        long_doc[7_000:9_003],
        self_repeated + self_repeated,
        ["la"] * 200,
        ["la"] * (size + 3),
        passage[1:],
        passage[1:],
    ]
    for offset in range(62):
        texts.append(
            generate_words(rng, offset)
            + passage[: size - offset % 2]
            + generate_words(rng, offset % 3)
        )
        texts.append(
            generate_words(rng, rng.randrange(31))
            + long_doc[101 * offset :][:size]
            + long_doc[:size][: 2 * offset]
        )
    texts += [generate_words(rng, 70, vocabulary=3) for _ in range(10)]
    rng.shuffle(texts)
    rows = with_edge_case_rows(
        [
            *(rng.choice([" ", "\n", " \t"]).join(text) for text in texts),
            " ".join(passage).upper(),
        ]
    )
    duplicate_text = " ".join(generate_words(rng, size))
    rows += [
        (900, duplicate_text),
        (900, f"{duplicate_text} more"),
        (901, duplicate_text),
    ]

    result_df = remove_repeated_passages(table(spark, rows), size, block_bytes=40_000)
    actual = Counter(
        (
            doc_id,
            n_words,
            n_removed,
            frozenset(position for span in removed_spans for position in range(*span)),
            deduped_text,
        )
        for doc_id, n_words, n_removed, removed_spans, deduped_text in result_df.collect()
    )
    assert actual == brute_force(rows, size)
