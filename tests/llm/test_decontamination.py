"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfcast.llm.decontamination import MAX_INDEX_BYTES, find_contamination
from tests.llm.corpora import (
    ASCII_LOWER,
    collect_row_counts,
    table,
    with_edge_case_rows,
    generate_words,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )
    )


def brute_force_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - 12, 1) if tokens else 0):
            ngram_index[tokens[start : start + 13]].add(item_id)
    for doc_id, text in {(doc_id, text or "") for doc_id, text in rows}:
        tokens = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[tokens[start : start + size]] - {None}
        yield doc_id, len(tokens), len(hit_positions), tuple(
            sorted(map(str, item_ids))
        ), 0 < len(tokens) <= 20 * len(hit_positions)


@pytest.mark.parametrize("max_index_bytes", [MAX_INDEX_BYTES, 20_000])
def test_contamination_matches_brute_force(spark, max_index_bytes):
    rng = random.Random(1)
    long_item = generate_words(rng, 40)
    single_ngram = generate_words(rng, 13)
    items = [
        (2, " ".join(long_item)),
        (10, ", ".join(long_item[5:25])),
        (4, "Lonely"),
        *[(3, " ".join(single_ngram))] * 2,
    ]
    items += [
        (5, "two words"),
        (6, "a b c d e"),
        (None, "no id here"),
        (7, None),
        (8, "?!"),
        (9, "la " * 20),
    ]
    texts = [
        long_item,
        long_item[:12],
        long_item[3:17] + ["gap"] + long_item[17:],
        ["la"] * 30_000,
        generate_words(rng, 30_000) + single_ngram,
    ]
    texts += [
        generate_words(rng, 247) + single_ngram,
        single_ngram + generate_words(rng, 248),
        single_ngram[1:],
        single_ngram[:-1],
    ]
    texts = [
        *map(" ".join, texts),
        "_".join(single_ngram).replace("w", "W"),
        " ".join(single_ngram).upper(),
    ]
    rows = with_edge_case_rows(
        [*texts, "LONELY two-words a b c d e no id here lonely", "words two a b c d"]
    )

    result_df = find_contamination(
        table(spark, rows),
        table(spark, items, BENCHMARK_SCHEMA),
        max_index_bytes=max_index_bytes,
    )
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in result_df.collect()
    ]
    assert Counter(actual) == Counter(brute_force_contamination(rows, items))


def test_empty_benchmark_produces_no_hits(spark):
    result_df = find_contamination(
        table(spark, [(1, "some words"), (2, None)]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_row_counts(result_df.select("n_words", "n_hit", "contaminated")) == {
        (2, 0, False): 1,
        (0, 0, False): 1,
    }
