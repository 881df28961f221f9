"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfcast.execution import create_small_dataframe
from shelfcast.llm import jaccard, staging
from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard import JaccardJoin
from tests.llm.corpora import (
    collect_row_counts,
    table,
    with_edge_case_rows,
    generate_words,
)
from tests.support import get_query_plan

# Make a hot key with a few thousand rows trigger AQE skew handling, as it would in a corpus too large to broadcast.
SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def get_shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_near_duplicates(rows):
    shingles = {
        doc_id: get_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    pairs = combinations(sorted(shingles), 2)
    edges = {
        (a, b)
        for a, b in pairs
        if 0
        < 75 * len(shingles[a] | shingles[b])
        <= 100 * len(shingles[a] & shingles[b])
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return edges, Counter(
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    )


def apply_random_edits(rng, words, num_edits):
    edited = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randrange(3)] = generate_words(
            rng, rng.randrange(3)
        )
    return edited


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = []
    for _ in range(25):
        original = generate_words(rng, rng.randint(25, 120))
        texts += [apply_random_edits(rng, original, rng.randrange(5)) for _ in range(8)]
    chain_words = generate_words(rng, 200)
    threshold_words = generate_words(rng, 104)
    texts += [chain_words[start : start + 80] for start in range(0, 120, 10)]
    texts += [threshold_words, threshold_words[:79], threshold_words[26:]]
    texts += [generate_words(rng, rng.randint(1, 60), vocabulary=2) for _ in range(40)]
    rng.shuffle(texts)
    return with_edge_case_rows(
        [*map(" ".join, texts), "Two\tWords", "two words\n", "Éa", "éa"]
    )


@pytest.fixture(scope="module")
def join(spark, rows):
    return JaccardJoin(table(spark, rows), block_bytes=10_000)


def test_components_match_brute_force(join, rows):
    assert collect_row_counts(join.components()) == brute_force_near_duplicates(rows)[1]


def test_link_counts_include_edges_across_tiles(join, rows, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_DOCUMENTS", 3)
    edges, documents = brute_force_near_duplicates(rows)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    assert collect_row_counts(join.link_counts()) == Counter(
        (doc_id, degrees[doc_id]) for doc_id, _, _ in documents
    )


def test_merges_large_components_without_verifying_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    short_doc = generate_words(rng, 60)
    long_doc = generate_words(rng, 30_000)
    texts = [" ".join([*short_doc, f"own{i}"]) for i in range(1500)] + [
        " ".join(short_doc)
    ] * 500
    rows = list(
        enumerate(
            [
                *texts,
                " ".join(long_doc),
                " ".join(apply_random_edits(rng, long_doc, 200)),
            ]
        )
    )
    verified_dfs = []
    original_verify = JaccardJoin._verify
    monkeypatch.setattr(
        JaccardJoin,
        "_verify",
        lambda *args: verified_dfs.append(original_verify(*args)) or verified_dfs[-1],
    )

    components_df = JaccardJoin(table(spark, rows)).components()
    assert collect_row_counts(components_df.select("component_id")) == {
        (0,): 2000,
        (2000,): 2,
    }
    assert sum(pairs_df.count() for pairs_df in verified_dfs) == 1501


def test_additional_pivots_do_not_change_components(join, rows, monkeypatch):
    monkeypatch.setattr(jaccard, "_AFFORDABLE_COMPARISONS", 0)
    assert collect_row_counts(join.components()) == brute_force_near_duplicates(rows)[1]


def test_randomly_ordered_chain_forms_one_component(spark):
    nodes = random.Random(3).sample(range(12), 12)
    edges_df = create_small_dataframe(
        spark,
        [*zip(nodes, nodes[1:]), (50, 50), (61, 60), (60, 61)],
        "one long, other long",
    )
    assert collect_row_counts(connected_components(edges_df)) == Counter(
        [*((node, 0) for node in range(1, 12)), (61, 60)]
    )


def test_hot_shingles_and_texts_trigger_skew_join(spark, monkeypatch):
    monkeypatch.setattr(staging, "MAX_BROADCAST_VALUES", 0)
    session = spark.newSession()
    for name, value in SKEW_SETTINGS.items():
        session.conf.set(name, value)
    shared_text = " ".join(generate_words(random.Random(4), 10))

    skewed_join = JaccardJoin(
        table(
            session, ((doc_id, f"{shared_text} own{doc_id}") for doc_id in range(3000))
        )
    )
    postings_df = skewed_join._postings()
    pairs_df = skewed_join._pairs_with_pivots(postings_df, postings_df, F.col("doc_id"))
    assert collect_row_counts(pairs_df) == Counter(
        (0, doc_id) for doc_id in range(1, 3000)
    )
    assert "skew=true" in get_query_plan(pairs_df)

    counts_df = JaccardJoin(
        table(session, enumerate([shared_text] * 3000))
    ).link_counts()
    assert collect_row_counts(counts_df) == Counter(
        (doc_id, 2999) for doc_id in range(3000)
    )
    assert "skew=true" in get_query_plan(counts_df)
