"""Tests for secret scanning, using plain regular expressions as the reference. All keys and passwords are fake."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shelfcast.llm.credentials import (
    BASE_KINDS,
    Ownership,
    redact_live_secrets,
    scan_secrets,
)
from shelfcast.llm.queries import secret_scan
from shelfcast.llm.spans import format_spans
from shelfcast.llm.tables import read_corpus_table
from tests.llm.corpora import (
    collect_row_counts,
    generate_texts,
    sha256,
    table,
    with_edge_case_rows,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def find_expected_spans(text):
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return ",".join(span for _, _, span in matches)


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        *" :=\"'😀\n",
        "token",
        "API_KEY",
        "Passwd: ",
        "toKen=",
        "AKIA",
        "TEST0000",
        "0123456789ab",
        "fffff",
    ]
    texts = [
        "token: token: abcdefg secret=abcdef",
        "f" * 300_000,
        "é token=abcdef " * 10_000,
        "token" + " " * 300_000,
    ]
    rows = with_edge_case_rows(
        [*texts, *generate_texts(random.Random(1), fragments, 3000, 14)]
    )
    scanned_df = scan_secrets(
        table(spark, [(*row, None) for row in rows], DOCUMENTS_SCHEMA)
    )
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(*BASE_KINDS))
    assert collect_row_counts(
        scanned_df.select("doc_id", format_spans(base_spans))
    ) == Counter((doc_id, find_expected_spans(text)) for doc_id, text in rows)


def test_ownership_separates_examples_from_live_secrets(spark):
    rows = [
        ("token=copied123 madeUp1xCopied2yEverywhere", f"owner{i % 3}", i)
        for i in range(5)
    ]
    rows += [
        ("token=private12 madeUp1xHeld2yByOneOwner", "owner0", i % 7) for i in range(20)
    ]
    rows += [
        ("password=changeme", None, None),
        ("db://user:madeup99@host.example", None, None),
    ]
    docs_df = table(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        f"{DOCUMENTS_SCHEMA}, project int",
    )
    secrets_df = scan_secrets(docs_df, Ownership(repository="project")).select(
        F.inline("secrets")
    )
    assert collect_row_counts(
        secrets_df.select("kind", "verdict", "n_owners", "n_repositories")
    ) == {
        ("assign", "example", 3, 5): 5,
        ("assign", "live", 1, 7): 20,
        ("opaque", "live", 1, 7): 20,
        ("assign", "placeholder", 1, 1): 1,
        ("url_password", "live", 1, 1): 1,
    }


def test_redacts_only_live_secrets(spark):
    overlapping_secrets = f"\ufeff😀 token = {'0a' * 12}\ufeffé {'1b' * 12}"
    rows = [
        (1, overlapping_secrets, "a"),
        (1, overlapping_secrets, "a"),
        (None, "passwd:abcdef!", None),
        (2, None, "a"),
    ]
    rows += [(3, "password=changeme", "a"), (4, "é secret=abcdef " * 10_000, "a")]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    redacted_df = redact_live_secrets(docs_df, marker="#")
    assert redacted_df.columns == docs_df.columns
    expected = [(1, "\ufeff😀 #\ufeffé #")] * 2 + [
        (None, "#!"),
        (2, None),
        (3, "password=changeme"),
    ]
    expected += [(4, "é # " * 10_000)]
    assert collect_row_counts(redacted_df.select("doc_id", "text")) == Counter(expected)


def test_secret_scan_matches_reference_on_sample_corpus(spark, sample):
    text_by_id = dict(
        read_corpus_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    report = secret_scan(spark, sample).collect()
    assert len(report) == len(text_by_id)
    for row in report:
        expected_spans = find_expected_spans(text_by_id[row.doc_id])
        assert row[1:6] == (
            *(expected_spans.count(kind) for kind in BASE_KINDS),
            sha256(expected_spans),
            expected_spans,
        )
