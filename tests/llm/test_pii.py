"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shelfcast.llm.pii import BootstrapConfig, find_pii
from shelfcast.llm.queries import personal_data
from shelfcast.llm.spans import format_spans
from shelfcast.llm.tables import read_corpus_table
from tests.llm.corpora import (
    collect_row_counts,
    generate_texts,
    sha256,
    table,
    with_edge_case_rows,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_expected_spans(text):
    return ",".join(
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_pattern_spans_match_reference_regexes(spark):
    fragments = [
        *" .-+@_()😀é\n0",
        "a@b.example",
        "192.0.2.1",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+1 (202) 555-0100",
    ]
    rows = with_edge_case_rows(
        [
            "a@b.example_c@d.example",
            *generate_texts(random.Random(1), fragments, 1500, 12),
        ]
    )
    pii_df = find_pii(table(spark, rows))
    pattern_spans = F.filter("spans", lambda span: ~span["learned"])
    assert collect_row_counts(
        pii_df.select("doc_id", format_spans(pattern_spans))
    ) == Counter((doc_id, find_expected_spans(text)) for doc_id, text in rows)


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 100_000 + "1x",
        "a@b" + ".c" * 100_000,
        "é 192.0.2.1," * 10_000,
    ]
    pii_df = find_pii(table(spark, enumerate(texts)))
    assert dict(pii_df.select("doc_id", F.size("spans")).collect()) == {
        0: 0,
        1: 0,
        2: 0,
        3: 1,
        4: 10_000,
    }


def test_bootstrap_passes_discover_new_identifiers_from_context(spark):
    seed_numbers = [f"+1 202 555 01{number:02}" for number in range(30)]
    local_numbers = [f"555-01{number:02}" for number in range(6)]
    texts = [
        f"please ring {number} today" for number in (*seed_numbers, *local_numbers)
    ]
    texts += [f"Hotline: {number}" for number in (*local_numbers, "0800 555 999")]
    texts += [
        f"the {number} and {'the other ' * 9}" for number in (*seed_numbers, "123456")
    ]
    docs_df = table(spark, enumerate(texts))

    def get_learned_identifiers(passes):
        spans_df = find_pii(docs_df, BootstrapConfig(passes=passes)).select(
            "doc_id", F.inline("spans")
        )
        return {
            (span.kind, texts[span.doc_id][span.start : span.end])
            for span in spans_df.filter("learned").collect()
        }

    assert get_learned_identifiers(1) == {("phone", number) for number in local_numbers}
    assert get_learned_identifiers(3) == {
        ("phone", number) for number in (*local_numbers, "0800 555 999")
    }


def test_sample_report_matches_reference_regexes(spark, sample):
    texts = dict(
        read_corpus_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    report = personal_data(spark, sample).collect()
    assert len(report) == len(texts)
    for row in report:
        expected_spans = find_expected_spans(texts[row.doc_id])
        assert row[1:7] == (
            *(expected_spans.count(kind) for kind in RULES),
            sha256(expected_spans),
            expected_spans,
        )
