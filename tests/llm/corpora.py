"""Small synthetic corpora and shared helpers for the corpus operator tests."""

import hashlib
import random
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.execution import create_small_dataframe

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row_key row words block count digest shingle spans secrets owner place verdict component_id unwanted a b"
).split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "x",
    "!!! 123 ???",
    "\ufeffÉté 😀 İstanbul\x00ΣΑΣ\u00a0end\r\n",
)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("clash")))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return with_colliding_columns(
        create_small_dataframe(spark, rows, schema).repartition(3)
    )


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Return (ID, text) rows for the texts and edge cases, plus a duplicate and a null-ID copy of the first row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], start=-2))
    return [*rows, rows[0], (None, rows[0][1])]


def generate_words(
    rng: random.Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    return [
        f"w{word_id}{'é' * (word_id % 9)}"
        for word_id in rng.choices(range(vocabulary), k=count)
    ]


def generate_texts(
    rng: random.Random, fragments: list[str], count: int, max_fragments: int
) -> list[str]:
    """Generate texts by concatenating randomly chosen fragments."""
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
