"""Finding benchmark passages in documents by a prefix-filtered containment join, in built-in functions only.

A document contains a window only if it has all of the window's shingles, so the necessary prefix of a window is a
single shingle: the one that is rarest in the corpus. Documents are joined on these prefixes. A hit fixes where the
window would have to begin, bounds check that it fits there, and the words of that one place are compared exactly.

The corpus is scanned twice, to count and to join, and is never shuffled.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.spans import expand_character_ranges
from shelfcast.llm.staging import store
from shelfcast.llm.tables import select_id_and_text, row_key

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
MAX_INDEX_BYTES = 64 << 20
_SHINGLE_WORDS = 3
_WORD_PATTERN = expand_character_ranges(r"[a-z0-9\x{80}-\x{10FFFF}]+")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Measure how much of each document is taken from the ``benchmark``, a table of ``item_id`` and ``text``.

    A-Z is lower-cased, and words are separated by any ASCII character but letters and digits. An item's windows are
    its runs of ``window_words`` words, or the whole item if it is shorter. Returns per document ``n_words``, the
    number ``n_hit`` of words that lie in an occurrence of a window, those ``occurrences`` as ranges of word numbers
    (end exclusive), their ``item_ids`` as sorted strings, and ``contaminated``: some words, and at least
    ``min_hit_percent`` of all, are hit.

    The windows are measured and broadcast in parts of about ``max_index_bytes``, with two scans for each part.

    A null text has no words. Repeated rows of either table count once, and different texts under one id, or under a
    null id, give a row each, told apart by ``row_key``. An item without an id hits words but is not listed.
    """
    windows = store(_extract_benchmark_windows(benchmark, window_words))
    content = F.octet_length(F.concat_ws("", "item_id", "words_wanted"))
    row_bytes = content + 16 * (F.size("words_wanted") + 4)
    total_bytes, shingle_sizes = windows.agg(
        F.sum(row_bytes), F.collect_set(_shingle_size())
    ).first()
    shingles = _explode_document_shingles(docs, shingle_sizes or [_SHINGLE_WORDS])

    part_count = math.ceil((total_bytes or 1) / max_index_bytes)
    part = F.pmod(F.xxhash64("item_id", "words_wanted"), part_count)
    found = [
        _find_occurrences(shingles, windows.filter(part == number))
        for number in range(part_count)
    ]
    occurrences = (
        found[0]
        if part_count == 1
        else reduce(lambda some, more: some.union(more), map(store, found))
    )

    per_document = occurrences.groupBy("row_key", "n_words").agg(
        F.sort_array(F.collect_set("occurrence")).alias("occurrences"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    covered = _count_covered_words(F.col("occurrences")).alias("n_hit")
    counted = per_document.select(
        "row_key.doc_id", "row_key", "n_words", covered, "occurrences", "item_ids"
    )
    hit = F.col("n_hit")
    return counted.withColumn(
        "contaminated", (hit > 0) & (100 * hit >= min_hit_percent * F.col("n_words"))
    )


def _words() -> Column:
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0).alias("words")


def _extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), _words()).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    window = F.slice("words", F.col("start"), window_words).alias("words_wanted")
    return (
        items.withColumn("start", F.explode(starts))
        .select("item_id", window)
        .distinct()
    )


def _shingle_size() -> Column:
    return F.least(F.size("words_wanted"), F.lit(_SHINGLE_WORDS))


def _hash_shingle(words: str, place: Column, size: Column) -> Column:
    """The hash of ``size`` words from ``place`` on. Nulls leave a hash unchanged."""
    return F.xxhash64(
        *(
            F.when(size > step, F.get(words, place + step))
            for step in range(_SHINGLE_WORDS)
        )
    )


def _explode_document_shingles(docs: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """A row for each place and shingle size, and at least one per document.

    Generated code passes the array of words on by reference, so it is not copied into these rows.
    """
    variants = F.array(
        *(
            F.struct(row_key().alias("row_key"), F.lit(size).alias("size"))
            for size in sizes
        )
    )
    sized = select_id_and_text(docs).select(_words(), F.inline(variants))
    places = sized.select("*", F.posexplode_outer("words").alias("place", "word"))
    return places.select(
        "row_key",
        "words",
        "place",
        _hash_shingle("words", F.col("place"), F.col("size")).alias("shingle"),
    )


def _build_prefix_index(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Each distinct window with its items, its rarest shingle as ``prefix``, and the ``offset`` of that shingle."""
    offsets = F.sequence(F.lit(0), F.size("words_wanted") - _shingle_size())
    options = (
        windows.groupBy("words_wanted")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("offset", F.explode(offsets))
        .withColumn(
            "shingle", _hash_shingle("words_wanted", F.col("offset"), _shingle_size())
        )
    )
    wanted = F.broadcast(options.select("shingle").distinct())
    frequencies = store(
        shingles.select("shingle").join(wanted, "shingle").groupBy("shingle").count()
    )
    rarity = F.struct(
        F.coalesce("count", F.lit(0)), F.col("shingle").alias("prefix"), "offset"
    )
    return (
        options.join(frequencies, "shingle", "left")
        .groupBy("words_wanted")
        .agg(F.first("item_ids").alias("item_ids"), F.min(rarity).alias("rarest"))
        .select("words_wanted", "item_ids", "rarest.prefix", "rarest.offset")
    )


def _find_occurrences(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """The verified occurrences. Each document's first place is kept in any case, to carry its number of words."""
    start = F.col("place") - F.col("offset")
    length = F.size("words_wanted")
    n_words = F.size("words")
    fits = (length <= n_words) & start.between(0, n_words - length)
    is_contained = F.when(
        fits, F.slice("words", start + 1, length) == F.col("words_wanted")
    )
    index = F.broadcast(_build_prefix_index(shingles, windows))
    joined = shingles.join(
        index, (F.col("shingle") == F.col("prefix")) & is_contained, "left"
    )

    is_match = F.col("prefix").isNotNull()
    occurrence = F.when(
        is_match, F.struct(start.alias("start"), (start + length).alias("end"))
    )
    return joined.filter(is_match | (F.coalesce("place", F.lit(0)) == 0)).select(
        "row_key",
        n_words.cast("long").alias("n_words"),
        occurrence.alias("occurrence"),
        "item_ids",
    )


def _count_covered_words(sorted_ranges: Column) -> Column:
    def add(state: Column, span: Column) -> Column:
        reach = F.greatest(state["reach"], span["end"])
        covered = state["covered"] + reach - F.greatest(state["reach"], span["start"])
        return F.struct(covered.alias("covered"), reach.alias("reach"))

    nothing = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("reach"))
    return F.aggregate(sorted_ranges, nothing, add)["covered"].cast("long")
