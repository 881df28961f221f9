"""Finding personal data by fixed patterns, and more of it by bootstrapping from them, in built-in functions only.

Matches of the fixed patterns are the seeds. The one or two words before an identifier are its cues, such as "call" or
"card number". Cues and identifiers form a graph that is scored in turns: a cue is as trustworthy as the identifiers
that follow it, and an unknown identifier as its best cue. What one pass discovers supports further cues in the next.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.spans import let, find_matches, sort_spans, expand_character_ranges
from shelfcast.llm.staging import broadcast_if_small, store
from shelfcast.llm.tables import select_id_and_text, row_key


class BootstrapConfig(NamedTuple):
    """When a cue is trusted.

    It must precede ``min_support`` different known identifiers of a kind. The identifiers after it must be of that
    kind with a mean confidence of ``min_confidence``. And an identifier must follow in ``min_specificity`` of all its
    occurrences in the corpus, which rules out words like "the".
    """

    passes: int = 3
    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.2


class _Pattern(NamedTuple):
    regex: str
    marker: str | None = None
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), weighted)
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.length(_extract_digits(value)).between(13, 19) & passes_luhn


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The look-behinds and possessive repeats change no match. They keep the search linear, and off the stack, on long runs.
_PATTERNS = {
    "email": _Pattern(
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": _Pattern(
        r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}", is_valid=_is_ip_address
    ),
    "card": _Pattern(r"[0-9](?:[ -]?[0-9])++", is_valid=_is_card),
    "phone": _Pattern(r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone),
}
KINDS = tuple(_PATTERNS)

# What may be an identifier: groups of digits, or a token that holds a digit or an at sign.
_IDENTIFIER_PATTERN = (
    r"(?<![A-Za-z0-9._%+@-])(?=[A-Za-z._%+(-]{0,64}+[0-9@])"
    r"(?:\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){1,32}+(?![A-Za-z0-9@_])|[A-Za-z0-9@_](?:[._%+-]*+[A-Za-z0-9@_])*+)"
)
_DISTINCTIVE_IDENTIFIER_PATTERN = r"^(?=.{6,128}$)(?:.*@|(?:[^0-9]*+[0-9]){3})"
_CUE_WORD_PATTERN = expand_character_ranges(r"[a-z\x{C0}-\x{1FFF}\x{3040}-\x{D7FF}]+")


def find_pii(
    docs: DataFrame, bootstrapping: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """One row per input row: ``doc_id`` and its ``spans`` of e-mail and IP addresses, card and phone numbers.

    Spans are ordered by kind as in ``KINDS``, then by start. ``learned`` is false for matches of the fixed patterns,
    which are always kept, and true for identifiers that bootstrapping adds, wherever in the corpus they occur. If two
    kinds tie for an identifier, the last in the alphabet wins. ``spans.redacted`` removes spans from a text.

    A null text is empty. Ids are only carried along, so they may be null or repeated. Identifiers count once however
    often they are copied, and only their hashes are stored or shuffled.
    """
    texts = select_id_and_text(docs)
    text = F.col("text")
    found = store(
        texts.select(
            row_key().alias("row_key"),
            _find_pattern_spans(text).alias("spans"),
            _extract_mentions(text).alias("mentions"),
        )
    )
    mentions = found.select("row_key", F.inline("mentions"))
    discovered = _discover_identifiers(
        _build_cue_graph(texts, mentions, bootstrapping), bootstrapping
    )

    span = F.struct("kind", "start", "end", F.lit(True).alias("learned"))
    added = (
        mentions.join(discovered, "identifier")
        .groupBy("row_key")
        .agg(F.collect_set(span).alias("added"))
    )
    spans = sort_spans(
        F.coalesce(F.concat("spans", "added"), "spans"),
        lambda span: [
            F.array_position(F.lit(list(KINDS)), span["kind"]),
            span["start"],
        ],
    )
    return found.join(added, "row_key", "left").select(
        "row_key.doc_id", spans.alias("spans")
    )


def _find_pattern_spans(text: Column) -> Column:
    def spans_of(kind: str, pattern: _Pattern) -> Column:
        def as_span(match: Column) -> Column:
            place = match["start"].alias("start"), match["end"].alias("end")
            return F.struct(
                F.lit(kind).alias("kind"), *place, F.lit(False).alias("learned")
            )

        found = find_matches(text, pattern.regex, pattern.marker)
        return F.transform(
            F.filter(found, lambda match: pattern.is_valid(match["value"])), as_span
        )

    return F.concat(*(spans_of(kind, pattern) for kind, pattern in _PATTERNS.items()))


def _extract_cue_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_CUE_WORD_PATTERN), 0)


def _hash_cues(words: Column, place: Column) -> Column:
    """The hashes of the word at ``place`` and of the two words that end there, or null where there are none."""
    one = F.xxhash64(F.get(words, place))
    two = F.xxhash64(F.get(words, place), F.get(words, place - 1))
    return F.array(F.when(place >= 0, one), F.when(place >= 1, two))


def _extract_mentions(text: Column) -> Column:
    """Everything that looks like an identifier, with its cues and, if a fixed pattern knows it, its kind."""

    def described(match: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.unhex(F.sha2(match["value"], 256)).alias("identifier"),
            F.get(_find_pattern_spans(match["value"]), 0)["kind"].alias("seed_kind"),
            let(
                _extract_cue_words(match["before"]),
                lambda words: _hash_cues(words, F.size(words) - 1),
            ).alias("cues"),
        )

    distinctive = F.filter(
        find_matches(text, _IDENTIFIER_PATTERN),
        lambda match: match["value"].rlike(_DISTINCTIVE_IDENTIFIER_PATTERN),
    )
    return F.when(
        text.rlike(expand_character_ranges("[0-9@]")),
        F.transform(distinctive, described),
    )


def _build_cue_graph(
    texts: DataFrame, mentions: DataFrame, limits: BootstrapConfig
) -> DataFrame:
    """The edges from each specific ``cue`` to its identifiers, with the ``degree`` of the cue."""
    uses = mentions.select(
        F.explode("cues").alias("cue"), "identifier", "seed_kind"
    ).filter("cue IS NOT NULL")
    edges = uses.groupBy("cue", "identifier", "seed_kind").count()
    degrees = edges.groupBy("cue").agg(
        F.count("*").alias("degree"), F.sum("count").alias("mentions")
    )
    supported = store(degrees.filter(F.col("degree") >= limits.min_support))

    words = texts.select(_extract_cue_words(F.col("text")).alias("words"))
    places = words.select("words", F.posexplode_outer("words").alias("place", "word"))
    specific = (
        places.select(
            F.explode_outer(_hash_cues(F.col("words"), F.col("place"))).alias("cue")
        )
        .join(
            broadcast_if_small(supported, supported.count() * len(supported.columns)),
            "cue",
        )
        .groupBy(*supported.columns)
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("mentions") >= limits.min_specificity * F.col("occurrences"))
    )
    return store(
        edges.join(specific, "cue").select("cue", "identifier", "seed_kind", "degree")
    )


def _discover_identifiers(graph: DataFrame, limits: BootstrapConfig) -> DataFrame:
    """Each ``identifier`` that is no seed but follows a trusted cue, with its ``kind``."""
    seeds = graph.select(
        "identifier", F.col("seed_kind").alias("kind"), F.lit(1.0).alias("confidence")
    )
    known = seeds.filter("kind IS NOT NULL").distinct()
    discovered = known.filter(F.lit(False))
    for _ in range(limits.passes):
        # One imagined miss keeps a cue with few identifiers from being certain.
        trusted = (
            graph.join(known, "identifier")
            .groupBy("cue", "kind")
            .agg(
                F.count("*").alias("support"),
                (F.sum("confidence") / (F.max("degree") + 1)).alias("confidence"),
            )
            .withColumn("confidence", F.round("confidence", 9))
            .filter(
                (F.col("support") >= limits.min_support)
                & (F.col("confidence") >= limits.min_confidence)
            )
        )
        fresh = store(
            graph.join(known, "identifier", "left_anti")
            .join(trusted, "cue")
            .groupBy("identifier")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .select("identifier", "best.kind", "best.confidence")
        )
        if not fresh.count():
            break
        known = known.union(fresh)
        discovered = discovered.union(fresh)
    return discovered
