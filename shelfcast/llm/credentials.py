"""Finding secrets, and telling live ones from copied examples by who holds them, in built-in functions only.

A real credential belongs to one owner, however many of its repositories repeat it. A value that turns up in the
repositories of many owners comes from a manual or a test fixture.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.spans import let, find_matches, redact_spans, sort_spans
from shelfcast.llm.staging import broadcast_if_small, store
from shelfcast.llm.tables import select_id_and_text, row_key

EXAMPLE = "example"
PLACEHOLDER = "placeholder"
LIVE = "live"


class Ownership(NamedTuple):
    """The columns that say who holds a document, and how widely a value must be held to count as an example."""

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


class _Pattern(NamedTuple):
    regex: str
    marker: str | None = None
    secret_in: Callable[[Column], Column] = lambda match: match
    is_valid: Callable[[Column], Column] = lambda secret: F.lit(True)


_ASSIGNMENT_PATTERN = r"""(?=[PSTApsta])(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""
_URL_PASSWORD_PATTERN = r"://[^\s:/@]{1,128}+:([^\s/@]{4,128}+)@"
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]++-----"
)

# Matches of these patterns are always reported.
_BASE_PATTERNS = {
    "assign": _Pattern(
        _ASSIGNMENT_PATTERN,
        secret_in=lambda match: F.regexp_extract(match, _ASSIGNMENT_PATTERN, 1),
        is_valid=lambda secret: F.length(secret) >= 6,
    ),
    "access": _Pattern(r"AKIA[A-Z0-9]{16,}+", "AKIA"),
    "hex": _Pattern(r"[0-9a-f]{24,}+"),
}
# Matches of these looser patterns are reported only if they look live.
_FURTHER_PATTERNS = {
    "private_key": _Pattern(_PRIVATE_KEY_PATTERN, "-----BEGIN"),
    "url_password": _Pattern(
        _URL_PASSWORD_PATTERN,
        "://",
        lambda match: F.regexp_extract(match, _URL_PASSWORD_PATTERN, 1),
    ),
    "opaque": _Pattern(
        r"(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{24,200}+(?![A-Za-z0-9+_-])",
        is_valid=lambda secret: secret.rlike("[a-z][A-Z]")
        & (F.regexp_count(secret, F.lit("[0-9][A-Za-z]")) >= 2),
    ),
}
BASE_KINDS = tuple(_BASE_PATTERNS)
KINDS = (*_BASE_PATTERNS, *_FURTHER_PATTERNS)

# What people write where a secret is to be filled in.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|placeholder|change_?me|dummy|redacted|your[_-]|x{6}|^(.)\1*+$"
)


def scan_secrets(docs: DataFrame, ownership: Ownership = Ownership()) -> DataFrame:
    """One row per input row: ``doc_id`` and its ``secrets``, as spans by start and then by kind as in ``KINDS``.

    A span covers the whole match, so that of an assignment includes the name. It has the ``n_owners`` and
    ``n_repositories`` that hold its value anywhere in the corpus, and a ``verdict``: ``EXAMPLE`` if both reach their
    limits, else ``PLACEHOLDER`` if it reads like one, else ``LIVE``. Only hashes of the values are stored or shuffled.

    A null text is empty. All null owners count as one owner, and an owner's null repositories as one repository.
    Repeated rows each get their result, and add nothing to the counts.
    """
    candidates = _store_candidates(docs, ownership)
    judged = _classify_candidates(candidates, ownership)
    nothing = F.array().cast(judged.schema["secrets"].dataType)
    joined = candidates.join(judged, "row_key", "left")
    return joined.select(
        "row_key.doc_id", F.coalesce("secrets", nothing).alias("secrets")
    )


def redact_live_secrets(
    docs: DataFrame, ownership: Ownership = Ownership(), marker: str = "[SECRET]"
) -> DataFrame:
    """``docs`` with ``marker`` in place of each secret that ``scan_secrets`` finds live. All else is unchanged."""
    live = F.filter("secrets", lambda secret: secret["verdict"] == LIVE).alias(
        "secrets"
    )
    judged = _classify_candidates(_store_candidates(docs, ownership), ownership)
    leaks = store(judged.select("row_key", live).filter(F.size("secrets") > 0))
    field_count = len(leaks.schema["secrets"].dataType.elementType)
    values = field_count * (leaks.agg(F.sum(F.size("secrets"))).first()[0] or 0)

    rows = docs.select(F.struct("*").alias("row"), row_key().alias("row_key"))
    joined = rows.join(broadcast_if_small(leaks, values), "row_key", "left")
    text = redact_spans(F.col("row.text"), F.col("secrets"), marker)
    return joined.select(
        *(
            (text if name == "text" else F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def _store_candidates(docs: DataFrame, ownership: Ownership) -> DataFrame:
    def candidates_of(kind: str, pattern: _Pattern) -> Column:
        def described(match: Column, secret: Column) -> Column:
            candidate = F.struct(
                F.lit(kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                F.unhex(F.sha2(secret, 256)).alias("digest"),
                secret.rlike(_PLACEHOLDER_PATTERN).alias("is_fill_in"),
            )
            return F.when(pattern.is_valid(secret), candidate)

        def checked(match: Column) -> Column:
            return let(
                pattern.secret_in(match["value"]),
                lambda secret: described(match, secret),
            )

        found = find_matches(F.col("text"), pattern.regex, pattern.marker)
        return F.filter(
            F.transform(found, checked), lambda candidate: candidate.isNotNull()
        )

    patterns = _BASE_PATTERNS | _FURTHER_PATTERNS
    candidates = F.concat(
        *(candidates_of(kind, pattern) for kind, pattern in patterns.items())
    )
    rows = select_id_and_text(
        docs,
        F.col(ownership.owner).alias("owner"),
        F.col(ownership.repository).alias("repository"),
    )
    return store(
        rows.select(
            row_key().alias("row_key"),
            "owner",
            "repository",
            candidates.alias("candidates"),
        )
    )


def _classify_candidates(candidates: DataFrame, ownership: Ownership) -> DataFrame:
    """The ``secrets`` of each ``row_key`` that has any."""
    found = candidates.select("row_key", "owner", "repository", F.inline("candidates"))
    # Counting in steps spreads a value that very many documents hold over its repositories first.
    holders = (
        found.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    many_owners = F.col("n_owners") >= ownership.example_owners
    is_example = many_owners & (
        F.col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        F.when(is_example, EXAMPLE)
        .when(F.col("is_fill_in"), PLACEHOLDER)
        .otherwise(LIVE)
    )
    secrets = F.collect_set(
        F.struct("kind", "start", "end", "verdict", "n_owners", "n_repositories")
    )
    ordered = sort_spans(
        secrets,
        lambda span: [
            span["start"],
            F.array_position(F.lit(list(KINDS)), span["kind"]),
        ],
    )
    return (
        found.join(store(holders), "digest")
        .withColumn("verdict", verdict)
        .filter(F.col("kind").isin(*BASE_KINDS) | (F.col("verdict") == LIVE))
        .groupBy("row_key")
        .agg(ordered.alias("secrets"))
    )
