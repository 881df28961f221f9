"""Queries that run each corpus operator on the full tables in a data directory, reducing texts and lists to digests."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import credentials, pii
from shelfcast.llm.bpe import encode_documents
from shelfcast.llm.bpe_codec import BytePairCodec
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.exact_search import quantize, top_inner_products
from shelfcast.llm.jaccard import JaccardJoin
from shelfcast.llm.language import detect_language, train_dictionaries
from shelfcast.llm.licenses import find_license_notices, train_license_model
from shelfcast.llm.quality import predict_quality, train_quality_model
from shelfcast.llm.spans import format_spans
from shelfcast.llm.substrings import remove_repeated_passages
from shelfcast.llm.tables import is_held_out, read_corpus_table

TOKENIZER_FILE = "byte_bpe_50k.json"
EMBEDDING_SCALE = 64
QUERY_SPACING = 20
NUM_NEIGHBOURS = 20


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence families, notice spans and number of unconfirmed predictions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = docs.select(
        "doc_id",
        find_license_notices("text", train_license_model(docs)).alias("notices"),
    )
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    return scanned.select(
        "doc_id",
        F.array_join(F.sort_array(F.array_distinct(confirmed["kind"])), ",").alias(
            "licenses"
        ),
        _size(confirmed).alias("n_notices"),
        (_size("notices") - _size(confirmed)).alias("n_unconfirmed"),
        F.array_min(confirmed["probability"]).alias("lowest_probability"),
        format_spans(confirmed).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), EMBEDDING_SCALE).alias("vector")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), vectors, NUM_NEIGHBOURS
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document and decode it again."""
    return encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).components()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using fixed patterns and learned context cues."""
    detections = pii.find_pii(read_corpus_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: ~span["learned"])
    n_learned = _count_matching("spans", lambda span: span["learned"]).alias(
        "n_learned"
    )
    return detections.select(
        "doc_id",
        *_span_report_columns(base_spans, F.col("spans"), pii.KINDS),
        n_learned,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language using dictionaries fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", fit_and_detect_language(docs).alias("verdict")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("verdict.language").alias("lang_pred"),
        F.col("verdict.margin").alias("score"),
        "verdict.rejected",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in earlier documents, and report word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model fitted on the training split."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    weights = train_quality_model(docs, labels.filter(~is_held_out()))
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        predict_quality("text", weights).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, treating sources as owners and documents as their repositories."""
    detections = credentials.scan_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    base_spans = F.filter(
        "secrets", lambda span: span["kind"].isin(*credentials.BASE_KINDS)
    )
    return detections.select(
        "doc_id",
        *_span_report_columns(base_spans, F.col("secrets"), credentials.BASE_KINDS),
        _count_matching(
            "secrets", lambda span: span["verdict"] == credentials.LIVE
        ).alias("n_live"),
        _count_matching(
            "secrets", lambda span: span["verdict"] == credentials.EXAMPLE
        ).alias("n_examples"),
    )


def fit_and_detect_language(docs: DataFrame) -> Column:
    """Fit dictionaries on the training split of ``docs`` and detect the language of the ``text`` column."""
    return detect_language("text", train_dictionaries(docs.filter(~is_held_out())))


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize each document and return its token ids, with digests of the ids and the decoded text.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    codec = BytePairCodec(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return encode_documents(docs, codec, round_trip=True).select(
        "doc_id",
        _size("token_ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _span_report_columns(
    base_spans: Column, spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def count_kind(kind: str) -> Column:
        return _count_matching(base_spans, lambda span: span["kind"] == kind).alias(
            f"n_{kind}"
        )

    return [
        *map(count_kind, kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _count_matching(
    values: Column | str, condition: Callable[[Column], Column]
) -> Column:
    return _size(F.filter(values, condition))


def _size(values: Column | str) -> Column:
    return F.size(values).cast("long")
