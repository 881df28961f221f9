"""Five-stage pipeline from raw documents to tokens. Each stage processes the full output of the previous one.

Every stage except the last preserves its input columns, regardless of their names, and accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.credentials import redact_live_secrets
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.jaccard import JaccardJoin
from shelfcast.llm.queries import encode_and_decode, fit_and_detect_language
from shelfcast.llm.staging import store_and_cleanup, anti_join
from shelfcast.llm.tables import read_corpus_table, row_key


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be confidently detected, including null texts and texts without letters.

    The detector is fitted on ``docs``. Rows with a null ``lang`` are excluded from training but still classified.
    """
    return docs.filter(~fit_and_detect_language(docs)["rejected"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Texts without words and rows with a null id are not clustered and are kept. Duplicate ids are reduced to one row.
    """
    duplicates = JaccardJoin(docs).components().filter("doc_id != component_id")
    return _deduplicate_by_id(
        anti_join(docs, F.col("doc_id"), duplicates.select("doc_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark, including those with a null id."""
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return anti_join(
        docs, row_key(), contamination.filter("contaminated").select("row_key")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely live secrets and recompute ``n_chars``. Keeps all rows and leaves widely copied examples intact."""
    return redact_live_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` for each row, with digests of the ids and the decoded text. Null text yields no tokens."""
    return encode_and_decode(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory.

    Once a stage's output is written, its intermediate tables and the previous stage's output are cleaned up, so the
    scratch directory never holds more than two copies of the corpus.
    """

    def run_stages(stage_count: int) -> DataFrame:
        if stage_count == 0:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[stage_count - 1]
        return store_and_cleanup(
            spark, lambda: stage(spark, run_stages(stage_count - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the first row per id, ordered by text. Checks for duplicate ids first to avoid an unnecessary full shuffle."""
    if (
        not docs.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .count()
    ):
        return docs
    row_number = F.row_number().over(
        Window.partitionBy("row.doc_id").orderBy("row.text")
    )
    ranked = (
        docs.filter("doc_id IS NOT NULL")
        .select(F.struct("*").alias("row"))
        .withColumn("place", row_number)
    )
    return (
        ranked.filter("place = 1").select("row.*").union(docs.filter("doc_id IS NULL"))
    )
