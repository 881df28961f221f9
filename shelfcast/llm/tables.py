"""Corpus table access, row keys and the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``labels`` or ``embeddings``, including any extra columns in the files."""
    return spark.read.parquet(table_path(data_dir, name))


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any ``extra_columns``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_columns
    )


def row_key() -> Column:
    """Build a compact, non-null key from the id and text hash, to distinguish rows with null or duplicate ids."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split excluded from training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
