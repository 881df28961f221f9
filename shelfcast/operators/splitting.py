"""Division of the history by hashes of ``row_id``: the same on every run, partitioning and retried task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_PERCENT = 80
NUM_FOLDS = 3


def with_train_test_split(
    history: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int | None = None
) -> DataFrame:
    """Add ``bucket`` (0 to 99, from the MD5 of the id, so that any tool can repeat it) and ``subset``.

    Each ``seed`` gives another random split, by hashing ``<seed>:<id>`` in place of the id.
    """
    row_id = F.col("row_id").cast("string")
    leading_digits = F.substring(
        F.md5(row_id if seed is None else F.concat(F.lit(f"{seed}:"), row_id)), 1, 8
    )
    bucket = (F.conv(leading_digits, 16, 10).cast("bigint") % 100).cast("int")
    return history.withColumns(
        {
            "bucket": bucket,
            "subset": F.when(bucket < train_percent, "train").otherwise("test"),
        }
    )


def select_train_rows(split: DataFrame) -> DataFrame:
    """The rows that everything is fitted on."""
    return split.filter(F.col("subset") == "train")


def select_test_rows(split: DataFrame) -> DataFrame:
    """The test rows, which only ever measure what was fitted."""
    return split.filter(F.col("subset") == "test")


def with_fold(rows: DataFrame) -> DataFrame:
    """Add the cross-validation ``fold``, which is independent of the train/test split."""
    return rows.withColumn("fold", F.pmod(F.xxhash64("row_id"), NUM_FOLDS).cast("int"))


def is_sampled(share: float, seed: int) -> Column:
    """A seeded random draw that takes each row with probability ``share``, whatever the partitioning."""
    return F.pmod(F.xxhash64("row_id", F.lit(seed)), 2**32) < share * 2**32
