"""Indexing and encoding of categorical columns."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import CATEGORICAL_COLUMNS, SLOT_COLUMN_BY_FEATURE
from shelfcast.execution import collect_bounded, collect_if_small
from shelfcast.functions.generators import stack_rows
from shelfcast.functions.literals import map_lookup
from shelfcast.functions.values import all_of, all_not_null
from shelfcast.operators.ranking import with_cumulative_offset

# Lookups with up to this many values are inlined as literals in the query plan; larger ones use a join.
MAX_INLINE_VALUES = 512
# Maximum number of values to collect or sort on a single node. A model has one feature slot per value.
MAX_IN_MEMORY_VALUES = 200_000


def fit_index(train: DataFrame, max_held: int = MAX_IN_MEMORY_VALUES) -> DataFrame:
    """Index each categorical column's values from 0 by descending frequency, breaking ties in code point order.

    A row is counted only for the columns before its first null category, because it cannot be encoded past that point.
    Returns ``column_name``, ``category``, ``row_count`` and ``category_index``.
    """
    name_value_pairs = (
        (F.lit(name), F.when(all_not_null(CATEGORICAL_COLUMNS[:i]), F.col(name)))
        for i, name in enumerate(CATEGORICAL_COLUMNS)
    )
    counts = (
        train.select(stack_rows(name_value_pairs, "column_name", "category"))
        .filter(F.isnotnull("category"))
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("row_count"))
    )
    order = [F.desc("row_count"), F.asc("category")]

    collected_counts = collect_if_small(counts, max_held)
    if collected_counts is not None:
        index = (
            F.row_number().over(Window.partitionBy("column_name").orderBy(*order)) - 1
        )
        return train.sparkSession.createDataFrame(
            collected_counts, counts.schema
        ).withColumn("category_index", index)

    ranked = with_cumulative_offset(counts, ["column_name", *order], weight=F.lit(1))
    column_offsets = ranked.groupBy("column_name").agg(
        F.min("rows_before").alias("column_start")
    )
    index = (F.col("rows_before") - F.col("column_start")).cast("int")
    return ranked.join(F.broadcast(column_offsets), "column_name").select(
        *counts.columns, index.alias("category_index")
    )


class CategoryCodes:
    """Maps each known category to an integer code: its fitted index or its feature slot in a model.

    ``table`` has ``column_name``, ``category`` and the column named by ``code_column``.
    """

    def __init__(
        self,
        table: DataFrame,
        code_column: str = "slot",
        max_inline: int = MAX_INLINE_VALUES,
    ) -> None:
        self.table = table.select(
            "column_name", "category", F.col(code_column).alias("code")
        )
        self._inline = collect_if_small(self.table, max_inline)

    @cached_property
    def by_column(self) -> dict[str, dict[str, int]]:
        """The category-to-code mapping for each column, in ascending code order."""
        entries = self._inline
        if entries is None:
            entries = collect_bounded(
                self.table, MAX_IN_MEMORY_VALUES, "category values"
            )
        codes = {name: {} for name in CATEGORICAL_COLUMNS}
        for entry in entries.sort_by("code").to_pylist():
            codes[entry["column_name"]][entry["category"]] = entry["code"]
        return codes

    def attach(
        self, df: DataFrame, output_columns: Mapping[str, str] = SLOT_COLUMN_BY_FEATURE
    ) -> DataFrame:
        """Add the code columns named in ``output_columns``. Missing and unknown categories get a null code."""
        if self._inline is not None:
            return df.withColumns(
                {
                    output: map_lookup(name, self.by_column[name], "string", "int")
                    for name, output in output_columns.items()
                }
            )
        encoded = df
        for name, output in output_columns.items():
            lookup = (
                self.table.filter(F.col("column_name") == name)
                .select("category", "code")
                .toDF(name, output)
            )
            encoded = encoded.join(lookup, name, "left")
        return encoded.select(*df.columns, *output_columns.values())

    def keep_known(
        self, df: DataFrame, output_columns: Mapping[str, str] = SLOT_COLUMN_BY_FEATURE
    ) -> DataFrame:
        """Like ``attach``, but drop rows with a missing or unknown category."""
        if self._inline is None:
            return self.attach(df, output_columns).filter(
                all_not_null(output_columns.values())
            )
        # Unlike a filter on the looked-up codes, this predicate can be pushed down to the scan.
        is_known = all_of(
            F.col(name).isin(*self.by_column[name]) for name in output_columns
        )
        return self.attach(df.filter(is_known), output_columns)

    def failures(self, df: DataFrame) -> DataFrame:
        """Return one row per record and unencodable category, with ``column_name``, ``category`` and ``reason``."""
        unpivot_entries = (
            (F.lit(name), name, slot) for name, slot in SLOT_COLUMN_BY_FEATURE.items()
        )
        return (
            self.attach(df)
            .select(
                *df.columns,
                stack_rows(unpivot_entries, "column_name", "category", "code"),
            )
            .filter(F.isnull("code"))
            .withColumn("reason", unencoded_reason("category"))
            .drop("code")
        )


def unencoded_reason(category_column: str) -> Column:
    """Return why a category has no code: 'missing' if it is null, otherwise 'unknown'."""
    return F.when(F.isnull(category_column), "missing").otherwise("unknown")


def one_hot(index: Column, width: int) -> Column:
    """Build a one-hot array of length ``width`` with 1 at ``index`` and 0 elsewhere."""
    zero, one = F.lit(0), F.lit(1)
    return F.concat(
        F.array_repeat(zero, index),
        F.array(one),
        F.array_repeat(zero, width - 1 - index),
    )
