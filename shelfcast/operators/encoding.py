"""Feature encoding for cleaned records.

A feature vector has one slot per known category value and one per numeric feature, so at most ten are non-zero.
Encoded rows store only those ten as plain columns (``columns.ENCODED_COLUMNS``), regardless of vector width.
Distance calculations and tree models read these columns directly; the full vector is built only on demand.
"""

from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    CATEGORICAL_COLUMNS,
    ENCODED_COLUMNS,
    INPUT_COLUMN_BY_FEATURE,
    FEATURE_COLUMNS,
    NUMERIC_COLUMNS,
    SCALED_COLUMNS,
    SLOT_COLUMN_BY_FEATURE,
)
from shelfcast.execution import run_concurrently, create_small_dataframe
from shelfcast.functions.literals import array_literal
from shelfcast.operators.categories import CategoryCodes, fit_index
from shelfcast.operators.numbers import fit_numeric_features

# Feature order in the vectors assembled for training.
VECTOR_ORDER = ("outlet_size", *CATEGORICAL_COLUMNS, *SCALED_COLUMNS)


class NumericFeature(NamedTuple):
    """The vector slot, imputation value and scaling parameters of a numeric feature."""

    slot: int
    fill_value: float
    mean_value: float = 0.0
    std_value: float = 1.0

    @property
    def is_scaled(self) -> bool:
        """Whether the mean and standard deviation come from the training data and can serve as a baseline."""
        return self.std_value != 0 and (self.mean_value, self.std_value) != (0, 1)

    @property
    def if_missing(self) -> float:
        """The encoded value used when the feature is missing."""
        return (
            (self.fill_value - self.mean_value) / self.std_value
            if self.std_value
            else 0.0
        )

    def of(self, value: Column) -> Column:
        """Scale a cleaned value, imputing it if null."""
        if self.std_value == 0:
            return F.lit(0.0)
        return F.coalesce(
            (value - self.mean_value) / self.std_value, F.lit(self.if_missing)
        )


@dataclass(frozen=True)
class Encoding:
    """A model's fitted feature transforms: category slots, imputation values and scaling."""

    categories: CategoryCodes
    numbers: dict[str, NumericFeature]

    @property
    def width(self) -> int:
        """The number of slots in a feature vector."""
        return len(self.numbers) + sum(map(len, self.categories.by_column.values()))

    @property
    def blank_slot(self) -> int:
        """A sentinel slot past the end of the vector. A categorical feature mapped to it is encoded as all zeros."""
        return self.width

    @property
    def number_slots(self) -> list[int]:
        """The numeric feature slots, in ``columns.NUMERIC_COLUMNS`` order."""
        return [self.numbers[name].slot for name in NUMERIC_COLUMNS]

    @property
    def assembled_slots(self) -> list[int]:
        """The slot at each position of the vectors from ``assemble``; 0, 1, 2, ... if fitted by ``fit_encoding``."""
        return [slot for name in VECTOR_ORDER for slot in self.slots_of(name)]

    def slots_of(self, name: str) -> list[int]:
        """Return the slots of a numeric or categorical feature in ascending order."""
        return (
            [self.numbers[name].slot]
            if name in self.numbers
            else list(self.categories.by_column[name].values())
        )

    def encode(self, cleaned_df: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add the ten encoded columns.

        Rows with a missing or unknown category are dropped, or get a null slot if ``keep_unknown`` is set.
        """
        indexed_df = (
            self.categories.attach(cleaned_df)
            if keep_unknown
            else self.categories.keep_known(cleaned_df)
        )
        return indexed_df.withColumns(
            {
                INPUT_COLUMN_BY_FEATURE[name]: self.numbers[name].of(F.col(name))
                for name in NUMERIC_COLUMNS
            }
        )

    def with_array(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``features`` as a dense array in slot order."""
        feature_index_by_slot = {
            slot: index
            for index, name in enumerate(FEATURE_COLUMNS)
            for slot in self.slots_of(name)
        }

        def get_slot_value(feature_index: Column, slot: Column) -> Column:
            value = F.get("inputs", feature_index)
            return F.when(
                feature_index < len(CATEGORICAL_COLUMNS), (value == slot).cast("double")
            ).otherwise(value)

        features = F.transform(
            array_literal(map(feature_index_by_slot.get, range(self.width)), "int"),
            get_slot_value,
        )
        return (
            encoded_df.withColumn("inputs", F.array(*ENCODED_COLUMNS))
            .withColumn("features", features)
            .drop("inputs")
        )

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``features`` as a sparse vector for MLlib training."""
        if not all(self.categories.by_column.values()):
            # If a categorical feature has no known values, no record can have been encoded.
            return encoded_df.withColumn(
                "features", array_to_vector(F.array(*INPUT_COLUMN_BY_FEATURE.values()))
            )
        index_columns = {
            f"{name}_index": self._index_in_block(name) for name in CATEGORICAL_COLUMNS
        }
        one_hot_columns = {name: f"{name}_block" for name in CATEGORICAL_COLUMNS}
        encoder = OneHotEncoder(
            inputCols=list(index_columns),
            outputCols=list(one_hot_columns.values()),
            dropLast=False,
        )
        input_columns = [
            (
                one_hot_columns[name]
                if name in one_hot_columns
                else INPUT_COLUMN_BY_FEATURE[name]
            )
            for name in VECTOR_ORDER
        ]
        assembler = VectorAssembler(inputCols=input_columns, outputCol="features")

        indexed_df = encoded_df.withColumns(index_columns)
        return assembler.transform(encoder.fit(indexed_df).transform(indexed_df)).drop(
            *index_columns, *one_hot_columns.values()
        )

    def _index_in_block(self, name: str) -> Column:
        """Return the category's index within its column. Cardinality metadata lets one-hot fitting skip a data scan."""
        slots = self.slots_of(name)
        index_by_slot = {slot: position for position, slot in enumerate(slots)}
        index = F.get(
            array_literal(
                (index_by_slot.get(slot, 0) for slot in range(self.width)), "int"
            ),
            F.col(SLOT_COLUMN_BY_FEATURE[name]),
        )
        return index.alias(
            name, metadata={"ml_attr": {"type": "nominal", "num_vals": len(slots)}}
        )


def fit_encoding(train_df: DataFrame, scaled: bool = True) -> Encoding:
    """Fit category slots, imputation values and, if ``scaled``, scaling parameters on cleaned training data."""
    spark = train_df.sparkSession
    category_index, numeric_stats = run_concurrently(
        spark,
        lambda: CategoryCodes(fit_index(train_df), "category_index").by_column,
        lambda: {
            row.column_name: row for row in fit_numeric_features(train_df).collect()
        },
    )
    slots = count()
    category_rows, numeric_features = [], {}
    for name in VECTOR_ORDER:
        if name in CATEGORICAL_COLUMNS:
            category_rows += [
                (name, value, next(slots)) for value in category_index[name]
            ]
        elif scaled and name in SCALED_COLUMNS:
            row = numeric_stats[name]
            numeric_features[name] = NumericFeature(
                next(slots), row.fill_value, row.mean_value or 0.0, row.std_value
            )
        else:
            numeric_features[name] = NumericFeature(
                next(slots), numeric_stats[name].fill_value
            )
    categories_df = create_small_dataframe(
        spark, category_rows, "column_name string, category string, slot int"
    )
    return Encoding(CategoryCodes(categories_df), numeric_features)
