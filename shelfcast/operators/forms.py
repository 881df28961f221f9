"""Scoring of single-record form submissions, where every field is a string."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import all_not_null, parse_as
from shelfcast.operators.model import SalesModel
from shelfcast.schema import RECORD_SCHEMA

PREDICTION_DECIMALS = 4


def score_requests(requests_df: DataFrame, model: SalesModel) -> DataFrame:
    """Return a ``status`` per ``request_id``, plus ``segment_id`` and ``predicted_sales`` for 'scored' requests.

    A request is 'invalid' if a field is null or a numeric field cannot be parsed, and 'skipped' if it has a
    category unknown to the model. Predictions match batch scoring, rounded half to even.
    """
    numeric_columns = {
        column.name: parse_as(F.col(column.name), column.type)
        for column in RECORD_SCHEMA.number_columns
    }
    validated_df = requests_df.withColumns(numeric_columns).withColumn(
        "is_valid", all_not_null(RECORD_SCHEMA.names)
    )
    is_valid = F.col("is_valid")
    segment_id = F.col("segment_id")
    return model.score(validated_df, keep_unknown=True).select(
        "request_id",
        F.when(~is_valid, "invalid")
        .when(segment_id.isNull(), "skipped")
        .otherwise("scored")
        .alias("status"),
        F.when(is_valid, segment_id).alias("segment_id"),
        F.when(is_valid, F.bround("predicted_sales", PREDICTION_DECIMALS)).alias(
            "predicted_sales"
        ),
    )
