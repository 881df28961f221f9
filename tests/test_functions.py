"""Tests for column functions: CSV and number parsing, literals, timestamps and statistics."""

import csv
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shelfcast.execution import create_small_dataframe
from shelfcast.functions.csv_text import content_of, split_fields
from shelfcast.functions.literals import array_literal, map_lookup
from shelfcast.functions.statistics import r_squared, sample_std
from shelfcast.functions.times import (
    date_time_label,
    seconds_between,
    to_utc_timestamp_ntz,
)
from shelfcast.functions.values import parse_decimal, parse_whole
from tests.made_up import START, as_line


def evaluate_expression(spark, column_fn, values, value_type="string"):
    """Apply a column function to the values and return a dict mapping each input to its result."""
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {value_type}"
    )
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_split_fields_matches_csv_module(spark):
    rng = random.Random(0)
    lines = [
        as_line(
            {
                index: "".join(rng.choices('a,"\\ é', k=rng.randrange(5)))
                for index in range(field_count)
            }
        )
        for field_count in rng.choices(range(1, 14), k=500)
    ]
    assert evaluate_expression(spark, split_fields, lines) == dict(
        zip(lines, csv.reader(lines))
    )


def test_split_fields_handles_million_character_quoted_field(spark):
    field = 'a,"b' * 250_000
    line = as_line({"before": "x", "long": field, "after": ""})
    assert evaluate_expression(spark, split_fields, [line])[line] == ["x", field, ""]


def test_strips_one_leading_bom_and_treats_only_spaces_and_tabs_as_blank(spark):
    expected = {
        "\ufeffa": "a",
        "\ufeff\ufeff": "\ufeff",
        "\ufeff \t": None,
        "": None,
        " a ": " a ",
        "\xa0": "\xa0",
    }
    assert evaluate_expression(spark, content_of, expected) == expected


def test_parse_decimal_accepts_only_finite_ascii_numbers(spark):
    expected = {
        "1.5": 1.5,
        " -2 ": -2.0,
        "+.5": 0.5,
        "3.": 3.0,
        "1.2E+02": 120.0,
        "1e-999": 0.0,
    }
    expected |= dict.fromkeys(["", ".", "1e", "1,5", "NaN", "Infinity", "1e999"])
    expected |= dict.fromkeys(["0x10", "1d", "\t1", "1\n", "١", None])
    assert evaluate_expression(spark, parse_decimal, expected) == expected


def test_parse_whole_accepts_only_32_bit_integers(spark):
    expected = {"1999": 1999, " +0007 ": 7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(["2147483648", "1999.0", "2e3", "1 999", "-", "", None])
    assert evaluate_expression(spark, parse_whole, expected) == expected


def test_literals_preserve_precision_and_special_characters(spark):
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308]
    assert spark.range(1).select(array_literal(numbers, "double")).first()[0] == numbers

    mapping = {"it's": 1, '"\\': 2, "${env:HOME}": 3, "😀\n": 4, "": 5}
    actual = evaluate_expression(
        spark,
        lambda key: map_lookup(key, mapping, "string", "int"),
        [*mapping, "other", None],
    )
    assert actual == mapping | {"other": None, None: None}


def test_timestamp_functions_ignore_session_time_zone_dst_gap(spark):
    assert evaluate_expression(spark, date_time_label, [START], "timestamp_ntz") == {
        START: "2024-03-10_023015"
    }

    midnight = F.lit("2024-03-10").cast("timestamp_ntz")
    after_gap = datetime(2024, 3, 10, 4, 0, 0, 999_999)
    assert evaluate_expression(
        spark, lambda end: seconds_between(midnight, end), [after_gap], "timestamp_ntz"
    ) == {after_gap: 4 * 3600}

    micros = (START - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert evaluate_expression(
        spark,
        lambda value: to_utc_timestamp_ntz(F.timestamp_micros(value)),
        [micros],
        "bigint",
    ) == {micros: START}


def test_constant_values_have_zero_std_and_null_r_squared(spark):
    df = spark.range(1_000, numPartitions=7).select(
        F.lit(0.1).alias("actual"), F.col("id").alias("predicted")
    )
    assert tuple(
        df.agg(sample_std("actual"), r_squared("actual", "predicted")).first()
    ) == (0.0, None)
    assert df.limit(1).agg(sample_std("actual")).first()[0] is None
