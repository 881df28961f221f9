"""Planning reports built from sales predictions for the staged records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.columns import (
    ENCODED_COLUMNS,
    ID_COLUMNS,
    INPUT_COLUMN_BY_FEATURE,
    LABEL_COLUMN,
    SLOT_COLUMN_BY_FEATURE,
)
from shelfcast.execution import collect_bounded
from shelfcast.functions.generators import stack_rows
from shelfcast.functions.literals import array_literal
from shelfcast.functions.values import all_not_null, finite_or_null
from shelfcast.operators.editing import clean_records, labelled
from shelfcast.operators.ranking import last_per_key, top_per_group
from shelfcast.operators.segments import lookup_by_segment
from shelfcast.sources.models import load_model
from shelfcast.sources.tables import read_table

AGGREGATION_LEVELS = (
    "outlet_identifier",
    "outlet_type",
    "outlet_location_type",
    "item_prefix",
)
TOP_ITEMS = 10
RECOMMENDATIONS_PER_OUTLET = 5
PRICE_PERCENTS = (90, 100, 110)
INTERVAL_QUANTILES = (0.05, 0.95)
# Round predictions before ranking so that floating-point summation order cannot affect the ranks.
RANKING_DECIMALS = 4


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted sales by outlet, outlet type, location tier and item group, plus a grand total."""
    metric_columns = ("row_count", "item_count", "predicted_total")
    # Each item has exactly one prefix, so item groups roll up to the grand total, even for distinct item counts.
    grand_total_key = F.when(F.col("level") == "item_prefix", "all")
    totals_df = (
        _aggregate_by_level(_score_staged_rows(spark, data_dir))
        .select(
            stack_rows(
                [("level", "member"), (grand_total_key, grand_total_key)],
                "level",
                "member",
            ),
            *metric_columns,
        )
        .filter(F.isnotnull("level"))
        .groupBy("level", "member")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    # Each level sums to the grand total. Window partition size is bounded by the model's number of category values.
    grand_total = F.sum("predicted_total").over(Window.partitionBy("level"))
    return totals_df.withColumn("share", F.try_divide("predicted_total", grand_total))


def top_items_per_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items per outlet by mean predicted sales, for stock planning."""
    order_by = [F.round("mean_predicted", RANKING_DECIMALS).desc(), "item_identifier"]
    top_items_df = top_per_group(
        _compute_mean_predictions(spark, data_dir),
        "outlet_identifier",
        order_by,
        TOP_ITEMS,
    )
    return top_items_df.select(
        "outlet_identifier", "place", "item_identifier", "row_count", "mean_predicted"
    )


def forecast_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted sales with mean historical sales for each item-outlet pair.

    Both sides are aggregated to one row per join key first, so frequent items cannot cause join fan-out.
    """
    history_stats_df = (
        labelled(read_table(spark, data_dir, "sales_history"))
        .groupBy(*ID_COLUMNS)
        .agg(
            F.count("*").alias("history_count"),
            F.avg(LABEL_COLUMN).alias("mean_actual"),
        )
    )
    return (
        _compute_mean_predictions(spark, data_dir)
        .withColumnRenamed("row_count", "staged_count")
        .join(history_stats_df, list(ID_COLUMNS), "left")
        .fillna({"history_count": 0})
        .withColumn(
            "ratio",
            F.when(
                F.col("mean_actual") > 0, F.col("mean_predicted") / F.col("mean_actual")
            ),
        )
    )


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each outlet's sales with all list prices at 90%, 100% and 110% of their current values."""
    model = load_model(spark, data_dir)
    encoded_df = model.encoding.encode(
        clean_records(read_table(spark, data_dir, "staged_rows"))
    )
    new_price = finite_or_null(F.col("item_mrp") * (F.col("price_percent") / 100))
    repriced_df = (
        model.segments.assign(encoded_df)
        .withColumnRenamed("segment_id", "base_segment")
        .withColumn("price_percent", F.explode(array_literal(PRICE_PERCENTS, "int")))
        .withColumn(
            INPUT_COLUMN_BY_FEATURE["item_mrp"],
            model.encoding.numbers["item_mrp"].of(new_price),
        )
    )
    return (
        model.score_encoded(repriced_df)
        .groupBy("outlet_identifier", "price_percent")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("predicted_sales").alias("predicted_total"),
            F.count_if(F.col("segment_id") != F.col("base_segment")).alias(
                "moved_rows"
            ),
        )
    )


def assortment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five items, by predicted sales, that each outlet does not list yet.

    Item and outlet features come from their latest scorable record. Each item is scored for the outlets that do
    not list it. Only outlets known to the model qualify, so the cost scales with the item count alone. Candidates
    are generated, scored and pruned to the top five within one task, so the full candidate set is never shuffled.
    """
    model = load_model(spark, data_dir)
    outlet_slot_column = SLOT_COLUMN_BY_FEATURE["outlet_identifier"]
    visibility_column = INPUT_COLUMN_BY_FEATURE["item_visibility"]
    item_features = [
        name
        for name in ENCODED_COLUMNS
        if name.startswith("item_") and name != visibility_column
    ]
    outlet_features = [name for name in ENCODED_COLUMNS if name.startswith("outlet_")]
    is_scorable = all_not_null(SLOT_COLUMN_BY_FEATURE.values())
    encoded_df = model.encoding.encode(
        clean_records(read_table(spark, data_dir, "staged_rows")), keep_unknown=True
    )

    outlet_records_df = encoded_df.filter(is_scorable).select(
        "outlet_identifier", "staged_id", *outlet_features
    )
    latest_df = last_per_key(
        outlet_records_df, ["outlet_identifier"], ["staged_id"]
    ).drop("staged_id")
    max_outlets = len(model.encoding.slots_of("outlet_identifier"))
    outlets_array = array_literal(
        collect_bounded(latest_df, max_outlets, "outlets").to_pylist(),
        latest_df.schema.simpleString(),
    )

    items_df = encoded_df.groupBy("item_identifier").agg(
        F.max_by(
            F.struct(*item_features), F.when(is_scorable, F.col("staged_id"))
        ).alias("item"),
        F.collect_set(outlet_slot_column).alias("listed_in"),
    )
    candidates_df = (
        items_df.filter(F.isnotnull("item"))
        .select("item_identifier", "item.*", "listed_in", F.inline(outlets_array))
        .filter(~F.array_contains("listed_in", F.col(outlet_slot_column)))
        .withColumn(
            visibility_column,
            F.lit(model.encoding.numbers["item_visibility"].if_missing),
        )
    )
    order_by = [F.round("predicted_sales", RANKING_DECIMALS).desc(), "item_identifier"]
    top_items_df = top_per_group(
        model.score_encoded(candidates_df),
        "outlet_identifier",
        order_by,
        RECOMMENDATIONS_PER_OUTLET,
    )
    return top_items_df.select(
        "outlet_identifier", "place", "item_identifier", "segment_id", "predicted_sales"
    )


def estimate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 90% prediction interval to each prediction, based on its segment's historical residuals."""
    model = load_model(spark, data_dir)
    predicted = F.col("predicted_sales")
    quantiles_df = (
        model.score(labelled(read_table(spark, data_dir, "sales_history")))
        .groupBy("segment_id")
        .agg(
            F.percentile_approx(
                F.col(LABEL_COLUMN) - predicted, INTERVAL_QUANTILES, accuracy=2_000
            )
        )
    )
    residual_bounds = lookup_by_segment(dict(quantiles_df.collect()), "array<double>")
    return model.score(read_table(spark, data_dir, "staged_rows")).select(
        "staged_id",
        "segment_id",
        "predicted_sales",
        (predicted + residual_bounds[0]).alias("low_sales"),
        (predicted + residual_bounds[1]).alias("high_sales"),
    )


def _score_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model(spark, data_dir).score(read_table(spark, data_dir, "staged_rows"))


def _aggregate_by_level(scored_df: DataFrame) -> DataFrame:
    """Compute the row count, distinct item count and predicted total for each member of the ``AGGREGATION_LEVELS``.

    The distinct count shuffles one row per member and item, so those rows carry only the item and the member's slot.
    Names and predictions go in separate rows, which each task pre-aggregates to one row per member.
    """
    # Use empty strings for unused keys, because Spark needs more memory to group by null keys.
    empty_key = F.lit("")
    is_item_row = F.col("level") == ""
    prediction_rows = [
        (
            SLOT_COLUMN_BY_FEATURE[level],
            F.lit(level),
            level,
            empty_key,
            "predicted_sales",
        )
        for level in AGGREGATION_LEVELS
    ]
    item_rows = [
        (
            SLOT_COLUMN_BY_FEATURE[level],
            empty_key,
            empty_key,
            "item_identifier",
            F.lit(None),
        )
        for level in AGGREGATION_LEVELS
    ]
    return (
        scored_df.select(
            stack_rows(
                prediction_rows + item_rows,
                "slot",
                "level",
                "member",
                "item_identifier",
                "predicted_sales",
            )
        )
        .groupBy("slot", "level", "member")
        .agg(
            F.count_if(~is_item_row).alias("row_count"),
            F.count_distinct("item_identifier").alias("item_count"),
            F.sum("predicted_sales").alias("predicted_total"),
        )
        .withColumn(
            "item_count",
            F.sum(F.when(is_item_row, F.col("item_count"))).over(
                Window.partitionBy("slot")
            ),
        )
        .filter(~is_item_row)
        .drop("slot")
    )


def _compute_mean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    by_item_outlet = _score_staged_rows(spark, data_dir).groupBy(*ID_COLUMNS)
    return by_item_outlet.agg(
        F.count("*").alias("row_count"),
        F.avg("predicted_sales").alias("mean_predicted"),
    )
