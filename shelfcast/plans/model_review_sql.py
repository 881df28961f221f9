"""DuckDB SQL reference queries for the model review jobs."""

from shelfcast.plans.common_sql import (
    LABELLED_HISTORY,
    assign_segments_sql,
    predict_sql,
    r_squared_sql,
    score_records_sql,
    vectors,
)

_BACKTEST = score_records_sql(LABELLED_HISTORY)
_RMSE = "sqrt(avg(pow(predicted_sales - actual_sales, 2)))"
_MAE = "avg(abs(predicted_sales - actual_sales))"
_R2 = r_squared_sql("actual_sales", "predicted_sales")

RESIDUALS = f"SELECT row_id, segment_id, predicted_sales, actual_sales - predicted_sales AS residual FROM {_BACKTEST}"

MODEL_ERRORS = f"""
SELECT saved_models.*, count(row_id) AS row_count, {_RMSE} AS rmse, {_MAE} AS mae, {_R2} AS r2
FROM saved_models LEFT JOIN {predict_sql(assign_segments_sql(vectors(LABELLED_HISTORY)), models="true")} USING (model_id)
GROUP BY ALL"""

PROMOTED_MODELS = f"""
WITH errors AS MATERIALIZED (
  FROM ({MODEL_ERRORS})
  QUALIFY row_number() OVER (PARTITION BY segment_id, family ORDER BY r2 DESC, deployed DESC, model_id DESC) = 1
), choices AS (
  SELECT segment_id, forest.r2 AS forest_r2, boosted.r2 AS boosted_r2,
    if(boosted.r2 > forest.r2 OR forest.model_id IS NULL, boosted.model_id, forest.model_id) AS model_id
  FROM saved_centres
  LEFT JOIN (FROM errors WHERE family = 'forest') forest USING (segment_id)
  LEFT JOIN (FROM errors WHERE family = 'boosted') boosted USING (segment_id)
)
SELECT segment_id, model_id, family, forest_r2, boosted_r2, NOT deployed AS changed
FROM choices JOIN saved_models USING (segment_id, model_id)"""

PRICE_REGRESSIONS = f"""
WITH points AS (FROM {LABELLED_HISTORY} WHERE outlet_identifier IS NOT NULL AND isfinite(item_mrp)), lines AS (
  SELECT outlet_identifier, count(*) AS train_count,
    if(count(DISTINCT item_mrp) > 1, regr_slope(actual_sales, item_mrp), 0) AS slope,
    if(count(DISTINCT item_mrp) > 1, regr_intercept(actual_sales, item_mrp), avg(actual_sales)) AS intercept
  FROM points WHERE subset = 'train' GROUP BY outlet_identifier
)
SELECT outlet_identifier, train_count, count(row_id) AS test_count, slope, intercept,
  {r_squared_sql("actual_sales", "intercept + slope * item_mrp")} AS test_r2
FROM lines LEFT JOIN (FROM points WHERE subset = 'test') USING (outlet_identifier)
GROUP BY outlet_identifier, train_count, slope, intercept"""

FEATURE_ABLATION_ERRORS = f"""
WITH base AS MATERIALIZED (FROM {_BACKTEST}), inputs AS (
  SELECT column_name, list(slot) AS slots, 0::DOUBLE AS blank FROM saved_categories GROUP BY column_name
  UNION ALL
  SELECT column_name, [slot], coalesce((fill_value - mean_value) / nullif(std_value, 0), 0) FROM saved_numbers
), blanked AS (
  SELECT column_name, actual_sales, segment_id AS base_segment,
    list_transform(features, lambda x, i: if(list_contains(slots, i - 1), blank, x)) AS features
  FROM base, inputs
)
SELECT column_name, (SELECT {_RMSE} FROM base) AS base_rmse, {_RMSE} AS blanked_rmse,
  count(*) FILTER (segment_id <> base_segment) AS moved_rows
FROM inputs LEFT JOIN {predict_sql(assign_segments_sql("blanked"))} USING (column_name) GROUP BY column_name"""

OUTLET_ERRORS = f"""
SELECT outlet_identifier, item_prefix, count(*) AS row_count, avg(actual_sales) AS mean_actual,
  avg(predicted_sales) AS mean_predicted, {_MAE} AS mae, {_RMSE} AS rmse, {_R2} AS r2
FROM {_BACKTEST} GROUP BY outlet_identifier, item_prefix"""

PREDICTION_DECILES = f"""
SELECT decile::INTEGER AS decile, count(*) AS row_count, min(predicted_sales) AS min_predicted,
  max(predicted_sales) AS max_predicted, avg(predicted_sales) AS mean_predicted, avg(actual_sales) AS mean_actual
FROM (SELECT *, 10 * (row_number() OVER (ORDER BY round(predicted_sales, 4), row_id) - 1) // count(*) OVER () + 1
        AS decile FROM {_BACKTEST})
GROUP BY decile"""

SALES_OUTLIERS = f"""
SELECT row_id, item_identifier, outlet_identifier, actual_sales, predicted_sales,
  (residual - avg(residual) OVER outlet) / stddev_samp(residual) OVER outlet AS z_score
FROM (SELECT *, actual_sales - predicted_sales AS residual FROM {_BACKTEST})
WINDOW outlet AS (PARTITION BY outlet_identifier)
QUALIFY min(residual) OVER outlet < max(residual) OVER outlet AND abs(z_score) > 3"""
