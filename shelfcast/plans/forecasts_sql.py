"""DuckDB SQL equivalents of the planning reports."""

from shelfcast.plans.common_sql import LABELLED_HISTORY, unpivot_sql, score_records_sql

_SCORED_CTE = (
    f"WITH estimates AS MATERIALIZED (FROM {score_records_sql('staged_rows')})"
)
_ITEM_OUTLET_CTES = f"""{_SCORED_CTE}, pairs AS (
  SELECT item_identifier, outlet_identifier, count(*) AS row_count, avg(predicted_sales) AS mean_predicted
  FROM estimates GROUP BY ALL
)"""
_AGGREGATION_LEVELS = (
    "outlet_identifier",
    "outlet_type",
    "outlet_location_type",
    "item_prefix",
)


def _build_rank_sql(score_column: str) -> str:
    order_by = f"round({score_column}, 4) DESC, item_identifier"
    return f"(row_number() OVER (PARTITION BY outlet_identifier ORDER BY {order_by}))::INTEGER AS place"


LEVEL_TOTALS = f"""{_SCORED_CTE}
SELECT column_name AS level, member, count(*) AS row_count, count(DISTINCT item_identifier) AS item_count,
  sum(predicted_sales) AS predicted_total,
  sum(predicted_sales) / (SELECT nullif(sum(predicted_sales), 0) FROM estimates) AS share
FROM (FROM {unpivot_sql("estimates", _AGGREGATION_LEVELS, "member", "VARCHAR")} UNION ALL SELECT *, 'all', 'all' FROM estimates)
GROUP BY column_name, member"""

TOP_RANKED_ITEMS = f"""{_ITEM_OUTLET_CTES}
SELECT outlet_identifier, {_build_rank_sql("mean_predicted")}, item_identifier, row_count, mean_predicted
FROM pairs QUALIFY place <= 10"""

PREDICTED_VS_ACTUAL_SALES = f"""{_ITEM_OUTLET_CTES}
SELECT item_identifier, outlet_identifier, row_count AS staged_count, mean_predicted, count(row_id) AS history_count,
  avg(actual_sales) AS mean_actual, CASE WHEN mean_actual > 0 THEN mean_predicted / mean_actual END AS ratio
FROM pairs LEFT JOIN {LABELLED_HISTORY} USING (item_identifier, outlet_identifier)
GROUP BY item_identifier, outlet_identifier, row_count, mean_predicted"""

PRICE_SCENARIOS = f"""
WITH repriced AS (
  SELECT * REPLACE (item_mrp * (price_percent / 100) AS item_mrp)
  FROM (SELECT *, unnest([90, 100, 110]) AS price_percent FROM staged_rows)
)
SELECT outlet_identifier, price_percent, count(*) AS row_count, sum(predicted_sales) AS predicted_total,
  count(*) FILTER (segment_id <> base_segment) AS moved_rows
FROM (SELECT *, max(segment_id) FILTER (price_percent = 100) OVER (PARTITION BY staged_id) AS base_segment
      FROM {score_records_sql("repriced")})
GROUP BY outlet_identifier, price_percent"""

RECOMMENDED_ITEMS = f"""{_SCORED_CTE}, items AS (
  SELECT DISTINCT ON (item_identifier) item_identifier, item_weight, item_fat_content, item_mrp,
    NULL::DOUBLE AS item_visibility
  FROM staged_rows SEMI JOIN estimates USING (staged_id) ORDER BY staged_id DESC
), outlets AS (
  SELECT DISTINCT ON (outlet_identifier) COLUMNS('^outlet_')
  FROM staged_rows SEMI JOIN estimates USING (staged_id) ORDER BY staged_id DESC
), candidates AS (
  FROM (FROM items, outlets) ANTI JOIN staged_rows USING (item_identifier, outlet_identifier)
)
SELECT outlet_identifier, {_build_rank_sql("predicted_sales")}, item_identifier, segment_id, predicted_sales
FROM {score_records_sql("candidates")} QUALIFY place <= 5"""
