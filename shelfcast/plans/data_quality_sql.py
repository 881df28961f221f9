"""DuckDB reference queries for the data quality reports, including exact baselines for the approximate reports."""

from shelfcast.plans.common_sql import (
    CATEGORICAL_COLUMNS,
    DECIMAL_COLUMNS,
    LABELLED_HISTORY,
    NUMERIC_COLUMNS,
    RECORD_COLUMNS,
    SPLIT_HISTORY,
    YEAR_COLUMN,
    expand_template,
    clean_records_sql,
    unpivot_sql,
)

_COMBINED_RECORDS = clean_records_sql(
    "(SELECT *, true AS in_history FROM sales_history UNION ALL BY NAME SELECT *, false AS in_history FROM staged_rows)"
)
_RAW_NUMERIC_COLUMNS = (*DECIMAL_COLUMNS, YEAR_COLUMN, "item_outlet_sales")


def _build_profile_sql(name: str) -> str:
    is_usable, measure = (
        (f"isfinite({name})", name)
        if name in _RAW_NUMERIC_COLUMNS
        else (f"{name} <> ''", f"length({name})")
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
      count(*) FILTER (NOT {is_usable}) AS unusable_count, count(DISTINCT {name}) FILTER ({is_usable}) AS distinct_count,
      min({measure}::DOUBLE) FILTER ({is_usable}) AS min_value, max({measure}::DOUBLE) FILTER ({is_usable}) AS max_value,
      avg({measure}) FILTER ({is_usable}) AS mean_value
    FROM sales_history"""


def _build_conflicts_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, identifier, count(*) AS value_count, sum(n)::BIGINT AS row_count,
      (sum(n) - max(n))::BIGINT AS dissent_count
    FROM (SELECT {name.split("_")[0]}_identifier AS identifier, {name}, count(*) AS n FROM records GROUP BY ALL)
    WHERE identifier IS NOT NULL AND {name} IS NOT NULL GROUP BY identifier HAVING count(*) > 1"""


COLUMN_PROFILES = " UNION ALL ".join(
    map(_build_profile_sql, (*RECORD_COLUMNS, "item_outlet_sales"))
)

OUTLET_MISSING_COUNTS = f"""
SELECT outlet_identifier, count(*) AS row_count, count(*) - count(item_weight) AS no_weight,
  count(*) - count(item_visibility) AS no_visibility, count(*) - count(item_mrp) AS no_mrp,
  count(*) - count(outlet_age) AS no_age, count(*) - count(outlet_size) AS no_size,
  count(*) - count(actual_sales) AS no_label,
  count(*) FILTER ({expand_template("@ IS NULL", CATEGORICAL_COLUMNS, " OR ")}) AS no_category,
  count(*) FILTER ({expand_template("@ IS NOT NULL", (*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS, "actual_sales"), " AND ")}) AS complete_count
FROM {clean_records_sql(SPLIT_HISTORY)} GROUP BY outlet_identifier"""

ATTRIBUTE_CONFLICTS = f"WITH records AS MATERIALIZED (FROM {_COMBINED_RECORDS})" + " UNION ALL ".join(
    map(
        _build_conflicts_sql,
        "item_weight item_fat_content outlet_age outlet_size outlet_type outlet_location_type".split(),
    )
)

NUMERIC_DRIFT = f"""
SELECT column_name,
  avg((x IS NULL)::INTEGER) FILTER (in_history) AS history_missing,
  avg((x IS NULL)::INTEGER) FILTER (NOT in_history) AS staged_missing,
  avg(x) FILTER (in_history) AS history_mean, avg(x) FILTER (NOT in_history) AS staged_mean,
  stddev_samp(x) FILTER (in_history) AS history_std, stddev_samp(x) FILTER (NOT in_history) AS staged_std,
  (staged_mean - history_mean) / nullif(history_std, 0) AS shift
FROM (SELECT unnest({list(NUMERIC_COLUMNS)}) AS column_name)
LEFT JOIN {unpivot_sql(_COMBINED_RECORDS, NUMERIC_COLUMNS, "x", "DOUBLE")} USING (column_name) GROUP BY column_name"""

CATEGORY_SHARES = f"""
SELECT *, history_count / nullif(sum(history_count) OVER (PARTITION BY column_name), 0) AS history_share,
  staged_count / nullif(sum(staged_count) OVER (PARTITION BY column_name), 0) AS staged_share,
  CASE WHEN history_count = 0 THEN 'new' WHEN staged_count = 0 THEN 'gone' ELSE 'both' END AS presence
FROM (SELECT column_name, category, count(*) FILTER (in_history) AS history_count,
        count(*) FILTER (NOT in_history) AS staged_count
      FROM {unpivot_sql(_COMBINED_RECORDS, CATEGORICAL_COLUMNS, "category", "VARCHAR")} WHERE category IS NOT NULL GROUP BY ALL)"""

EXACT_DRIFT_DISTANCES = f"""
SELECT outlet_type, column_name, history_count, staged_count,
  max(abs(history_below / history_count - staged_below / staged_count)) AS distance
FROM (SELECT outlet_type, column_name,
        count(*) FILTER (in_history) OVER whole AS history_count,
        count(*) FILTER (NOT in_history) OVER whole AS staged_count,
        count(*) FILTER (in_history) OVER (whole ORDER BY x) AS history_below,
        count(*) FILTER (NOT in_history) OVER (whole ORDER BY x) AS staged_below
      FROM {unpivot_sql(_COMBINED_RECORDS, DECIMAL_COLUMNS, "x", "DOUBLE")} WHERE x IS NOT NULL AND outlet_type IS NOT NULL
      WINDOW whole AS (PARTITION BY outlet_type, column_name))
WHERE history_count > 0 AND staged_count > 0 GROUP BY ALL"""

SORTED_SALES = f"""
SELECT outlet_identifier, item_identifier[1:2] AS item_prefix, list(actual_sales ORDER BY actual_sales) AS sales
FROM {LABELLED_HISTORY} WHERE outlet_identifier IS NOT NULL AND item_identifier IS NOT NULL GROUP BY ALL"""

EXACT_ITEM_COUNTS = f"""
SELECT outlet_identifier, count(*) AS row_count, count(DISTINCT item_identifier) FILTER (in_history) AS history_items,
  count(DISTINCT item_identifier) FILTER (NOT in_history) AS staged_items, count(DISTINCT item_identifier) AS all_items
FROM {_COMBINED_RECORDS} WHERE outlet_identifier IS NOT NULL AND item_identifier IS NOT NULL GROUP BY outlet_identifier"""
