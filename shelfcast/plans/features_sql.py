"""DuckDB reference queries for the feature engineering jobs."""

from shelfcast.plans.common_sql import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    SPLIT_HISTORY,
    expand_template,
    clean_records_sql,
    unpivot_sql,
)

_SHORT_NAMES = ("prefix", "fat", "outlet", "type", "location")
_CATEGORY_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {position} AS column_no, {name} AS category FROM train "
    f"WHERE {expand_template('@ IS NOT NULL', CATEGORICAL_COLUMNS[:position], ' AND ')}"
    for position, name in enumerate(CATEGORICAL_COLUMNS, 1)
)
_INDEX_JOINS = " ".join(
    f"JOIN category_index by_{short_name} ON by_{short_name}.column_name = '{name}' AND by_{short_name}.category = {name}"
    for short_name, name in zip(_SHORT_NAMES, CATEGORICAL_COLUMNS)
)
_IMPUTED_VALUE = (
    "coalesce(@, (SELECT fill_value FROM fill_values WHERE column_name = '@'))"
)
_Z_SCORE = f"""(SELECT if(abs(z) > 1e-9, z, 0) FROM (
    SELECT ({_IMPUTED_VALUE} - mean_value) / nullif(std_value, 0) AS z FROM scaling WHERE column_name = '@'))"""

_FITTED_CTES = f"""
WITH history AS MATERIALIZED (FROM {clean_records_sql(SPLIT_HISTORY)}), train AS (FROM history WHERE subset = 'train'),
category_index AS MATERIALIZED (
  SELECT column_name, category, row_count, count(*) OVER (PARTITION BY column_name) AS value_count,
    (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, category) - 1)::INTEGER AS category_index,
    (row_number() OVER (ORDER BY column_no, row_count DESC, category))::INTEGER AS slot
  FROM (SELECT *, count(*) AS row_count FROM ({_CATEGORY_VALUES}) GROUP BY ALL)
), train_numbers AS (
  FROM (SELECT unnest({list(NUMERIC_COLUMNS)}) AS column_name) LEFT JOIN (
    FROM {unpivot_sql("train", NUMERIC_COLUMNS, "x", "DOUBLE")} WHERE {expand_template("@ IS NOT NULL", CATEGORICAL_COLUMNS, " AND ")}
  ) USING (column_name)
), fill_values AS MATERIALIZED (
  SELECT column_name, count(x) AS present_count, count(row_id) - count(x) AS missing_count,
    coalesce(CASE WHEN min(x) = max(x) THEN min(x) WHEN column_name LIKE 'outlet%' THEN trunc(avg(x))
                  ELSE avg(x) END, 0) AS fill_value
  FROM train_numbers GROUP BY column_name
), scaling AS MATERIALIZED (
  SELECT column_name, count(row_id) AS row_count, avg(filled) AS mean_value,
    coalesce(stddev_samp(filled), 0) AS std_value
  FROM (SELECT *, CASE WHEN row_id IS NOT NULL THEN coalesce(x, fill_value) END AS filled
        FROM train_numbers JOIN fill_values USING (column_name))
  WHERE column_name <> 'outlet_size' GROUP BY column_name
)"""

CLEANED_HISTORY = f"""
SELECT row_id, {", ".join(CATEGORICAL_COLUMNS + NUMERIC_COLUMNS)}, actual_sales AS item_outlet_sales FROM {clean_records_sql(SPLIT_HISTORY)}"""

HISTORY_SUBSETS = (
    f"SELECT row_id, bucket::INTEGER AS bucket, subset FROM {SPLIT_HISTORY}"
)

CATEGORY_INDEX = f"{_FITTED_CTES} SELECT column_name, category, row_count, category_index FROM category_index"

INDEXED_RECORDS = f"""{_FITTED_CTES}
SELECT staged_id, {expand_template("by_@.category_index AS @_index", _SHORT_NAMES)} FROM {clean_records_sql("staged_rows")} {_INDEX_JOINS}"""

ONE_HOT_RECORDS = f"""{_FITTED_CTES}
SELECT staged_id,
  {expand_template("list_transform(range(by_@.value_count), lambda i: (i = by_@.category_index)::INTEGER) AS @_hot", _SHORT_NAMES)}
FROM {clean_records_sql("staged_rows")} {_INDEX_JOINS}"""

FILL_VALUES = f"{_FITTED_CTES} FROM fill_values"

IMPUTED_RECORDS = f"""{_FITTED_CTES}
SELECT staged_id, {expand_template(f"{_IMPUTED_VALUE} AS @", NUMERIC_COLUMNS[:3])}, {expand_template(f"{_IMPUTED_VALUE}::INTEGER AS @", NUMERIC_COLUMNS[3:])}, filled_count
FROM (SELECT *, {expand_template("(@ IS NULL)::INTEGER", NUMERIC_COLUMNS, " + ")} AS filled_count FROM {clean_records_sql("staged_rows")})"""

SCALING = f"{_FITTED_CTES} FROM scaling"

TRAINING_VECTORS = f"""{_FITTED_CTES}
SELECT row_id, subset, (SELECT count(*) + 5 FROM category_index)::INTEGER AS width,
  {expand_template(_IMPUTED_VALUE, ["outlet_size"])}::INTEGER AS outlet_size, [{expand_template("by_@.slot", _SHORT_NAMES)}] AS hot_slots,
  {expand_template(_Z_SCORE, ["item_weight"])} AS weight_z, {expand_template(_Z_SCORE, ["item_visibility"])} AS visibility_z,
  {expand_template(_Z_SCORE, ["item_mrp"])} AS mrp_z, {expand_template(_Z_SCORE, ["outlet_age"])} AS age_z, actual_sales
FROM history {_INDEX_JOINS}"""
