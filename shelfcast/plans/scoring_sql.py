"""DuckDB SQL reference queries for the scoring jobs."""

from shelfcast.plans.common_sql import (
    CATEGORICAL_COLUMNS,
    RECORD_COLUMNS,
    expand_template,
    clean_records_sql,
    split_csv_sql,
    unpivot_sql,
    score_records_sql,
    cast_sql,
    vectors,
)
from shelfcast.plans.intake_sql import EXPORTED_RECORDS, FILE_VALIDATION_CTES

PREDICTION_COLUMNS = "item_identifier, outlet_identifier, segment_id, predicted_sales"


def parse_messages_sql(source: str = "topic_messages") -> str:
    """Return a subquery that parses every message into typed record columns."""
    column_exprs = (
        cast_sql(f"nullif(fields[{index}], '')", name) + f" AS {name}"
        for index, name in enumerate(RECORD_COLUMNS, 1)
    )
    return f"(SELECT *, {', '.join(column_exprs)} FROM (SELECT *, {split_csv_sql('decode(msg_value)')} AS fields FROM {source}))"


def decode_records_sql(source: str = "topic_messages") -> str:
    """Return a subquery of parsed messages, excluding header rows and rows with a null item identifier."""
    return f"(FROM {parse_messages_sql(source)} WHERE item_identifier <> 'Item_Identifier')"


def find_unknown_categories_sql(source: str) -> str:
    """Return a subquery with one row per record and categorical column whose value is null or unknown to the model."""
    unpivoted = unpivot_sql(
        clean_records_sql(source), CATEGORICAL_COLUMNS, "category", "VARCHAR"
    )
    return f"""(SELECT *, if(category IS NULL, 'missing', 'unknown') AS reason
        FROM {unpivoted} ANTI JOIN saved_categories USING (column_name, category))"""


STAGED_PREDICTIONS = (
    f"SELECT staged_id, {PREDICTION_COLUMNS} FROM {score_records_sql('staged_rows')}"
)

EXPORT_PREDICTIONS = (
    f"SELECT {PREDICTION_COLUMNS} FROM {score_records_sql(f'({EXPORTED_RECORDS})')}"
)

UPLOAD_PREDICTIONS = f"{FILE_VALIDATION_CTES} SELECT file_id, line_no, {PREDICTION_COLUMNS} FROM {score_records_sql('loaded')}"

FORM_RESPONSES = f"""
WITH requests AS (
  SELECT DISTINCT request_id, {", ".join(f"{cast_sql(name, name)} AS {name}" for name in RECORD_COLUMNS)} FROM form_requests
), valid AS (
  FROM requests WHERE {expand_template("@ IS NOT NULL", RECORD_COLUMNS, " AND ")}
)
SELECT request_id,
  CASE WHEN request_id NOT IN (SELECT request_id FROM valid) THEN 'invalid'
       WHEN segment_id IS NULL THEN 'skipped' ELSE 'scored' END AS status,
  segment_id,
  (CASE WHEN abs(units - trunc(units)) = 0.5 THEN 2 * round(units * 0.5) ELSE round(units) END)::DOUBLE / 10000
    AS predicted_sales
FROM requests LEFT JOIN (
  SELECT request_id, segment_id, predicted_sales::VARCHAR::DECIMAL(30, 18) * 10000 AS units FROM {score_records_sql("valid")}
) USING (request_id)"""

DECODED_MESSAGES = f"SELECT msg_partition, msg_offset, {', '.join(RECORD_COLUMNS)} FROM {decode_records_sql()}"

STAGED_VECTORS = f"SELECT staged_id, features FROM {vectors('staged_rows')}"

SKIPPED_RECORDS = f"""
SELECT staged_id, column_name, category, reason, item_identifier, outlet_identifier
FROM {find_unknown_categories_sql("staged_rows")}"""

_SPELLING_KEY = (
    r"translate(regexp_replace(lower(category), '[^\pL\pN]', '', 'g'), 'oil', '011')"
)

SUGGESTED_SPELLINGS = f"""
WITH unknown AS (
  SELECT column_name, category, count(*) AS row_count, {_SPELLING_KEY} AS key
  FROM {find_unknown_categories_sql("staged_rows")} WHERE category IS NOT NULL GROUP BY column_name, category
), known AS (
  SELECT column_name, category AS spelling, nullif({_SPELLING_KEY}, '') AS key FROM saved_categories
)
SELECT column_name, category, row_count, if(count(spelling) = 1, min(spelling), NULL) AS suggestion
FROM unknown LEFT JOIN known USING (column_name, key) GROUP BY column_name, category, row_count"""

CURRENT_PREDICTIONS = f"""{FILE_VALIDATION_CTES}, stored AS (
  SELECT {PREDICTION_COLUMNS} FROM {score_records_sql("staged_rows")}
  QUALIFY row_number() OVER (PARTITION BY item_identifier, outlet_identifier ORDER BY staged_id DESC) = 1
), delivered AS (
  SELECT {PREDICTION_COLUMNS}, file_id, line_no FROM {score_records_sql("loaded")} JOIN upload_files USING (file_id)
  QUALIFY row_number() OVER (PARTITION BY item_identifier, outlet_identifier
                             ORDER BY file_name DESC, received_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT item_identifier, outlet_identifier, coalesce(delivered.segment_id, stored.segment_id) AS segment_id,
  coalesce(delivered.predicted_sales, stored.predicted_sales) AS predicted_sales, file_id, line_no,
  CASE WHEN file_id IS NULL THEN 'kept' WHEN stored.segment_id IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM stored FULL JOIN delivered USING (item_identifier, outlet_identifier)"""
