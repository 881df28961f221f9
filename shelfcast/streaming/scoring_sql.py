"""DuckDB SQL queries for the final output of the streaming scoring pipeline."""

from shelfcast.plans.common_sql import CATEGORICAL_COLUMNS, score_records_sql
from shelfcast.plans.scoring_sql import (
    PREDICTION_COLUMNS,
    decode_records_sql,
    parse_messages_sql,
    find_unknown_categories_sql,
)

_WHITESPACE_PATTERN = r"[\pZ\x09-\x0d\x1c-\x1f\x85]+"

PUBLISHED_MESSAGES = f"""
SELECT file_id, line_no, regexp_replace(line_text, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS message,
  strlen(message) AS byte_count
FROM upload_lines"""

MESSAGE_PREDICTIONS = f"SELECT msg_partition, msg_offset, {PREDICTION_COLUMNS} FROM {score_records_sql(decode_records_sql())}"

PUBLISHED_LINE_PREDICTIONS = f"""
WITH published AS (SELECT encode(message) AS msg_value FROM ({PUBLISHED_MESSAGES}))
SELECT {PREDICTION_COLUMNS} FROM {score_records_sql(decode_records_sql("published"))}"""

DEAD_LETTERS = f"""
SELECT msg_partition, msg_offset, if(is_empty, 'empty', reason) AS reason,
  if(is_empty, NULL, column_name) AS column_name, decode(msg_value) AS message
FROM (SELECT *, coalesce(octet_length(msg_value), 0) = 0 AS is_empty FROM {find_unknown_categories_sql(parse_messages_sql())}
      WHERE item_identifier IS DISTINCT FROM 'Item_Identifier'
      QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset
                                 ORDER BY list_position({list(CATEGORICAL_COLUMNS)}, column_name)) = 1)"""
