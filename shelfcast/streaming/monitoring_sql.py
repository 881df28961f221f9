"""DuckDB SQL queries for the final state of the monitoring streams."""

from shelfcast.plans.common_sql import (
    NUMERIC_COLUMNS,
    clean_records_sql,
    has_known_categories_sql,
    unpivot_sql,
)
from shelfcast.plans.scoring_sql import (
    decode_records_sql,
    parse_messages_sql,
    find_unknown_categories_sql,
)

HOURLY_OUTCOMES = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS message_count,
  count(*) FILTER (coalesce(octet_length(msg_value), 0) = 0) AS empty_count,
  count(*) FILTER (item_identifier = 'Item_Identifier') AS header_count, count(*) FILTER (known) AS scorable_count,
  message_count - empty_count - header_count - scorable_count AS skipped_count
FROM (SELECT *, {has_known_categories_sql()} AS known FROM {clean_records_sql(parse_messages_sql())}) GROUP BY hour_start"""

UNKNOWN_CATEGORIES = f"""
SELECT column_name, category, count(*) AS message_count, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM {find_unknown_categories_sql(decode_records_sql())} WHERE category IS NOT NULL GROUP BY column_name, category"""

WEEKLY_DRIFT = f"""
SELECT window_start, column_name, count(x) AS present_count, count(*) - count(x) AS missing_count,
  avg(x) AS window_mean, (avg(x) - mean_value) / nullif(std_value, 0) AS shift
FROM (SELECT *, sent_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
      FROM {unpivot_sql(clean_records_sql(decode_records_sql()), NUMERIC_COLUMNS, "x", "DOUBLE")})
JOIN saved_numbers USING (column_name) GROUP BY window_start, column_name, mean_value, std_value"""
