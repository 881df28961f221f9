"""DuckDB SQL queries for the final state of the serving tables."""

from shelfcast.plans.common_sql import score_records_sql
from shelfcast.plans.scoring_sql import decode_records_sql

LATEST_PREDICTIONS = f"""
SELECT item_identifier, outlet_identifier, sent_at, msg_partition, msg_offset, segment_id, predicted_sales
FROM {score_records_sql(decode_records_sql())}
QUALIFY row_number() OVER (PARTITION BY item_identifier, outlet_identifier
                           ORDER BY sent_at DESC, msg_partition DESC, msg_offset DESC) = 1"""

DAILY_TOTALS = f"""
SELECT sent_at::DATE AS sent_day, outlet_identifier, count(*) AS record_count, sum(copies - 1)::BIGINT AS retry_count,
  sum(predicted_sales) AS predicted_total
FROM (SELECT sent_at, msg_value, outlet_identifier, predicted_sales, count(*) AS copies
      FROM {score_records_sql(decode_records_sql())} GROUP BY ALL)
GROUP BY sent_day, outlet_identifier"""
