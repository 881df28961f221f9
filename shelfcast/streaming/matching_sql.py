"""DuckDB SQL for the final table of matched sales."""

from shelfcast.plans.common_sql import score_records_sql
from shelfcast.plans.scoring_sql import decode_records_sql

MATCHED_SALES = f"""
WITH served AS MATERIALIZED (FROM {score_records_sql(decode_records_sql())})
SELECT row_id, sale.item_identifier, sale.outlet_identifier, sold_at, sale.item_outlet_sales AS actual_sales,
  msg_partition, msg_offset, predicted_sales, predicted_sales - sale.item_outlet_sales AS error
FROM (FROM sales_reports
      QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY known_at DESC, report_id DESC) = 1) AS sale
LEFT JOIN served ON served.item_identifier = sale.item_identifier AND served.outlet_identifier = sale.outlet_identifier
  AND sent_at BETWEEN sold_at - INTERVAL 7 DAY AND sold_at
WHERE sold_at IS NOT NULL AND isfinite(sale.item_outlet_sales)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, msg_partition DESC, msg_offset DESC) = 1"""
