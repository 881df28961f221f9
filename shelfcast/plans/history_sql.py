"""DuckDB SQL for the versioned sales history (SCD Type 2)."""

from shelfcast.plans.common_sql import RECORD_COLUMNS

HISTORY_VERSIONS = f"""
SELECT row_id, (row_number() OVER in_time)::INT AS version_no, report_id, known_at AS valid_from,
  lead(known_at) OVER in_time AS valid_to, {", ".join(RECORD_COLUMNS)}, item_outlet_sales
FROM (FROM sales_history UNION ALL BY NAME
      FROM sales_reports QUALIFY report_id = max(report_id) OVER (PARTITION BY row_id, known_at))
WINDOW in_time AS (PARTITION BY row_id ORDER BY known_at NULLS FIRST)"""
