"""DuckDB SQL for the final state of streaming ingestion."""

from shelfcast.plans.intake_sql import FILE_VALIDATION_CTES

PROCESSED_FILES = f"""{FILE_VALIDATION_CTES}
SELECT file_id, status, reason, if(status = 'good', data_lines, 0) AS staged_count,
  if(status = 'bad', count(line_no), 0) AS quarantined_count
FROM verdicts LEFT JOIN upload_lines USING (file_id) GROUP BY file_id, status, reason, data_lines"""
