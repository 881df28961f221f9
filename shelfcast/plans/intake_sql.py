"""DuckDB SQL equivalents of the ingestion jobs."""

from shelfcast.plans.common_sql import (
    DECIMAL_COLUMNS,
    HEADERS,
    RECORD_COLUMNS,
    YEAR_COLUMN,
    expand_template,
    clean_records_sql,
    split_csv_sql,
    has_known_categories_sql,
    cast_sql,
)

_NULL_MARKERS = "('', 'NA', 'N/A', 'NaN', 'null', 'NULL')"
_IS_VALID_FILE_NAME = (
    r"regexp_full_match(file_name, 'Store_Sales_[0-9]{8}_[0-9]{6}\.csv')"
)
_FIELDS_BY_NAME = ", ".join(
    f"filled[list_position(header, '{header}')] AS {header.lower()}_text"
    for header in HEADERS
)

FILE_VALIDATION_CTES = f"""
WITH split AS MATERIALIZED (
  SELECT file_id, line_no, {split_csv_sql("text")} AS fields, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header
  FROM (SELECT *, regexp_replace(line_text, '^' || chr(65279), '') AS text FROM upload_lines)
  WHERE trim(text, ' ' || chr(9)) <> ''
), headers AS (
  SELECT file_id, fields AS header FROM split WHERE is_header
), data AS (
  SELECT file_id, line_no, header, list_transform(fields, lambda f: CASE WHEN f NOT IN {_NULL_MARKERS} THEN f END) AS filled
  FROM split JOIN headers USING (file_id) WHERE NOT is_header
), parsed AS MATERIALIZED (
  SELECT file_id, line_no, {", ".join(f"{cast_sql(name + '_text', name)} AS {name}" for name in RECORD_COLUMNS)},
    CASE WHEN len(filled) > len(header) THEN 'extra_fields'
         WHEN {expand_template("(@_text IS NOT NULL AND @ IS NULL)", (*DECIMAL_COLUMNS, YEAR_COLUMN), " OR ")} THEN 'bad_number' END AS fault
  FROM (SELECT *, {_FIELDS_BY_NAME} FROM data)
), column_counts AS (
  SELECT file_id, column_no::INTEGER AS column_no, column_name, count(line_no) AS line_count,
    count(filled[column_no]) AS filled_count, filled_count = 0 AS all_missing
  FROM (SELECT file_id, unnest(header) AS column_name, generate_subscripts(header, 1) AS column_no FROM headers)
  LEFT JOIN data USING (file_id) GROUP BY file_id, column_no, column_name
), reasons AS (
  SELECT upload_files.*, coalesce(line_count, 0) AS data_lines,
    CASE WHEN NOT {_IS_VALID_FILE_NAME} THEN 'name'
         WHEN file_id NOT IN (SELECT file_id FROM headers WHERE len(header) = 11) THEN 'column_count'
         WHEN file_id IN (SELECT file_id FROM column_counts WHERE all_missing) THEN 'empty_column'
         WHEN file_id IN (SELECT file_id FROM parsed WHERE fault IS NOT NULL) THEN 'unloadable' END AS reason
  FROM upload_files LEFT JOIN (SELECT file_id, count(*) AS line_count FROM data GROUP BY file_id) USING (file_id)
), verdicts AS MATERIALIZED (
  SELECT *, if(reason IS NULL, 'good', 'bad') AS status FROM reasons
), loaded AS (
  SELECT parsed.* EXCLUDE (fault) FROM parsed JOIN verdicts USING (file_id) WHERE status = 'good'
)"""

FILE_VALIDATION_RESULTS = f"""{FILE_VALIDATION_CTES}
SELECT file_id, file_name, status, reason, if(status = 'good', data_lines, 0) AS rows_loaded FROM verdicts"""

PARSED_LINES = f"{FILE_VALIDATION_CTES} FROM parsed"

NON_NULL_COLUMN_COUNTS = f"{FILE_VALIDATION_CTES} FROM column_counts"

_NUMERIC_FIELD_ERRORS = " UNION ALL ".join(
    f"SELECT file_id, line_no, file_name, fault, '{header}', {name}_text FROM suspects "
    f"WHERE fault = 'bad_number' AND {name} IS NULL AND {name}_text IS NOT NULL"
    for header, name in zip(HEADERS, RECORD_COLUMNS)
    if name in (*DECIMAL_COLUMNS, YEAR_COLUMN)
)

INVALID_FIELDS = f"""{FILE_VALIDATION_CTES}, suspects AS (
  SELECT *, {_FIELDS_BY_NAME}
  FROM parsed JOIN data USING (file_id, line_no) JOIN upload_lines USING (file_id, line_no)
  JOIN verdicts USING (file_id) WHERE reason = 'unloadable'
)
SELECT file_id, line_no, file_name, fault, NULL::VARCHAR AS column_name,
  regexp_replace(line_text, '^' || chr(65279), '') AS field
FROM suspects WHERE fault = 'extra_fields' UNION ALL {_NUMERIC_FIELD_ERRORS}"""

STAGED_RECORDS = f"{FILE_VALIDATION_CTES} FROM loaded"

FILE_NAME_CHECKS = rf"""
SELECT file_id, file_name, {_IS_VALID_FILE_NAME} AS strict_ok,
  CASE WHEN NOT regexp_matches(file_name, '^[''Store_als]+[''_]+[0-9_]+[0-9]+\.csv') THEN 'pattern'
       WHEN length(pieces[3]) IS DISTINCT FROM 8 THEN 'date_stamp'
       WHEN length(pieces[4]) IS DISTINCT FROM 6 THEN 'time_stamp' END AS lenient_reason,
  CASE WHEN strict_ok AND pieces[3][1:4] <> '0000' AND pieces[4][1:2] < '24'
       THEN try_strptime(pieces[3] || pieces[4], '%Y%m%d%H%M%S') END AS stamped_at
FROM (SELECT *, string_split(string_split(file_name, '.csv')[1], '_') AS pieces FROM upload_files)"""

HEADER_CHECKS = f"""{FILE_VALIDATION_CTES}
SELECT file_id, len(found)::INTEGER AS column_count, len(found) = 11 AS count_ok,
  list_filter(expected, lambda name: NOT list_contains(found, name)) AS absent_names,
  list_filter(found, lambda name, i: NOT list_contains(expected, name) OR list_position(found, name) < i)
    AS unexpected_names,
  found = expected AS as_schema
FROM (SELECT file_id, coalesce(header, []) AS found, {HEADERS} AS expected
      FROM upload_files LEFT JOIN headers USING (file_id))"""

ARCHIVED_LINES = f"""{FILE_VALIDATION_CTES}
SELECT file_id, coalesce(line_no, 0) AS line_no, archive_name, file_name, reason, line_text
FROM (SELECT *, 'BadData_' || strftime(received_at, '%Y-%m-%d_%H%M%S') AS archive_name FROM verdicts
      WHERE status = 'bad' QUALIFY file_id = min(file_id) OVER (PARTITION BY archive_name, file_name))
LEFT JOIN upload_lines USING (file_id)"""

EXPORTED_RECORDS = f"""
SELECT * EXCLUDE (staged_id) REPLACE ({expand_template("CASE WHEN NOT isnan(@) THEN @ END AS @", DECIMAL_COLUMNS)},
  {expand_template("nullif(@, '') AS @", (name for name in RECORD_COLUMNS if name not in (*DECIMAL_COLUMNS, YEAR_COLUMN)))})
FROM staged_rows"""

UPLOAD_RECONCILIATION = f"""{FILE_VALIDATION_CTES}
SELECT upload_id, count(*) AS file_count, count(reason) AS bad_files, sum(data_lines)::BIGINT AS data_lines,
  sum(if(status = 'bad', data_lines, 0))::BIGINT AS quarantined_lines,
  coalesce(sum(skipped), 0)::BIGINT AS skipped_lines, coalesce(sum(scored), 0)::BIGINT AS scored_lines
FROM verdicts LEFT JOIN (
  SELECT file_id, count(*) FILTER (NOT known) AS skipped, count(*) FILTER (known) AS scored
  FROM (SELECT file_id, {has_known_categories_sql()} AS known FROM {clean_records_sql("loaded")}) GROUP BY file_id) USING (file_id)
GROUP BY upload_id"""

REPLACEMENT_FILES = f"""{FILE_VALIDATION_CTES}
SELECT bad.file_id, bad.file_name, bad.reason, good.file_id AS replacement_id,
  (epoch_us(good.received_at) - epoch_us(bad.received_at)) // 1000000 AS wait_seconds
FROM verdicts bad LEFT JOIN verdicts good
  ON good.status = 'good' AND good.file_name = bad.file_name AND good.received_at > bad.received_at
WHERE bad.status = 'bad'
QUALIFY row_number() OVER (PARTITION BY bad.file_id ORDER BY good.received_at, good.file_id) = 1"""
