"""DuckDB SQL reference queries for the jobs that use saved segments."""

from shelfcast.plans.common_sql import SPLIT_HISTORY, assign_segments_sql, vectors

_MEMBERS_CTE = (
    f"WITH members AS MATERIALIZED (FROM {assign_segments_sql(vectors(SPLIT_HISTORY))})"
)

ASSIGNED_RECORDS = f"""
SELECT staged_id, item_identifier, outlet_identifier, segment_id, squared_distance
FROM {assign_segments_sql(vectors("staged_rows"))}"""

FARTHEST_RECORDS = f"""
SELECT segment_id,
  (row_number() OVER (PARTITION BY segment_id ORDER BY round(squared_distance, 6) DESC, staged_id))::INTEGER AS place,
  staged_id, item_identifier, outlet_identifier, squared_distance
FROM ({ASSIGNED_RECORDS}) QUALIFY place <= 20"""

SEGMENT_PROFILES = f"""{_MEMBERS_CTE}, main_types AS (
  SELECT segment_id, outlet_type AS main_outlet_type FROM members GROUP BY segment_id, outlet_type
  QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY count(*) DESC, outlet_type) = 1
)
SELECT segment_id, count(row_id) AS row_count, count(DISTINCT item_identifier) AS item_count,
  count(DISTINCT outlet_identifier) AS outlet_count, avg(item_mrp) AS mean_mrp, avg(outlet_age) AS mean_age,
  avg(actual_sales) AS mean_sales, main_outlet_type
FROM saved_centres LEFT JOIN members USING (segment_id) LEFT JOIN main_types USING (segment_id)
GROUP BY segment_id, main_outlet_type"""

SILHOUETTES = f"""{_MEMBERS_CTE}, sums AS (
  SELECT segment_id AS other_id, any_value(n) AS n, list(total ORDER BY slot) AS total, sum(squares) AS squares
  FROM (SELECT segment_id, slot, count(*) AS n, sum(x) AS total, sum(x * x) AS squares
        FROM (SELECT segment_id, unnest(features) AS x, generate_subscripts(features, 1) AS slot FROM members)
        GROUP BY segment_id, slot)
  GROUP BY segment_id
), distances AS (
  SELECT row_id, segment_id, min(summed / nullif(n - 1, 0)) FILTER (other_id = segment_id) AS a,
    min(summed / n) FILTER (other_id <> segment_id) AS b
  FROM (SELECT *, n * list_dot_product(features, features) - 2 * list_dot_product(features, total) + squares AS summed
        FROM members, sums)
  GROUP BY row_id, segment_id
), scores AS (
  SELECT segment_id, CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0 ELSE (b - a) / greatest(a, b) END AS s
  FROM distances
)
SELECT segment_id, count(*) AS row_count, avg(s) AS silhouette, (SELECT avg(s) FROM scores) AS overall_silhouette
FROM scores GROUP BY segment_id"""
