"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

They are deliberately naive, using dense vectors and recursive tree traversal, and share no
expressions with the Spark jobs they verify. Functions that take a source relation return a subquery.
"""

from collections.abc import Iterable

CATEGORICAL_COLUMNS = (
    "item_prefix",
    "item_fat_content",
    "outlet_identifier",
    "outlet_type",
    "outlet_location_type",
)
NUMERIC_COLUMNS = (
    "item_weight",
    "item_visibility",
    "item_mrp",
    "outlet_age",
    "outlet_size",
)
HEADERS = (
    "Item_Identifier Item_Weight Item_Fat_Content Item_Visibility Item_Type Item_MRP Outlet_Identifier "
    "Outlet_Establishment_Year Outlet_Size Outlet_Location_Type Outlet_Type"
).split()
RECORD_COLUMNS = [header.lower() for header in HEADERS]
DECIMAL_COLUMNS = ("item_weight", "item_visibility", "item_mrp")
YEAR_COLUMN = "outlet_establishment_year"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for every ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def cast_sql(expr: str, column_name: str) -> str:
    """Build SQL that casts a string expression to the type of the record column ``column_name``."""
    if column_name == YEAR_COLUMN:
        return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS INTEGER) END"
    if column_name in DECIMAL_COLUMNS:
        return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(trim({expr}) AS DOUBLE)) THEN try_cast(trim({expr}) AS DOUBLE) END"""
    return expr


def split_csv_sql(line: str) -> str:
    """Build SQL that splits a CSV line into a list of fields."""
    quoted_pattern = '"(?:[^"]|"")*"'
    return f"""list_transform(regexp_extract_all({line} || ',', '({quoted_pattern}|[^,]*),', 1),
        lambda f: CASE WHEN regexp_full_match(f, '{quoted_pattern}') THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def unpivot_sql(
    source: str, columns: Iterable[str], value_column: str, value_type: str
) -> str:
    """Build SQL that unpivots ``source`` into one row per input row and column in ``columns``."""
    structs = expand_template(
        f"{{'column_name': '@', '{value_column}': @::{value_type}}}", columns
    )
    return f"(SELECT *, unnest([{structs}], recursive := true) FROM {source})"


def clean_records_sql(source: str) -> str:
    """Build SQL that cleans raw records for the model."""
    return f"""(
    SELECT * REPLACE (
        CASE WHEN item_identifier[1:2] = 'NC' THEN 'Non Edible'
             WHEN item_fat_content IN ('low fat', 'LF') THEN 'Low Fat'
             WHEN item_fat_content = 'reg' THEN 'Regular' ELSE item_fat_content END AS item_fat_content,
        CASE WHEN isfinite(item_weight) THEN item_weight END AS item_weight,
        CASE WHEN isfinite(item_visibility) AND item_visibility <> 0 THEN item_visibility END AS item_visibility,
        CASE WHEN isfinite(item_mrp) THEN item_mrp END AS item_mrp,
        list_position(['Small', 'Medium', 'High'], outlet_size) - 1 AS outlet_size),
      item_identifier[1:2] AS item_prefix,
      try_cast(2013 - outlet_establishment_year::BIGINT AS INTEGER) AS outlet_age
    FROM {source})"""


def has_known_categories_sql(index_table: str = "saved_categories") -> str:
    """Build a predicate that checks that all five categories of a cleaned record are in ``index_table``."""
    return expand_template(
        f"coalesce(@ IN (SELECT category FROM {index_table} WHERE column_name = '@'), false)",
        CATEGORICAL_COLUMNS,
        " AND ",
    )


def vectors(source: str) -> str:
    """Build SQL that cleans records, keeps those with known categories and adds their ``features`` vector."""
    scaling_template = "WHEN '@' THEN coalesce((coalesce(@, s.fill_value) - s.mean_value) / nullif(s.std_value, 0), 0)"
    return f"""(
    SELECT records.*, list_transform(slots, lambda s: CASE s.column_name
        {expand_template("WHEN '@' THEN (@ = s.category)::DOUBLE", CATEGORICAL_COLUMNS, " ")}
        {expand_template(scaling_template, NUMERIC_COLUMNS, " ")}
        END) AS features
    FROM {clean_records_sql(source)} records,
      (SELECT list(s ORDER BY slot) AS slots FROM (FROM saved_categories UNION ALL BY NAME FROM saved_numbers) s)
    WHERE {has_known_categories_sql()})"""


def squared_distance_sql(left: str, right: str) -> str:
    """Build SQL for the squared Euclidean distance between two lists."""
    return f"list_sum(list_transform(list_zip({left}, {right}), lambda p: (p[1] - p[2]) * (p[1] - p[2])))"


def assign_segments_sql(source: str) -> str:
    """Build SQL that assigns each row to the saved centroid nearest to its ``features``."""
    return f"""(
    SELECT numbered.* EXCLUDE (row_no), segment_id, {squared_distance_sql("features", "centre")} AS squared_distance
    FROM (SELECT *, row_number() OVER () AS row_no FROM {source}) numbered, saved_centres
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY squared_distance, segment_id) = 1)"""


def predict_sql(source: str, models: str = "deployed") -> str:
    """Build SQL that computes ``predicted_sales`` for each row, once per segment model matching ``models``."""
    return f"""(
    WITH RECURSIVE cases AS MATERIALIZED (
      SELECT *, row_number() OVER () AS case_no FROM {source} JOIN saved_models USING (segment_id) WHERE {models}
    ), walk AS (
      SELECT case_no, node.* FROM cases JOIN saved_trees node ON node.model_id = cases.model_id AND node_no = 0
      UNION ALL
      SELECT step.case_no, node.*
      FROM (SELECT case_no, walk.model_id, tree_no, if(features[slot + 1] <= threshold, left_no, right_no) AS next_no
            FROM walk JOIN cases USING (case_no) WHERE slot >= 0) step
      JOIN saved_trees node ON node.model_id = step.model_id AND node.tree_no = step.tree_no AND node_no = next_no
    )
    SELECT cases.* EXCLUDE (case_no), if(family = 'forest', total / trees, total) AS predicted_sales
    FROM cases JOIN (SELECT case_no, sum(node_value ORDER BY tree_no) AS total, count(*) AS trees
                     FROM walk WHERE slot < 0 GROUP BY case_no) USING (case_no))"""


def score_records_sql(source: str) -> str:
    """Build SQL that returns the raw records the saved model can score, with their segment and prediction."""
    return predict_sql(assign_segments_sql(vectors(source)))


def r_squared_sql(actual: str, predicted: str) -> str:
    """Build an aggregate expression for R-squared."""
    return f"""CASE WHEN count(DISTINCT {actual}) > 1
        THEN 1 - sum(pow({predicted} - {actual}, 2)) / (var_pop({actual}) * count({actual})) END"""


SPLIT_HISTORY = """(
    SELECT *, ('0x' || md5(row_id::VARCHAR)[1:8])::BIGINT % 100 AS bucket, if(bucket < 80, 'train', 'test') AS subset,
      CASE WHEN isfinite(item_outlet_sales) THEN item_outlet_sales END AS actual_sales
    FROM sales_history)"""
LABELLED_HISTORY = f"(FROM {SPLIT_HISTORY} WHERE actual_sales IS NOT NULL)"
