"""Test corpus queries against reference SQL, and check empty inputs and query plans."""

import duckdb
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import queries, queries_sql, staging
from shelfcast.sources.tables import table_path
from tests.support import assert_same_rows, get_query_plan

TABLES = ("documents", "benchmark", "labels", "embeddings")
REFERENCE_SQL = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}
JVM_ONLY_QUERIES = (
    queries.benchmark_contamination,
    queries.personal_data,
    queries.secret_scan,
)
CLASSIFIERS = (queries.license_scan, queries.document_languages, queries.quality_scores)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, sample):
    data_dir = str(tmp_path_factory.mktemp("empty_corpus"))
    for name in TABLES:
        pq.write_table(
            pq.read_schema(table_path(sample, name)).empty_table(),
            table_path(data_dir, name),
        )
    return data_dir


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, sample, query):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(table_path(sample, name)).create_view(name)
        expected = conn.sql(REFERENCE_SQL[query]).to_arrow_table()
    assert_same_rows(query(spark, sample).toArrow(), expected)


@pytest.mark.parametrize(
    "query",
    dict.fromkeys(
        [*REFERENCE_SQL, *JVM_ONLY_QUERIES, *CLASSIFIERS, queries.token_round_trip]
    ),
)
def test_empty_input_returns_no_rows_and_plans_have_no_cross_join(
    spark, empty_corpus, query, monkeypatch
):
    plans = []
    original_materialize = staging.materialize
    monkeypatch.setattr(
        staging,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or original_materialize(df),
    )
    result_df = query(spark, empty_corpus)
    plan_text = "".join([*plans, get_query_plan(result_df)])
    assert result_df.collect() == []
    assert "Cartesian" not in plan_text and "NestedLoop" not in plan_text
    if query in JVM_ONLY_QUERIES:
        assert not any(
            keyword in plan_text
            for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
        )
