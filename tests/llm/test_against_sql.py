"""Check queries that have a SQL equivalent against the results from DuckDB."""

import duckdb
import pytest

from broadsheet.llm import queries, sql
from tests.support import assert_same_rows, get_sample_dir

QUERIES_WITH_SQL = [
    queries.repeated_passages,
    queries.near_duplicates,
    queries.benchmark_overlap,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, query):
    sample_dir = get_sample_dir("sf0.001")
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql.get_statement(query.__name__))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
