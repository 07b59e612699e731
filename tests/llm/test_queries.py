"""Compare corpus queries with their SQL equivalents on a snapshot with nulls and duplicates."""

import duckdb
import pytest

from gaugeline.llm import queries
from gaugeline.sources.snapshot import table_path
from tests.support import assert_same_rows, edge_case_data_dir, collect_tuples

SQL_BY_QUERY = {
    queries.near_duplicates: queries.NEAR_DUPLICATES_SQL,
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql(spark, query):
    snapshot_dir = edge_case_data_dir()
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(table_path(snapshot_dir, table_name)).create_view(
                table_name
            )
        expected = connection.sql(SQL_BY_QUERY[query])
        actual = query(spark, snapshot_dir)
        assert actual.columns == expected.columns
        assert_same_rows(collect_tuples(actual), expected.fetchall())
