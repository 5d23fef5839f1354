import duckdb
import pytest

from closebook.llm import queries, sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quantised_top_matches, sql.QUANTISED_TOP_MATCHES),
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
        (queries.archived_pages, sql.ARCHIVED_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings", "pages"):
        connection.read_parquet(f"{sample}/{table_name}.parquet").create_view(
            table_name
        )
    expected = connection.sql(statement)
    actual_df = query(spark, str(sample))
    assert actual_df.columns == expected.columns
    assert sorted(actual_df.collect()) == sorted(expected.fetchall())
