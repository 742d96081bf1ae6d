import duckdb
import pytest

from studyflow.llm import queries
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.near_duplicate_vectors, queries.NEAR_DUPLICATE_VECTORS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_folder, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_folder}/{name}.parquet'"
            )
        assert_same_rows(
            query(spark, sample_folder), connection.sql(sql).to_arrow_table()
        )
