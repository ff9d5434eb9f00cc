from importlib import resources

import duckdb
import pytest

from presstally.llm import queries
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "job", [queries.documents_without_boilerplate, queries.nearest_embeddings]
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    sql = (resources.files("presstally.llm") / "sql" / f"{job.__name__}.sql").read_text(
        "utf-8"
    )
    expected = connection.sql(sql).to_arrow_table()
    actual = job(spark, sample_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
