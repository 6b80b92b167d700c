import duckdb
import pytest

from farehouse.llm import queries, queries_sql
from tests.support import assert_rows_equal


@pytest.mark.parametrize("job", [queries.quality_verdicts, queries.benchmark_overlap])
def test_job_matches_sql(spark, sample_dir, job):
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            getattr(queries_sql, job.__name__.upper())
        ).to_arrow_table()
    actual = job(spark, sample_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)
