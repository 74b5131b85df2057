"""Cross-check the corpus queries that have a SQL equivalent against DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from stockflow.crosscheck import crosscheck_sql
from stockflow.llm.queries import decontamination, near_dedup
from tests.support import assert_rows, rows


@pytest.mark.parametrize("query", [decontamination, near_dedup])
def test_query_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{small_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(crosscheck_sql(query)).to_arrow_table()
    actual = query(spark, small_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, rows(expected))
