"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockflow.sources.tables import SCHEMAS

Record = Mapping[str, object]

_NON_NULL_DEFAULTS = {
    "loaded_at": "2025-01-01",
    "sent_at": "2025-01-01",
    "sender_id": 1,
    "status": "open",
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_df(spark: SparkSession, schema: str, *data: Sequence[object]) -> DataFrame:
    """Create a DataFrame from tuples. Dates, UTC timestamps and decimals may be passed as strings."""
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(
            schema, [dict(zip(names, values, strict=True)) for values in data]
        ),
        schema,
    )


def source(spark: SparkSession, name: str, *records: Record) -> DataFrame:
    """Create a DataFrame from records using the named source table's schema.

    The first column defaults to a 1-based row number. Other omitted columns are null
    unless listed in ``_NON_NULL_DEFAULTS``.
    """
    return spark.createDataFrame(source_arrow(name, records), SCHEMAS[name])


def source_arrow(name: str, records: Iterable[Record]) -> pa.Table:
    first_column = SCHEMAS[name].split()[0]
    return _to_arrow_table(
        SCHEMAS[name],
        [
            {first_column: row_number, **_NON_NULL_DEFAULTS, **record}
            for row_number, record in enumerate(records, 1)
        ],
    )


def write_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """Write every source table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            source_arrow(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in order as tuples, with timezone-aware timestamps."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_column(df: DataFrame, name: str) -> list:
    return df.toArrow()[name].to_pylist()


def assert_rows(table: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the table has exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    actual_rows = sorted(rows(table), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def duckdb_result(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the result of running ``sql`` in DuckDB."""
    actual = df.toArrow()
    expected = duckdb_result(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, rows(expected))


def physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _to_arrow_table(schema: str, records: Sequence[Record]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.table(
        [
            [_coerce_value(record.get(field.name), field.type) for record in records]
            for field in arrow_schema
        ],
        arrow_schema,
    )


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return day(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return utc_timestamp(value)
    return value


def _row_sort_key(row: tuple) -> list:
    return [
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
