"""Schema inspection and validation helpers. They run while the query plan is built and trigger no Spark job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from stockflow.functions.numbers import nan_to_null


class SchemaMismatchError(ValueError):
    """Raised when a table does not have the columns or types that a job requires."""


def find_field(table: DataFrame, name: str) -> StructField | None:
    """Return the field with the given name, or None. Respects ``spark.sql.caseSensitive``."""
    fields = table.schema.fields
    matches = [field for field in fields if field.name == name]
    if (
        not matches
        and table.sparkSession.conf.get("spark.sql.caseSensitive").lower() != "true"
    ):
        matches = [field for field in fields if field.name.lower() == name.lower()]
    return matches[0] if matches else None


def require_field(table: DataFrame, name: str) -> StructField:
    """Return the field with the given name, or raise ``SchemaMismatchError`` if it is missing."""
    field = find_field(table, name)
    if field is None:
        raise SchemaMismatchError(f"no column {name!r} among {table.columns}")
    return field


def values_of(field: StructField) -> Column:
    """Return the field as a column, converting NaN to null. Supports names containing dots or backticks."""
    column = col("`" + field.name.replace("`", "``") + "`")
    return (
        nan_to_null(column)
        if isinstance(field.dataType, (FloatType, DoubleType))
        else column
    )


def check_schema(table: DataFrame, expected_schema: StructType, label: str) -> None:
    """Validate that column names and types match exactly, in any order. The error lists every mismatch."""
    actual_types = dict(table.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in expected_schema
    }
    errors = [
        f"{name} is missing" for name in expected_types if name not in actual_types
    ]
    errors += [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name, dtype) != dtype
    ]
    errors += [
        f"{name} is not expected" for name in actual_types if name not in expected_types
    ]
    if errors:
        raise SchemaMismatchError(f"{label}: " + "; ".join(errors))
