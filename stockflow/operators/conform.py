"""Conform a table's month, measure and channel columns to the types that the reports expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NullType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from stockflow.functions.dates import month_of, parse_day, utc_day
from stockflow.functions.numbers import parse_number
from stockflow.operators.schema import find_field, require_field, values_of


def with_month_start(
    table: DataFrame,
    source: str = "month",
    target: str = "month",
    formats: Sequence[str] = (),
) -> DataFrame:
    """Set ``target`` to the first day of the month in ``source``, a date, timestamp or string column.

    Timezone-aware timestamps use their UTC month. Strings are parsed by ``parse_day`` and become null if invalid.
    Numeric columns raise ``TypeError``, because 20251028 could be either a date or epoch seconds.
    """
    field = require_field(table, source)
    values = values_of(field)
    if isinstance(field.dataType, StringType):
        day = parse_day(values, formats)
    elif isinstance(field.dataType, TimestampType):
        day = utc_day(values)
    elif isinstance(field.dataType, (DateType, TimestampNTZType, NullType)):
        day = values.cast("date")
    else:
        raise TypeError(
            f"cannot read months from {field.name!r} of type {field.dataType.simpleString()}"
        )
    return table.withColumn(target, month_of(day))


def with_measures(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Ensure each named measure exists as a double column.

    An existing column keeps its position, and its missing or unparseable values become null. A missing column
    is appended as 0.0: a table that does not track returns is assumed to have none, whereas a blank value is unknown.
    """
    measures = {}
    for name in names:
        field = find_field(table, name)
        if field is None:
            measures[name] = lit(0.0)
        else:
            measures[field.name] = _as_double(field)
    return table.withColumns(measures) if measures else table


def _as_double(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return parse_number(values_of(field))
    if isinstance(field.dataType, (NumericType, BooleanType, NullType)):
        return values_of(field).cast("double")
    raise TypeError(
        f"cannot read a measure from {field.name!r} of type {field.dataType.simpleString()}"
    )


def with_channel(table: DataFrame, column: str = "channel") -> DataFrame:
    """Cast the channel column to string without normalizing its values, or add it as null if it is missing."""
    field = find_field(table, column)
    if field is None:
        return table.withColumn(column, lit(None).cast("string"))
    return table.withColumn(field.name, values_of(field).cast("string"))
