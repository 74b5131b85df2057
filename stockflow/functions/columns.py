"""Helpers for column references and null checks."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def known(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return reduce(operator.and_, (as_column(column).isNotNull() for column in columns))
