"""Numeric helpers: lenient parsing of manually entered values, null-safe sums and safe division."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, isnan, lit, when

from stockflow.functions.columns import ColumnOrName, as_column

MONEY = "decimal(38,2)"

# Matches a decimal number or infinity. A plain Spark cast would also accept Java literals such as "1d" and "0x1p3".
_NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(([0-9]++\.?[0-9]*+|\.[0-9]++)(e[+-]?[0-9]++)?|inf(inity)?)\s*+\z"
)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a double. Invalid input yields null rather than 0, NaN or an error."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(column) < math.inf, as_column(column))


def nan_to_null(column: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark aggregates propagate NaN but skip nulls."""
    return when(~isnan(column), as_column(column))


def null_to_zero(column: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def clip_at_zero(column: ColumnOrName) -> Column:
    """Replace negative values and nulls with 0."""
    return greatest(column, lit(0))


def to_wide_decimal(column: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(38,0)`` to avoid overflow when multiplying large totals."""
    return as_column(column).cast("decimal(38,0)")


def total(column: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by ``where``. Return 0 if there are none."""
    return null_to_zero(
        F.sum(column if where is None else when(where, as_column(column)))
    )


def money_total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Compute ``total`` and cast it to the ``MONEY`` decimal type."""
    return total(amount, where).cast(MONEY)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return when(
        denominator > 0,
        as_column(numerator).cast("double") / denominator.cast("double"),
    )
