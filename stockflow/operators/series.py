"""Time series operators: running totals and gap filling for missing months."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from stockflow.functions.columns import ColumnOrName
from stockflow.functions.dates import months_apart


def running_total(
    value: ColumnOrName, keys: Sequence[str], *order_by: ColumnOrName
) -> Column:
    """Return the cumulative sum of ``value`` per key, including the current row.

    A single task processes all rows for a key, so pre-aggregate by day or month to bound the window size.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value).over(window)


def fill_months(
    monthly: DataFrame,
    keys: Sequence[str],
    through: date | None = None,
    flows: Sequence[str] = (),
    only: Column | None = None,
) -> DataFrame:
    """Fill the gaps between each key's first and last month, extending to the month of ``through`` if given.

    ``monthly`` must have at most one row per key and ``month``. In added months, the ``flows`` columns are 0 and all
    other columns are forward-filled. Rows that fail the ``only`` predicate are dropped and not forward-filled.
    """
    next_month = lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    months_to_end = (
        lit(0)
        if through is None
        else greatest(months_apart("month", lit(through)), lit(0))
    )
    months_to_fill = coalesce(months_apart("month", "_following") - 1, months_to_end)
    is_original_row = col("_step") == 0
    return (
        monthly.withColumn("_following", next_month)
        .filter(lit(True) if only is None else only)
        .withColumn("_step", explode(sequence(lit(0), months_to_fill)))
        .withColumns(
            {
                "month": add_months("month", "_step"),
                **{
                    flow: when(is_original_row, col(flow)).otherwise(0)
                    for flow in flows
                },
            }
        )
        .drop("_following", "_step")
    )
