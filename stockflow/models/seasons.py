"""Seasonal indices, estimated per category because a single SKU's sales are too sparse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from stockflow.functions.columns import ColumnOrName
from stockflow.functions.numbers import safe_divide, total
from stockflow.operators.lookup import lookup
from stockflow.storage.workspace import materialize

# A SKU's influence saturates at about this many units a month, so one best seller cannot dominate its category.
_FULL_WEIGHT_UNITS = 20.0
# Pseudo-count in units that shrinks each month's index towards 1, which keeps small categories nearly flat.
_PRIOR_UNITS = 20.0


def with_seasons(
    monthly: DataFrame, catalog: DataFrame, units: str, exposure: Column
) -> DataFrame:
    """Add ``season``, the seasonal index of the row's month, and ``seasons``, a map of calendar month to index.

    ``monthly`` has one row per ``sku`` and ``month``, with the ``units`` sold during ``exposure``: 1 for a whole
    month, or the number of days the SKU was available. SKUs without a category share one set of indices.
    """
    categorized = monthly.join(catalog.select("sku", "category"), "sku", "left").fillna(
        "", ["category"]
    )
    sku_window = Window.partitionBy("sku")
    history = materialize(
        categorized.withColumns(
            {
                "_if_flat": exposure
                * safe_divide(
                    F.sum(units).over(sku_window), F.sum(exposure).over(sku_window)
                ),
                "_say": 1 / (1 + avg(units).over(sku_window) / _FULL_WEIGHT_UNITS),
            }
        ),
        "history",
    )
    observed, expected = (
        total(col("_say") * col(name)) + _PRIOR_UNITS for name in (units, "_if_flat")
    )
    seasonal_indices = (
        history.groupBy("category", F.month("month").alias("calendar_month"))
        .agg((observed / expected).alias("index"))
        .groupBy("category")
        .agg(
            map_from_entries(collect_list(struct("calendar_month", "index"))).alias(
                "seasons"
            )
        )
    )
    return (
        lookup(history, materialize(seasonal_indices, "seasons"), "category", ["sku"])
        .withColumn("season", seasonal_index_of("month"))
        .drop("_if_flat", "_say")
    )


def seasonal_index_of(month: ColumnOrName) -> Column:
    """Look up a month's index in the row's ``seasons`` map, defaulting to 1 for an unseen calendar month."""
    return coalesce(try_element_at("seasons", F.month(month)), lit(1.0))


def trailing_level(units: str, months: int) -> Column:
    """Return a SKU's seasonally adjusted average monthly units over its last ``months`` rows."""
    trailing_window = (
        Window.partitionBy("sku")
        .orderBy("month")
        .rowsBetween(1 - months, Window.currentRow)
    )
    return F.sum(units).over(trailing_window) / F.sum("season").over(trailing_window)
