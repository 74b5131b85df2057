"""Estimate the sales lost to stock-outs from each SKU's in-stock sales rate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from stockflow.functions.columns import known
from stockflow.functions.numbers import (
    MONEY,
    clip_at_zero,
    null_to_zero,
    safe_divide,
    total,
)
from stockflow.inventory.ledger import split_by_period, stock_ledger, stock_levels
from stockflow.models.seasons import with_seasons

# Months on either side of the current month used to estimate its sales rate.
_NEARBY_MONTHS = 6
# Weight in days of the prior, the SKU's all-time sales rate, which dominates in the middle of a long stock-out.
_PRIOR_DAYS = 30.0


def lost_sales(
    receipts: DataFrame, lines: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per SKU and month with stock-out days, from launch and, for a replaced SKU, until its last sale.

    A day is in stock if the opening stock plus that day's receipts is above 0; using the closing stock would count
    the sale of the last unit as an out-of-stock sale. ``daily_demand`` is estimated from in-stock days only, adjusted
    for category seasonality, and is null for a SKU that was never in stock. ``lost_qty`` is that demand over the
    stock-out days minus ``sold_while_out``, and ``lost_revenue`` values it at the list price. Both are null when
    ``daily_demand`` is null.
    """
    sku_window = Window.partitionBy("sku")
    rolling_window = sku_window.orderBy("month").rowsBetween(
        -_NEARBY_MONTHS, _NEARBY_MONTHS
    )
    adjusted_days = col("days_in_stock") * col("season")
    all_time_rate = safe_divide(
        F.sum("sold_in_stock").over(sku_window), F.sum(adjusted_days).over(sku_window)
    )
    sales_rate = (
        F.sum("sold_in_stock").over(rolling_window) + _PRIOR_DAYS * all_time_rate
    ) / (F.sum(adjusted_days).over(rolling_window) + _PRIOR_DAYS)
    lost_qty = clip_at_zero(
        col("daily_demand") * col("days_out") - col("sold_while_out")
    )
    return (
        _compute_monthly_availability(receipts, lines, catalog, as_of)
        .transform(with_seasons, catalog, "sold_in_stock", col("days_in_stock"))
        .withColumn("daily_demand", F.round(sales_rate * col("season"), 6))
        .filter(col("days_out") > 0)
        .withColumn("lost_qty", when(known("daily_demand"), lost_qty))
        .select(
            "sku",
            "month",
            "days_in_stock",
            "days_out",
            "sold_in_stock",
            "sold_while_out",
            "daily_demand",
            "lost_qty",
            (col("lost_qty") * col("list_price")).cast(MONEY).alias("lost_revenue"),
        )
    )


def _compute_monthly_availability(
    receipts: DataFrame, lines: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Count in-stock and out-of-stock days, and the units sold on each, per SKU and month."""
    is_launched = coalesce(col("day") >= col("launched_on"), lit(True))
    last_sale_date = F.max(when(col("sold") > 0, col("day"))).over(
        Window.partitionBy("sku")
    )
    active_intervals = (
        stock_levels(stock_ledger(receipts, lines, as_of), as_of)
        .join(
            catalog.select("sku", "launched_on", "replaced_by", "list_price"),
            "sku",
            "left",
        )
        .withColumns(
            {
                "day": greatest("day", "launched_on"),
                "until": least("until", when(known("replaced_by"), last_sale_date)),
                **{
                    measure: null_to_zero(when(is_launched, col(measure)))
                    for measure in ("shipped", "sold")
                },
            }
        )
        .filter(col("day") <= col("until"))
    )
    first_day_in_stock = col("stock") + col("shipped") > 0
    days_in_stock = first_day_in_stock.cast("int") + null_to_zero(
        when(col("stock") > 0, col("n_days") - 1)
    )
    return (
        split_by_period(active_intervals, "month")
        .groupBy("sku", "list_price", "month")
        .agg(
            F.sum(days_in_stock).cast("int").alias("days_in_stock"),
            F.sum(col("n_days") - days_in_stock).cast("int").alias("days_out"),
            total("sold", where=first_day_in_stock).alias("sold_in_stock"),
            total("sold", where=~first_day_in_stock).alias("sold_while_out"),
        )
    )
