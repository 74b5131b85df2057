"""Gross margin, with each shipment line costed at its SKU's last purchase price as of the ship date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, last, max_by, trunc

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.functions.columns import known
from stockflow.functions.numbers import MONEY, money_total, total
from stockflow.operators.rows import once, union_by_name
from stockflow.sources.movements import normalize_and_filter_channels, received, shipped


def gross_margin(
    shipment_lines: DataFrame,
    receipts: DataFrame,
    catalog: DataFrame,
    as_of: date,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute sales value, cost and margin per category, allowed channel and month.

    Sales before a SKU's first priced receipt fall back to its standard cost. If that is also missing, the cost is 0 and
    the line is counted in ``n_uncosted``. The as-of join unions daily sales with daily prices and forward-fills the
    price in a single window pass per SKU.
    """
    sales = normalize_and_filter_channels(
        shipped(shipment_lines, through=as_of).filter(known("unit_price")), policy
    )
    daily_sales = (
        once(sales, "line_id", "sku", "channel", "day", "qty", "unit_price")
        .groupBy("sku", "channel", "day")
        .agg(
            F.sum("qty").alias("qty"),
            F.sum(col("qty") * col("unit_price")).alias("value"),
            count("*").alias("n_lines"),
        )
    )
    daily_prices = (
        received(receipts, through=as_of)
        .filter((col("qty") > 0) & known("unit_cost"))
        .groupBy("sku", "day")
        .agg(max_by("unit_cost", "receipt_id").alias("price_paid"))
    )
    # Price rows have a null channel, so they sort before sales on the same day.
    running_window = (
        Window.partitionBy("sku")
        .orderBy("day", "channel")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    unit_cost = coalesce("price_paid", "standard_cost")
    sales_value = money_total("value")
    cost = money_total(col("qty") * unit_cost)
    return (
        union_by_name(daily_sales, daily_prices)
        .withColumn(
            "price_paid", last("price_paid", ignorenulls=True).over(running_window)
        )
        .filter(known("channel"))
        .join(catalog.select("sku", "category", "standard_cost"), "sku", "left")
        .groupBy("category", "channel", trunc("day", "month").alias("month"))
        .agg(
            sales_value.alias("sales_value"),
            cost.alias("cost"),
            (sales_value - cost).cast(MONEY).alias("margin"),
            total("n_lines", where=unit_cost.isNull()).alias("n_uncosted"),
        )
    )
