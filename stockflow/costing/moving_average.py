"""Value end-of-month stock at a moving average cost."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    lit,
    struct,
    when,
)

from stockflow.functions.columns import known
from stockflow.functions.numbers import clip_at_zero, total
from stockflow.inventory.ledger import net_change
from stockflow.operators.rows import once, union_by_name
from stockflow.operators.series import fill_months
from stockflow.sources.movements import received, shipped


def average_cost(
    receipts: DataFrame, shipment_lines: DataFrame, as_of: date
) -> DataFrame:
    """Compute stock, ``avg_cost`` and ``stock_value`` per SKU for every month since its first movement.

    The cost is the weighted average of the month's purchases and its opening stock at the previous average cost. This
    recurrence is folded over an array with one entry per purchase month, so the array stays small.
    """
    is_purchase = (col("received") > 0) & known("unit_cost")
    inbound = received(receipts, through=as_of).withColumnRenamed("qty", "received")
    outbound = shipped(shipment_lines, through=as_of).withColumnRenamed(
        "qty", "shipped"
    )
    running_window = (
        Window.partitionBy("sku")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    opening_stock = clip_at_zero(col("stock") - col("change"))
    purchase = when(
        col("units") > 0, struct(opening_stock.alias("held"), "units", "value")
    )
    return (
        union_by_name(
            once(inbound, "receipt_id", "sku", "month", "received", "unit_cost"),
            once(outbound, "line_id", "sku", "month", "shipped"),
        )
        .groupBy("sku", "month")
        .agg(
            net_change().alias("change"),
            total("received", where=is_purchase).alias("units"),
            total(col("received") * col("unit_cost"), where=is_purchase)
            .cast("double")
            .alias("value"),
        )
        .withColumn("stock", F.sum("change").over(running_window))
        .withColumn("purchases", collect_list(purchase).over(running_window))
        .select(
            "sku",
            "month",
            "stock",
            aggregate(
                "purchases", lit(None).cast("double"), _update_average_cost
            ).alias("avg_cost"),
        )
        .transform(fill_months, ["sku"], as_of)
        .withColumn("stock_value", clip_at_zero("stock") * col("avg_cost"))
    )


def _update_average_cost(cost: Column, purchase: Column) -> Column:
    """Return the average cost after a month's purchases. Opening stock with no previous cost is excluded."""
    weighted_avg = (purchase["held"] * cost + purchase["value"]) / (
        purchase["held"] + purchase["units"]
    )
    return coalesce(weighted_avg, purchase["value"] / purchase["units"])
