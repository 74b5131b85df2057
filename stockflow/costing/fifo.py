"""First in, first out (FIFO) costing.

Each receipt is a range of cumulative quantity in its SKU's FIFO queue. Working with ranges avoids exploding to one row
per unit or joining receipts to individual shipment lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    datediff,
    desc,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from stockflow.functions.columns import known
from stockflow.functions.numbers import money_total, total
from stockflow.inventory.ledger import net_change, stock_ledger
from stockflow.operators.lookup import lookup
from stockflow.operators.ordering import with_key_total_before
from stockflow.operators.rows import once, union_by_name
from stockflow.operators.series import running_total
from stockflow.sources.movements import received, shipped
from stockflow.storage.workspace import materialize

# Inclusive upper bound of each age band, in days. The oldest band is open-ended.
AGE_LIMITS = (90, 180, 365)


def cost_of_sales(
    receipts: DataFrame, shipment_lines: DataFrame, as_of: date
) -> DataFrame:
    """Compute FIFO cost of sales per SKU and month, matching the n-th unit shipped to the n-th unit received.

    Returns are ignored. A unit is uncosted if it has no matching receipt or the receipt's cost is null. Each month's
    sales also form one cumulative range, so a receipt is only checked for overlap with its SKU's few monthly rows.
    """
    sales = once(
        shipped(shipment_lines, through=as_of).filter(col("qty") > 0),
        "line_id",
        "sku",
        "month",
        "qty",
    )
    monthly_sales = materialize(
        sales.groupBy("sku", "month")
        .agg(F.sum("qty").alias("qty"))
        .withColumn("sold_before", running_total("qty", ["sku"], "month") - col("qty")),
        "monthly-sales",
    )
    overlap_start = greatest("received_before", "sold_before")
    overlap_end = least(
        col("received_before") + col("units"), col("sold_before") + col("qty")
    )
    cost_allocations = (
        _get_receipt_lots(receipts, as_of)
        .transform(
            with_key_total_before,
            "sku",
            [asc("day"), asc("receipt_id")],
            "units",
            "received_before",
        )
        .filter(known("unit_cost"))
        .transform(lookup, monthly_sales, "sku", ["receipt_id"])
        .filter(known("month") & (overlap_start < overlap_end))
        .select(
            "sku", "month", "unit_cost", (overlap_end - overlap_start).alias("costed")
        )
    )
    return (
        union_by_name(monthly_sales, cost_allocations)
        .groupBy("sku", "month")
        .agg(
            F.sum("qty").alias("qty"),
            money_total(col("costed") * col("unit_cost")).alias("cost"),
            (F.sum("qty") - total("costed")).alias("uncosted_qty"),
        )
    )


def stock_by_age(
    receipts: DataFrame,
    shipment_lines: DataFrame,
    as_of: date,
    limits: Sequence[int] = AGE_LIMITS,
) -> DataFrame:
    """Compute book stock and its value per SKU and age band, allocating stock to the most recent receipts.

    Book stock is receipts minus shipments, so returns can push it above total receipts. The excess is reported in the
    ``unknown`` band.
    """
    # A leading sentinel row starts the running balance at -stock, which receipts offset, newest first. A trailing
    # sentinel row with no date absorbs any remainder.
    sentinel_rows = array(
        struct(lit(-1).alias("place"), (-col("stock")).alias("units")),
        struct(lit(1).alias("place"), col("stock").alias("units")),
    )
    stock = (
        stock_ledger(receipts, shipment_lines, as_of)
        .groupBy("sku")
        .agg(net_change().alias("stock"))
    )
    lots = union_by_name(
        stock.filter(col("stock") > 0).select("sku", inline(sentinel_rows)),
        _get_receipt_lots(receipts, as_of).withColumn("place", lit(0)),
    )
    return (
        with_key_total_before(
            lots,
            "sku",
            [asc("place"), desc("day"), desc("receipt_id")],
            "units",
            "balance",
        )
        .filter(col("balance") < 0)
        .withColumn("held", least("units", -col("balance")))
        .groupBy(
            "sku", _age_band(datediff(lit(as_of), "day"), limits).alias("age_band")
        )
        .agg(
            F.sum("held").alias("qty"),
            money_total(col("held") * col("unit_cost")).alias("stock_value"),
            total("held", where=col("unit_cost").isNull()).alias("uncosted_qty"),
        )
    )


def _get_receipt_lots(receipts: DataFrame, as_of: date) -> DataFrame:
    positive_receipts = received(receipts, through=as_of).filter(col("qty") > 0)
    return positive_receipts.select(
        "sku", "day", "receipt_id", col("qty").alias("units"), "unit_cost"
    ).distinct()


def _age_band(age_days: Column, limits: Sequence[int]) -> Column:
    band = when(age_days.isNull(), "unknown")
    for lower, upper in zip([0, *(limit + 1 for limit in limits)], limits):
        band = band.when(age_days <= upper, f"{lower}-{upper}")
    return band.otherwise(f"{limits[-1] + 1}+")
