"""Attribute returns to their original sales. Net sales hide returns and book them in the month of the return."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, datediff, least, posexplode, when

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.functions.columns import known
from stockflow.functions.dates import month_of
from stockflow.functions.numbers import safe_divide, total
from stockflow.operators.rows import once
from stockflow.sources.movements import normalize_and_filter_channels, shipped


def compute_returns_by_sale_month(
    lines: DataFrame, as_of: date, policy: ChannelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute units sold, units returned and days to return per SKU, allowed channel and month of sale.

    A purchase groups an order's lines for one SKU and channel, and is dated by its first shipment. Returned units are
    capped at the purchased quantity. ``days_to_return`` is the mean time to a purchase's first return.

    Lines without an order and returns in excess of the purchase are reported as ``untraced`` units, so totals reconcile
    with the source. The former count in their own month, and the latter in the month of the purchase's first return.
    """
    shipments = normalize_and_filter_channels(shipped(lines, through=as_of), policy)
    is_sale = col("qty") > 0
    is_return = col("qty") < 0
    has_order = known("order_id")
    purchases = (
        once(shipments, "line_id", "order_id", "sku", "channel", "day", "qty")
        .groupBy("order_id", "sku", "channel", when(~has_order, month_of("day")))
        .agg(
            total("qty", where=is_sale & has_order).alias("sold"),
            total("qty", where=is_sale & ~has_order).alias("untraced_sold"),
            (-total("qty", where=is_return)).alias("returned"),
            F.min(when(is_sale, col("day"))).alias("sold_on"),
            F.min(when(is_return, col("day"))).alias("returned_on"),
        )
    )
    excess_qty = col("returned") - col("sold")
    # Emit one row per purchase on its sale date, and another on its first return date if it has excess returns.
    entry_dates = array("sold_on", when(excess_qty > 0, col("returned_on")))
    is_sale_entry = col("entry") == 0
    sold_qty = total("sold", where=is_sale_entry)
    returned_qty = total(least("returned", "sold"), where=is_sale_entry)
    return (
        purchases.select("*", posexplode(entry_dates).alias("entry", "day"))
        .filter(known("day"))
        .groupBy("sku", "channel", month_of("day").alias("month"))
        .agg(
            sold_qty.alias("sold_qty"),
            returned_qty.alias("returned_qty"),
            safe_divide(returned_qty, sold_qty).alias("return_rate"),
            avg(
                when(is_sale_entry & has_order, datediff("returned_on", "sold_on"))
            ).alias("days_to_return"),
            total("untraced_sold", where=is_sale_entry).alias("untraced_sold_qty"),
            total(excess_qty, where=~is_sale_entry).alias("untraced_returned_qty"),
        )
    )
