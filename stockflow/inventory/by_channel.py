"""Stock per sales channel and in transit between channels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    last_day,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
)

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.functions.columns import known
from stockflow.functions.dates import month_of, months_apart, within_days
from stockflow.functions.numbers import (
    clip_at_zero,
    to_wide_decimal,
    null_to_zero,
    total,
)
from stockflow.inventory.ledger import CHANNEL_FLOWS, channel_ledger, net_channel_change
from stockflow.operators.series import fill_months, running_total
from stockflow.periods import first_of_month, last_month_end, trailing_days
from stockflow.sources.movements import get_valid_transfers


def roll_forward(
    receipts: DataFrame, shipment_lines: DataFrame, transfers: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly opening stock, inflows, outflows and closing stock per SKU and channel since the first movement."""
    group_keys = ["sku", "channel"]
    return (
        channel_ledger(receipts, shipment_lines, transfers, as_of)
        .groupBy(*group_keys, month_of("day").alias("month"))
        .agg(
            net_channel_change().alias("change"),
            *(total(flow).alias(flow) for flow in CHANNEL_FLOWS),
        )
        .withColumn("closing", running_total("change", group_keys, "month"))
        .transform(fill_months, group_keys, as_of, flows=["change", *CHANNEL_FLOWS])
        .select(
            *group_keys,
            "month",
            (col("closing") - col("change")).alias("opening"),
            *CHANNEL_FLOWS,
            "closing",
        )
    )


def rebalance(
    receipts: DataFrame,
    shipment_lines: DataFrame,
    transfers: DataFrame,
    as_of: date,
    policy: ChannelPolicy = DEFAULT_POLICY,
    demand_days: int = 90,
) -> DataFrame:
    """Allocate each SKU's stock across the allowed channels in proportion to their recent sales.

    Whole units are allocated by the largest remainder method with exact arithmetic, so ``move_qty`` sums to 0 per SKU.
    """
    is_recent_sale = (col("shipped") > 0) & within_days(
        "day", *trailing_days(as_of, demand_days)
    )
    position = try_element_at("positions", "channel")
    sku_window = Window.partitionBy("sku")
    numerator = to_wide_decimal("total_stock") * to_wide_decimal("demand")
    unallocated_qty = col("total_stock") - F.sum("share").over(sku_window)
    gets_extra_unit = (
        row_number().over(sku_window.orderBy(desc("remainder"), "channel"))
        <= unallocated_qty
    )
    return (
        channel_ledger(receipts, shipment_lines, transfers, as_of)
        .filter(col("channel").isin(*policy.allowed))
        .groupBy("sku", "channel")
        .agg(
            clip_at_zero(net_channel_change()).alias("stock"),
            total("shipped", where=is_recent_sale).alias("demand"),
        )
        .groupBy("sku")
        .agg(
            F.sum("stock").alias("total_stock"),
            F.sum("demand").alias("total_demand"),
            map_from_entries(
                collect_list(struct("channel", struct("stock", "demand")))
            ).alias("positions"),
        )
        .filter((col("total_stock") > 0) & (col("total_demand") > 0))
        .withColumn("channel", explode(lit(list(policy.allowed))))
        .withColumns(
            {
                "stock": null_to_zero(position["stock"]),
                "demand": null_to_zero(position["demand"]),
            }
        )
        .withColumns(
            {
                "share": call_function(
                    "div", numerator, to_wide_decimal("total_demand")
                ),
                "remainder": numerator % to_wide_decimal("total_demand"),
            }
        )
        .withColumn("target", col("share") + gets_extra_unit.cast("int"))
        .select(
            "sku",
            "channel",
            "stock",
            "demand",
            "target",
            (col("target") - col("stock")).alias("move_qty"),
        )
    )


def in_transit(transfers: DataFrame, as_of: date) -> DataFrame:
    """Summarize transfers in transit at the end of each complete month, per SKU and destination channel."""
    cutoff_date = last_month_end(as_of)
    # A transfer is in transit at every month end from its departure month up to, but excluding, its arrival month.
    n_month_ends = months_apart(
        "month", least("arrived_on", lit(first_of_month(cutoff_date, 1)))
    )
    return (
        get_valid_transfers(
            transfers.filter(known("channel", "to_channel")), through=cutoff_date
        )
        .withColumn("month_ends", n_month_ends)
        .filter(col("month_ends") > 0)
        .groupBy("sku", "to_channel", "month", "month_ends")
        .agg(
            count("*").alias("count"),
            F.sum("qty").alias("qty"),
            F.min("moved_on").alias("moved_on"),
        )
        .withColumn("step", explode(sequence(lit(0), col("month_ends") - 1)))
        .groupBy(
            last_day(add_months("month", "step")).alias("month_end"),
            "sku",
            "to_channel",
        )
        .agg(
            F.sum("count").alias("n_transfers"),
            F.sum("qty").alias("qty"),
            F.min("moved_on").alias("first_moved_on"),
        )
        .withColumn("oldest_days", datediff("month_end", "first_moved_on"))
        .drop("first_moved_on")
    )
