"""The stock ledger: deduplicated receipts, shipments and transfers in a common schema.

Book stock is units received minus units shipped, using signed quantities. There is no opening balance, and book stock
may be negative because goods can ship before their receipt is booked.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from stockflow.functions.channels import RECEIVING_CHANNEL, channel_key
from stockflow.functions.dates import months_apart
from stockflow.functions.numbers import total
from stockflow.operators.rows import once, union_by_name
from stockflow.operators.series import running_total
from stockflow.operators.spread import spread
from stockflow.sources.movements import get_valid_transfers, received, shipped

CHANNEL_FLOWS = ("received", "moved_in", "moved_out", "shipped")


def stock_ledger(
    receipts: DataFrame, lines: DataFrame, through: date | None
) -> DataFrame:
    """Return movements across all channels: ``sku``, ``day`` and ``received`` or ``shipped`` (the other is null)."""
    return union_by_name(
        once(
            received(receipts, through=through),
            "receipt_id",
            "sku",
            "day",
            col("qty").alias("received"),
        ),
        once(
            shipped(lines, through=through),
            "line_id",
            "sku",
            "day",
            col("qty").alias("shipped"),
        ),
    )


def net_change() -> Column:
    """Return an aggregate expression for the net change in book stock over ``stock_ledger`` rows."""
    return total("received") - total("shipped")


def stock_levels(ledger: DataFrame, as_of: date) -> DataFrame:
    """Return each SKU's end-of-day ``stock`` as intervals from a ``day`` with movements through ``until``.

    The intervals cover every day from the SKU's first movement through ``as_of``; days without movements get no row.
    ``shipped`` is the net quantity and ``sold`` the quantity before returns, both for the interval's first day.
    """
    next_movement_day = lead("day").over(Window.partitionBy("sku").orderBy("day"))
    return (
        ledger.groupBy("sku", "day")
        .agg(
            net_change().alias("change"),
            total("shipped").alias("shipped"),
            total("shipped", where=col("shipped") > 0).alias("sold"),
        )
        .select(
            "sku",
            "day",
            coalesce(date_sub(next_movement_day, 1), lit(as_of)).alias("until"),
            running_total("change", ["sku"], "day").alias("stock"),
            "shipped",
            "sold",
        )
    )


def split_by_period(levels: DataFrame, period: str) -> DataFrame:
    """Split the ``stock_levels`` intervals at ``month`` or ``quarter`` boundaries.

    Adds the period's start date in a column named by ``period``, and ``n_days``, the interval's days in that period.
    ``shipped`` and ``sold`` are attributed to the period that contains the interval's first day.
    """
    months_per_period = {"month": 1, "quarter": 3}[period]
    month_offsets = sequence(
        lit(0), months_apart(period, "until"), lit(months_per_period)
    )
    first_day = greatest("day", period)
    last_day = least("until", date_sub(add_months(period, months_per_period), 1))
    flows = {
        flow: when(col("_step") == 0, col(flow)).otherwise(0)
        for flow in ("shipped", "sold")
    }
    return (
        levels.withColumn(period, trunc("day", period))
        .withColumn("_step", explode(month_offsets))
        .withColumn(period, add_months(period, "_step"))
        .withColumns({"n_days": datediff(last_day, first_day) + 1, **flows})
        .drop("_step")
    )


def transfer_legs(transfers: DataFrame, through: date | None) -> DataFrame:
    """Explode each transfer into a source ``moved_out`` row and a destination ``moved_in`` row, dated at dispatch."""
    null_qty = lit(None).cast("int")
    legs = array(
        struct("channel", null_qty.alias("moved_in"), col("qty").alias("moved_out")),
        struct(
            col("to_channel").alias("channel"),
            col("qty").alias("moved_in"),
            null_qty.alias("moved_out"),
        ),
    )
    return get_valid_transfers(transfers, through=through).select(
        "sku", "day", inline(legs)
    )


def channel_ledger(
    receipts: DataFrame, lines: DataFrame, transfers: DataFrame, through: date | None
) -> DataFrame:
    """Return movements as ``sku``, normalized ``channel``, ``day`` and one of ``CHANNEL_FLOWS`` (the rest are null)."""
    inbound = once(
        received(receipts, through=through),
        "receipt_id",
        "sku",
        "day",
        col("qty").alias("received"),
    )
    outbound = shipped(lines, through=through).withColumn("channel", channel_key())
    return union_by_name(
        inbound.withColumn("channel", lit(RECEIVING_CHANNEL)),
        once(outbound, "line_id", "sku", "channel", "day", col("qty").alias("shipped")),
        transfer_legs(spread(transfers, ["transfer_id"]), through),
    )


def net_channel_change() -> Column:
    """Return an aggregate expression for the net change in a channel's stock over ``channel_ledger`` rows."""
    units = {flow: coalesce(col(flow).cast("bigint"), lit(0)) for flow in CHANNEL_FLOWS}
    return total(
        units["received"] + units["moved_in"] - units["moved_out"] - units["shipped"]
    )
