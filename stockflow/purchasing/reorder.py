"""Compute reorder points with safety stock, and current order quantities rounded up to whole packs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, sqrt, when

from stockflow.functions.dates import within_days
from stockflow.functions.numbers import (
    clip_at_zero,
    to_wide_decimal,
    null_to_zero,
    total,
)
from stockflow.inventory.ledger import net_change, stock_ledger
from stockflow.periods import trailing_days
from stockflow.purchasing.plan import get_incoming_orders

# Standard deviations of safety stock; 1.65 covers demand in about 95% of lead times.
SAFETY_FACTOR = 1.65


def pack_size() -> Column:
    """Return the catalog's order multiple, defaulting to 1 if it is null or not positive."""
    return greatest("pack_size", lit(1))


def packs_to_cover(units: Column) -> Column:
    """Return the fewest whole packs that cover ``units``, rounding first so floating-point error cannot add a pack."""
    return clip_at_zero(ceil(F.round(units / pack_size(), 9)))


def compute_reorder_quantities(
    catalog: DataFrame,
    receipts: DataFrame,
    lines: DataFrame,
    revisions: DataFrame,
    as_of: date,
    demand_days: int = 90,
    safety_factor: float = SAFETY_FACTOR,
) -> DataFrame:
    """Return the quantity that raises stock plus open orders to the reorder point, per catalog SKU with a lead time.

    The reorder point is mean lead-time demand plus safety stock, both estimated from daily net units shipped over
    the last ``demand_days`` days. Days without shipments contribute zero to the sums, so no gap filling is needed.
    """
    recent_day = when(
        within_days("day", *trailing_days(as_of, demand_days)), col("day")
    )
    is_recent = col("recent_day").isNotNull()
    sku_stats = (
        stock_ledger(receipts, lines, as_of)
        .groupBy("sku", recent_day.alias("recent_day"))
        .agg(net_change().alias("change"), total("shipped").alias("shipped"))
        .groupBy("sku")
        .agg(
            F.sum("change").alias("stock"),
            total("shipped", where=is_recent).alias("units"),
            total(
                to_wide_decimal("shipped") * to_wide_decimal("shipped"), where=is_recent
            ).alias("squares"),
        )
    )
    on_order = (
        get_incoming_orders(revisions, as_of)
        .groupBy("sku")
        .agg(F.sum("qty").alias("on_order"))
    )
    variance_numerator = null_to_zero(
        col("squares") * demand_days
        - to_wide_decimal("units") * to_wide_decimal("units")
    ).cast("double")
    variance = variance_numerator / (demand_days * (demand_days - 1))
    lead_time_demand = clip_at_zero("units") / demand_days * col("lead_days")
    shortfall = col("reorder_point") - col("stock") - col("on_order")
    return (
        catalog.filter(col("lead_days") > 0)
        .join(sku_stats, "sku", "left")
        .join(on_order, "sku", "left")
        .withColumns(
            {
                "stock": null_to_zero("stock"),
                "on_order": null_to_zero("on_order"),
                "reorder_point": lead_time_demand
                + safety_factor * sqrt(variance * col("lead_days")),
            }
        )
        .select(
            "sku",
            "stock",
            "on_order",
            "reorder_point",
            (packs_to_cover(shortfall) * pack_size()).alias("order_qty"),
        )
    )
