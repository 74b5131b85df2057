"""Historical metrics and projections of book stock per SKU."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    greatest,
    lag,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from stockflow.functions.dates import month_of, within_days
from stockflow.functions.numbers import clip_at_zero, null_to_zero, safe_divide, total
from stockflow.inventory.ledger import (
    net_change,
    split_by_period,
    stock_ledger,
    stock_levels,
)
from stockflow.operators.series import running_total
from stockflow.periods import complete_months, first_of_month
from stockflow.purchasing.plan import get_incoming_orders


def stock_cover(
    receipts: DataFrame, lines: DataFrame, as_of: date, demand_months: int = 3
) -> DataFrame:
    """Return each SKU's last sale date and months of cover at the average demand of the latest complete months."""
    in_demand_window = within_days("day", *complete_months(as_of, demand_months))
    cover_months = when(col("stock") <= 0, 0.0).otherwise(
        safe_divide("stock", "monthly_demand")
    )
    return (
        stock_ledger(receipts, lines, as_of)
        .groupBy("sku")
        .agg(
            net_change().alias("stock"),
            (total("shipped", where=in_demand_window) / demand_months).alias(
                "monthly_demand"
            ),
            F.max(when(col("shipped") > 0, col("day"))).alias("last_sold_on"),
        )
        .select(
            "sku",
            "stock",
            "monthly_demand",
            cover_months.alias("cover_months"),
            "last_sold_on",
            datediff(lit(as_of), "last_sold_on").alias("idle_days"),
        )
    )


def out_of_stock_spells(
    receipts: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Return each run of consecutive days on which a SKU's end-of-day book stock was 0 or less."""
    in_stock = col("stock") > 0
    return (
        stock_levels(stock_ledger(receipts, lines, as_of), as_of)
        # Gaps and islands: intervals in the same stockout share a running count of in-stock intervals.
        .withColumn("spell", running_total(in_stock.cast("int"), ["sku"], "day"))
        .filter(~in_stock)
        .groupBy("sku", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("until").alias("last_day"),
            F.min("stock").alias("lowest_stock"),
        )
        .select(
            "sku",
            "first_day",
            "last_day",
            (datediff("last_day", "first_day") + 1).alias("n_days"),
            "lowest_stock",
            (col("last_day") == as_of).alias("ongoing"),
        )
    )


def quarterly_turnover(receipts: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Return units shipped divided by mean end-of-day stock per SKU and quarter, treating negative stock as 0."""
    unit_days = clip_at_zero("stock") * col("n_days")
    return (
        split_by_period(
            stock_levels(stock_ledger(receipts, lines, as_of), as_of), "quarter"
        )
        .groupBy("sku", "quarter")
        .agg(
            F.sum("n_days").cast("int").alias("n_days"),
            (F.sum(unit_days) / F.sum("n_days")).alias("avg_stock"),
            F.sum("shipped").alias("shipped"),
        )
        .withColumn("turnover", safe_divide("shipped", "avg_stock"))
    )


def planned_arrivals(revisions: DataFrame, as_of: date) -> DataFrame:
    """Return an ``arrivals`` map of future month to units due per SKU. Units still due this month count in the next."""
    arrival_month = greatest(month_of("due_on"), lit(first_of_month(as_of, 1)))
    return (
        get_incoming_orders(revisions, as_of)
        .groupBy("sku", arrival_month.alias("month"))
        .agg(total("qty").alias("qty"))
        .groupBy("sku")
        .agg(map_from_entries(collect_list(struct("month", "qty"))).alias("arrivals"))
    )


def with_lost_sales_balance(months: DataFrame, inflow: str) -> DataFrame:
    """Roll each SKU's ``stock`` forward by monthly ``inflow`` and ``demand``, treating unmet demand as lost sales.

    Adds ``opening``, ``closing`` and ``shortfall``. No recursion is needed: cumulative lost sales equal the largest
    deficit so far in a running balance that is allowed to go negative.
    """
    sku_window = Window.partitionBy("sku").orderBy("month")
    unclipped_balance = col("stock") + running_total(
        col(inflow) - col("demand"), ["sku"], "month"
    )
    return (
        months.withColumn("_unbounded", unclipped_balance)
        .withColumn("_lost", clip_at_zero(-F.min("_unbounded").over(sku_window)))
        .withColumn("closing", col("_unbounded") + col("_lost"))
        .withColumns(
            {
                "opening": coalesce(lag("closing").over(sku_window), "stock"),
                "shortfall": col("_lost") - null_to_zero(lag("_lost").over(sku_window)),
            }
        )
        .drop("_unbounded", "_lost")
    )


def projected_stock(
    receipts: DataFrame,
    lines: DataFrame,
    revisions: DataFrame,
    as_of: date,
    horizon: int = 6,
    demand_months: int = 3,
) -> DataFrame:
    """Project monthly stock per SKU, assuming planned orders arrive and demand stays at its recent average."""
    recent_demand = total(
        "shipped", where=within_days("day", *complete_months(as_of, demand_months))
    )
    future_months = [first_of_month(as_of, offset) for offset in range(1, horizon + 1)]
    return (
        stock_ledger(receipts, lines, as_of)
        .groupBy("sku")
        .agg(
            clip_at_zero(net_change()).alias("stock"),
            clip_at_zero(ceil(recent_demand / demand_months)).alias("demand"),
        )
        .join(planned_arrivals(revisions, as_of), "sku", "left")
        .withColumn("month", explode(lit(future_months)))
        .withColumn("planned", null_to_zero(try_element_at("arrivals", "month")))
        .transform(with_lost_sales_balance, "planned")
        .select("sku", "month", "opening", "planned", "demand", "closing", "shortfall")
    )
