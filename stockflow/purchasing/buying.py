"""Plan upcoming purchases across all SKUs to minimize lost margin within monthly budgets.

Each order covers demand from its due date until the next month's order is due, so a SKU's planning horizon depends on
its lead time. This module computes the packs required per order, and ``funding`` allocates the budgets among them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    col,
    collect_list,
    date_add,
    datediff,
    dayofmonth,
    explode,
    floor,
    greatest,
    lag,
    last_day,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from stockflow.functions.columns import known
from stockflow.functions.dates import month_of, months_apart
from stockflow.functions.numbers import (
    MONEY,
    clip_at_zero,
    money_total,
    null_to_zero,
    total,
)
from stockflow.inventory.ledger import net_change, stock_ledger
from stockflow.models.demand import forecast_demand
from stockflow.operators.rows import union_by_name
from stockflow.periods import first_of_month
from stockflow.purchasing.funding import allocate_budgets
from stockflow.purchasing.plan import get_incoming_orders
from stockflow.purchasing.reorder import SAFETY_FACTOR, pack_size, packs_to_cover


def build_purchase_plan(
    catalog: DataFrame,
    receipts: DataFrame,
    lines: DataFrame,
    revisions: DataFrame,
    as_of: date,
    budgets: Mapping[date, Decimal],
) -> DataFrame:
    """Return the orders to place per SKU on the first day of each month in ``budgets``. Months must be consecutive.

    Net requirements are forecast demand plus safety stock, minus on-hand stock and open orders. Margin is list price
    minus standard cost. SKUs that are superseded, or have no margin or lead time, are excluded.
    """
    months = sorted(budgets)
    sorted_forecasts = sort_array(collect_list(struct("month", "forecast", "variance")))
    outlook = (
        forecast_demand(
            lines,
            catalog,
            as_of,
            [first_of_month(months[0], offset) for offset in range(12)],
        )
        .groupBy("sku")
        .agg(
            sorted_forecasts["forecast"].alias("forecasts"),
            sorted_forecasts["variance"].alias("variances"),
        )
        .join(
            stock_ledger(receipts, lines, as_of)
            .groupBy("sku")
            .agg(net_change().alias("stock")),
            "sku",
            "left",
        )
    )
    return allocate_budgets(
        wanted_packs(outlook, get_incoming_orders(revisions, as_of), catalog, months),
        budgets,
    )


def get_monthly_budgets(
    budget_entries: DataFrame, months: Sequence[date]
) -> dict[date, Decimal]:
    """Return each month's total budget across all buyers, net of cuts and clipped at zero."""
    monthly_entries = budget_entries.withColumn("month", month_of("month")).filter(
        col("month").isin(*months)
    )
    totals_by_month = dict(
        monthly_entries.groupBy("month").agg(money_total("amount")).collect()
    )
    return {
        month: max(totals_by_month.get(month, Decimal(0)), Decimal(0))
        for month in months
    }


def wanted_packs(
    outlook: DataFrame,
    incoming_orders: DataFrame,
    catalog: DataFrame,
    order_months: Sequence[date],
    safety_factor: float = SAFETY_FACTOR,
) -> DataFrame:
    """Return the packs required to avoid a stockout, per SKU and latest order month (``order_by``).

    ``outlook`` holds each SKU's opening ``stock``, plus ``forecasts`` and ``variances`` for the twelve months starting
    at the first order month. Later years repeat these values. ``incoming_orders`` holds ``qty`` and ``due_on``.

    Each requirement spans ``next_pack`` (inclusive) to ``end_pack`` (exclusive). ``gap`` is the expected demand that
    only new orders can fulfill, and ``spread`` is its standard deviation.
    """
    start = order_months[0]
    end = first_of_month(order_months[-1], 1)
    has_valid_lead_time = col("lead_days").between(0, (date.max - end).days)
    has_margin = (col("standard_cost") > 0) & (col("list_price") > col("standard_cost"))
    eligible_skus = catalog.filter(
        has_valid_lead_time & has_margin & col("replaced_by").isNull()
    )

    # Stock is lowest just before a delivery, so only the due dates of open and new orders need to be evaluated.
    new_orders = eligible_skus.select(
        "sku", "lead_days", explode(lit([*order_months, end])).alias("ordered_on")
    ).select("sku", "ordered_on", date_add("ordered_on", col("lead_days")).alias("day"))
    open_orders = incoming_orders.select(
        "sku", "qty", greatest("due_on", lit(start)).alias("day")
    )
    arrivals = union_by_name(new_orders, open_orders).groupBy("sku", "day")
    arrivals = arrivals.agg(
        total("qty").alias("qty"), F.max("ordered_on").alias("ordered_on")
    )

    sku_window = Window.partitionBy("sku")
    running_window = sku_window.orderBy("day")
    supply = clip_at_zero("stock") + F.sum("qty").over(running_window) - col("qty")
    within_lead_time = datediff("day", lit(start)) <= col("lead_days")
    unavoidable_shortfall = clip_at_zero(
        F.max(when(within_lead_time, col("deficit"))).over(running_window)
    )
    required_packs = packs_to_cover(
        F.round(col("gap") + safety_factor * col("spread"), 6)
    )
    return (
        arrivals.join(eligible_skus, "sku")
        .join(outlook, "sku")
        .withColumn("deficit", _prorated_total("forecasts", start) - supply)
        .withColumn(
            "gap",
            F.max(when(~within_lead_time, col("deficit"))).over(running_window)
            - unavoidable_shortfall,
        )
        .filter(known("ordered_on") & ~within_lead_time)
        .withColumn("spread", sqrt(_prorated_total("variances", start)))
        .withColumn("end_pack", F.max(required_packs).over(running_window))
        .select(
            "sku",
            add_months("ordered_on", -1).alias("order_by"),
            null_to_zero(lag("end_pack").over(running_window)).alias("next_pack"),
            "end_pack",
            F.max("gap").over(sku_window).alias("gap"),
            F.max("spread").over(sku_window).alias("spread"),
            pack_size().alias("pack_size"),
            (pack_size() * col("standard_cost")).cast(MONEY).alias("pack_cost"),
            (col("list_price") - col("standard_cost")).cast(MONEY).alias("unit_margin"),
            "lead_days",
        )
        .filter(col("next_pack") < col("end_pack"))
    )


def _prorated_total(array_column: str, start: date) -> Column:
    """Sum a repeating 12-month array from ``start`` to ``day`` (exclusive), prorating the last month by day."""
    months = months_apart(lit(start), "day")

    def prefix_sum(count: Column | int) -> Column:
        return aggregate(
            F.slice(array_column, 1, count), lit(0.0), lambda acc, x: acc + x
        )

    month_fraction = (dayofmonth("day") - 1) / dayofmonth(last_day("day"))
    return (
        floor(months / 12) * prefix_sum(12)
        + prefix_sum(months % 12)
        + col(array_column)[months % 12] * month_fraction
    )
