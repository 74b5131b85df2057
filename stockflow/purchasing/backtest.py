"""Backtest order-up-to policies on historical demand to compare fill rates and inventory levels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    explode,
    get,
    least,
    lit,
    sequence,
    struct,
)

from stockflow.functions.dates import months_apart
from stockflow.functions.numbers import clip_at_zero, null_to_zero, safe_divide, total
from stockflow.models.demand import monthly_demand
from stockflow.periods import complete_months
from stockflow.purchasing.reorder import pack_size

_LOOKBACK_MONTHS = 3
_DAYS_PER_MONTH = 30


def backtest_reorder_policies(
    catalog: DataFrame,
    lines: DataFrame,
    as_of: date,
    months: int = 21,
    covers: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Simulate the last ``months`` complete months for each SKU with a lead time and each ``cover`` value.

    Target stock is the trailing three-month mean demand multiplied by the sum of lead time and cover, in months.
    Stock starts at the target. Each month, the order due is received, whole packs are ordered to raise the inventory
    position to the target, and demand is fulfilled from stock. Unmet demand is lost. Each SKU's monthly series is a
    short array, so the simulation runs as a fold within a single row.
    """
    start_date, end_date = complete_months(as_of, _LOOKBACK_MONTHS + months)
    month_index = months_apart(lit(start_date), "month")
    series = array(
        *(
            total("qty", where=month_index == i)
            for i in range(_LOOKBACK_MONTHS + months)
        )
    )
    demands = (
        monthly_demand(lines, start_date, end_date)
        .groupBy("sku")
        .agg(series.alias("demands"))
    )

    zero = lit(0).cast("bigint")
    initial_stock = _target_stock(lit(0))
    initial_state = _state(
        initial_stock,
        initial_stock,
        array().cast("array<bigint>"),
        zero,
        zero,
        lit(0.0),
    )
    return (
        catalog.filter(col("lead_days") > 0)
        .join(demands, "sku", "left")
        .withColumn("lead_months", ceil(col("lead_days") / _DAYS_PER_MONTH).cast("int"))
        .withColumn("cover", explode(lit(list(covers))))
        .select(
            "sku",
            "cover",
            aggregate(
                sequence(lit(0), lit(months - 1)), initial_state, _simulate_month
            ).alias("end"),
        )
        .select(
            "sku",
            "cover",
            col("end.demand").alias("demand_qty"),
            (col("end.demand") - col("end.served")).alias("lost_qty"),
            aggregate("end.orders", zero, lambda acc, x: acc + x).alias("ordered_qty"),
            (col("end.stock_months") / months).alias("avg_stock"),
            safe_divide("end.served", "end.demand").alias("fill_rate"),
        )
    )


def _state(*values: Column) -> Column:
    """Build the simulation state struct.

    ``position`` is on-hand ``stock`` plus open orders, and ``orders`` has one entry per simulated month. The remaining
    fields are running totals.
    """
    names = ("stock", "position", "orders", "demand", "served", "stock_months")
    return struct(
        *(value.alias(name) for name, value in zip(names, values, strict=True))
    )


def _simulate_month(state: Column, month: Column) -> Column:
    available = state["stock"] + null_to_zero(
        get(state["orders"], month - col("lead_months"))
    )
    order_qty = (
        _ceil_div(clip_at_zero(_target_stock(month) - state["position"]), pack_size())
        * pack_size()
    )
    demand = _monthly_demand(month)
    served = least(available, demand)
    return _state(
        available - served,
        state["position"] + order_qty - served,
        array_append(state["orders"], order_qty),
        state["demand"] + demand,
        state["served"] + served,
        state["stock_months"] + (available - served),
    )


def _monthly_demand(month: Column) -> Column:
    return null_to_zero(get("demands", month + _LOOKBACK_MONTHS))


def _target_stock(month: Column) -> Column:
    trailing_demand = sum(
        _monthly_demand(month - lag) for lag in range(1, _LOOKBACK_MONTHS + 1)
    )
    return _ceil_div(
        trailing_demand * (col("lead_months") + col("cover")), lit(_LOOKBACK_MONTHS)
    )


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend + divisor - 1, divisor)
