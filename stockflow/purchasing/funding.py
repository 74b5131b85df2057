"""Greedily allocate monthly budgets to whole packs, ranked by margin saved per unit of spend.

Months are processed in reverse order, each funding only packs that can still be ordered that late, which reserves the
earlier budgets for urgent requirements. A pack that exceeds the remaining budget is skipped in favor of cheaper ones
until none is affordable. The allocation would be optimal if packs were divisible.

Packs are not enumerated individually. Each additional pack of a SKU is less likely to sell, and that curve is
invertible, so a single aggregation gives the cost of all packs above each of many thresholds. Packs above the lowest
affordable threshold are allocated in bulk. Only the next-best packs are then collected to the driver, in bounded pages,
to spend the remainder. The result is independent of the number of thresholds and the page size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    broadcast,
    col,
    date_add,
    exp,
    explode,
    expm1,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    sequence,
    struct,
    when,
)

from stockflow.functions.numbers import (
    MONEY,
    clip_at_zero,
    money_total,
    null_to_zero,
    safe_divide,
)
from stockflow.storage.workspace import materialize

_THRESHOLDS = 64
_PAGE = 1000
# At this many logistic scale units below the mean, a pack's probability of selling rounds to 1 in double precision.
_CERTAINTY_THRESHOLD = 40


def allocate_budgets(
    required_packs: DataFrame, budgets: Mapping[date, Decimal]
) -> DataFrame:
    """Allocate budgets to the highest-return packs from ``wanted_packs``, returning one row per SKU and order month."""
    requirements = materialize(required_packs, "wanted-packs")
    orders = []
    for i, month in enumerate(sorted(budgets, reverse=True)):
        requirements = _allocate_monthly_budget(
            requirements.withColumn(f"from_{i}", col("next_pack")),
            month,
            budgets[month],
        )
        requirements = requirements.withColumn(f"to_{i}", col("next_pack"))
        orders.append(
            struct(
                lit(month).alias("order_month"),
                lit(budgets[month]).cast(MONEY).alias("month_budget"),
                col(f"from_{i}").alias("first_pack"),
                (col(f"to_{i}") - col(f"from_{i}")).alias("packs"),
            )
        )
    packs = col("packs")
    return (
        requirements.select("*", inline(array(*orders)))
        .filter(packs > 0)
        .groupBy(
            "sku",
            "order_month",
            date_add("order_month", col("lead_days")).alias("due_on"),
            "month_budget",
        )
        .agg(
            F.sum(packs).alias("packs"),
            F.sum(packs * col("pack_size")).alias("order_qty"),
            money_total(packs * col("pack_cost")).alias("spend"),
            money_total(
                _expected_units_sold(col("first_pack"), packs) * col("unit_margin")
            ).alias("margin_saved"),
        )
        .select(
            "sku",
            "order_month",
            "due_on",
            "packs",
            "order_qty",
            "spend",
            "margin_saved",
            "month_budget",
        )
    )


def _allocate_monthly_budget(
    requirements: DataFrame, month: date, budget: Decimal
) -> DataFrame:
    """Allocate one month's budget and advance ``next_pack`` by the number of packs funded."""
    low, high = 0.0, 1.0
    while budget > 0:
        thresholds = sorted({0.0, 1.0, *np.linspace(low, high, _THRESHOLDS).tolist()})
        cost = money_total(
            _count_packs_above_threshold(col("level")) * col("pack_cost")
        )
        candidates = requirements.filter(_is_eligible(month, budget)).withColumn(
            "level", explode(lit(np.array(thresholds)))
        )
        costs = dict(candidates.groupBy("level").agg(cost).collect())
        high = min(
            threshold for threshold in thresholds if costs.get(threshold, 0) <= budget
        )
        requirements = _advance_next_pack(
            requirements,
            when(_is_eligible(month, budget), _count_packs_above_threshold(lit(high))),
        )
        budget -= costs.get(high, 0)

        page = (
            _collect_top_lots(requirements.filter(_is_eligible(month, budget)))
            if high
            else []
        )
        allocated: Counter[tuple[str, date]] = Counter()
        for lot in page:
            packs = min(lot.packs, int(budget // lot.pack_cost))
            allocated[lot.sku, lot.order_by] += packs
            budget -= packs * lot.pack_cost
        if records := [
            {"sku": sku, "order_by": deadline, "picked": packs}
            for (sku, deadline), packs in allocated.items()
            if packs
        ]:
            allocations = broadcast(
                requirements.sparkSession.createDataFrame(pa.Table.from_pylist(records))
            )
            requirements = _advance_next_pack(
                requirements.join(allocations, ["sku", "order_by"], "left"),
                col("picked"),
            ).drop("picked")
        requirements = materialize(requirements, "wanted-packs")
        if len(page) < _PAGE:
            break
        low = thresholds[thresholds.index(high) - 1]
    return requirements


def _is_eligible(month: date, budget: Decimal) -> Column:
    return (
        (col("order_by") >= month)
        & (col("pack_cost") <= budget)
        & (col("next_pack") < col("end_pack"))
    )


def _advance_next_pack(requirements: DataFrame, packs: Column) -> DataFrame:
    return requirements.withColumn("next_pack", col("next_pack") + null_to_zero(packs))


def _collect_top_lots(requirements: DataFrame) -> list[Row]:
    """Collect one page of lots with the highest marginal return.

    Within a requirement, packs that are certain to sell have equal returns and form a single lot. Every other pack
    is a separate lot.
    """
    certain_packs = floor(
        (col("gap") - _CERTAINTY_THRESHOLD * _logistic_scale()) / col("pack_size")
    )
    first_uncertain = greatest("next_pack", least("end_pack", certain_packs))
    uncertain_packs = sequence(
        first_uncertain, least(first_uncertain + _PAGE, "end_pack")
    )
    lot_starts = array_remove(
        array_union(array("next_pack"), uncertain_packs), col("end_pack")
    )
    return (
        requirements.orderBy(
            _marginal_return(col("next_pack")).desc(), "sku", "next_pack"
        )
        .limit(_PAGE)
        .withColumn("pack", explode(lot_starts))
        .orderBy(_marginal_return(col("pack")).desc(), "sku", "pack")
        .select(
            "sku",
            "order_by",
            "pack_cost",
            greatest(first_uncertain - col("pack"), lit(1)).alias("packs"),
        )
        .take(_PAGE)
    )


def _logistic_scale() -> Column:
    """Return the scale of the logistic shortfall distribution with mean ``gap`` and standard deviation ``spread``."""
    return col("spread") * (math.sqrt(3) / math.pi)


def _expected_units_sold(first_pack: Column, packs: Column | int) -> Column:
    """Return the expected units sold from a range of packs, assuming all earlier packs sell first."""
    shortfall = col("gap") - first_pack * col("pack_size")
    units = packs * col("pack_size")

    def uncertainty_adjustment(distance: Column) -> Column:
        return null_to_zero(
            _logistic_scale()
            * log1p(exp(-safe_divide(F.abs(distance), _logistic_scale())))
        )

    return least(clip_at_zero(shortfall), units) + (
        uncertainty_adjustment(shortfall) - uncertainty_adjustment(shortfall - units)
    )


def _marginal_return(pack: Column) -> Column:
    return safe_divide(_expected_units_sold(pack, 1) * col("unit_margin"), "pack_cost")


def _count_packs_above_threshold(threshold: Column) -> Column:
    """Count a requirement's packs with a marginal return of at least ``threshold / (1 - threshold)``.

    The count is computed in closed form by inverting ``_expected_units_sold``.
    """
    min_sales = safe_divide(
        threshold * col("pack_cost"), (1 - threshold) * col("unit_margin")
    )
    size = col("pack_size")

    def uncertainty_adjustment(units: Column) -> Column:
        return null_to_zero(
            _logistic_scale() * log(-expm1(-safe_divide(units, _logistic_scale())))
        )

    min_shortfall = (
        min_sales
        + uncertainty_adjustment(min_sales)
        - uncertainty_adjustment(size - min_sales)
    )
    end = when(threshold == 0, col("end_pack")).when(
        min_sales < size, floor((col("gap") - min_shortfall) / size) + 1
    )
    return clip_at_zero(least(null_to_zero(end), "end_pack") - col("next_pack"))
