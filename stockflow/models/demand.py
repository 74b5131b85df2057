"""A global demand forecasting model shared by all SKUs.

Demand is the units shipped before returns. A month's forecast is its seasonal index times a weighted sum of the SKU's
short- and long-term levels. The weights come from a pooled regression over all SKUs, with each past month as a
forecast origin. SKUs that the catalog marks as replaced have declining demand, so they are fitted separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    inline_outer,
    lead,
    lit,
    struct,
    when,
)

from stockflow.functions.columns import known
from stockflow.functions.numbers import clip_at_zero, null_to_zero, total
from stockflow.models.seasons import seasonal_index_of, trailing_level, with_seasons
from stockflow.operators.rows import once
from stockflow.operators.series import fill_months
from stockflow.periods import first_of_month, last_month_end
from stockflow.sources.movements import shipped

# Lookback window in months for each level feature. The last is the most stable.
_LEVEL_WINDOWS = {"short_level": 3, "long_level": 12}
_BASELINE_MONTHS = 3
_TRAINING_HORIZON = 3


def monthly_demand(lines: DataFrame, since: date | None, through: date) -> DataFrame:
    """Sum ``qty`` per SKU and month across all channels, omitting months without demand."""
    sales = shipped(lines, since, through).filter(col("qty") > 0)
    return (
        once(sales, "line_id", "sku", "month", "qty")
        .groupBy("sku", "month")
        .agg(F.sum("qty").alias("qty"))
    )


def forecast_demand(
    lines: DataFrame, catalog: DataFrame, as_of: date, months: Sequence[date]
) -> DataFrame:
    """Forecast demand in each of ``months`` for every SKU with past demand, training on complete months only.

    ``variance`` is the variance of actual demand around the ``forecast``. ``baseline`` is a naive forecast: the mean
    of the last three complete months.
    """
    through = last_month_end(as_of)
    is_latest = col("month") == first_of_month(through)
    baseline_window = (
        Window.partitionBy("sku")
        .orderBy("month")
        .rowsBetween(1 - _BASELINE_MONTHS, Window.currentRow)
    )
    history = (
        fill_months(
            monthly_demand(lines, None, through), ["sku"], through, flows=["qty"]
        )
        .join(catalog.select("sku", "replaced_by"), "sku", "left")
        .select("sku", "month", "qty", known("replaced_by").alias("replaced"))
        .transform(with_seasons, catalog, "qty", lit(1))
        # Only the latest month needs the seasonal index map, and the other rows sort faster without it.
        .withColumn("seasons", when(is_latest, col("seasons")))
        .withColumns(
            {
                name: trailing_level("qty", lookback)
                for name, lookback in _LEVEL_WINDOWS.items()
            }
        )
    )
    params = _fit_level_weights(history)
    level = sum(params[name] * col(name) for name in _LEVEL_WINDOWS)
    return (
        history.withColumn(
            "baseline", F.sum("qty").over(baseline_window) / _BASELINE_MONTHS
        )
        .filter(is_latest)
        .withColumn("month", explode(lit(list(months))))
        .withColumn(
            "forecast", F.round(clip_at_zero(level) * seasonal_index_of("month"), 6)
        )
        .select(
            "sku",
            "month",
            "forecast",
            (col("forecast") * params["dispersion"]).alias("variance"),
            "baseline",
        )
    )


def forecast_with_actuals(
    lines: DataFrame, catalog: DataFrame, as_of: date, horizon: int = 3
) -> DataFrame:
    """Forecast ``horizon`` months after the last complete month and join the ``actual`` demand from ``lines``."""
    through = last_month_end(as_of)
    months = [first_of_month(through, offset) for offset in range(1, horizon + 1)]
    actuals = monthly_demand(
        lines, months[0], first_of_month(months[-1], 1) - timedelta(days=1)
    )
    return (
        forecast_demand(lines, catalog, as_of, months)
        .join(actuals, ["sku", "month"], "left")
        .select(
            "sku", "month", "forecast", "baseline", null_to_zero("qty").alias("actual")
        )
    )


def _fit_level_weights(history: DataFrame) -> Column:
    """Return the weighted least squares parameters for each row's ``replaced`` group. Collects at most two rows."""
    sku_window = Window.partitionBy("sku").orderBy("month")
    target = struct(col("qty").alias("outcome"), "season")
    future_targets = array(
        *(
            lead(target, offset).over(sku_window)
            for offset in range(1, _TRAINING_HORIZON + 1)
        )
    )
    features = [col(name) * col("season") for name in _LEVEL_WINDOWS]
    # The variance of counts grows with their mean, so high-volume SKUs would dominate an unweighted fit.
    weight = 1 / (1 + features[-1])
    gram = array(
        *(
            array(*(total(weight * left * right) for right in features))
            for left in features
        )
    )
    group_stats = (
        history.withColumn("following", future_targets)
        .select("replaced", *_LEVEL_WINDOWS, inline_outer(array_compact("following")))
        .groupBy("replaced")
        .agg(
            gram.alias("gram"),
            array(
                *(total(weight * feature * col("outcome")) for feature in features)
            ).alias("moments"),
            total(weight * col("outcome") ** 2).alias("squares"),
            count("outcome").alias("n_examples"),
        )
        .collect()
    )
    default_params = struct(
        *(lit(0.0).alias(name) for name in (*_LEVEL_WINDOWS, "dispersion"))
    )
    return coalesce(
        *(
            when(col("replaced") == stats.replaced, _solve_least_squares(stats))
            for stats in group_stats
        ),
        default_params,
    )


def _solve_least_squares(stats: Row) -> Column:
    """Solve for level weights and dispersion. A ridge penalty towards equal weights ensures a unique solution."""
    weights = np.linalg.solve(
        np.add(stats.gram, np.eye(len(_LEVEL_WINDOWS))),
        np.add(stats.moments, 1 / len(_LEVEL_WINDOWS)),
    )
    sse = stats.squares - 2 * weights @ stats.moments + weights @ stats.gram @ weights
    params = {
        **dict(zip(_LEVEL_WINDOWS, weights)),
        "dispersion": max(sse, 0) / max(stats.n_examples, 1),
    }
    return struct(*(lit(float(value)).alias(name) for name, value in params.items()))
