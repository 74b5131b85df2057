"""Simple exponential smoothing, fitted independently per SKU and channel."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    collect_list,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.operators.series import fill_months
from stockflow.periods import last_month_end
from stockflow.sales.trends import SERIES_KEY, aggregate_monthly_units

ALPHAS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

# Fits within this tolerance of the lowest SSE are tied, so floating-point noise does not affect the choice.
_TIE_TOLERANCE = 1e-6


def smoothed_forecast(
    lines: DataFrame,
    as_of: date,
    policy: ChannelPolicy = DEFAULT_POLICY,
    alphas: Sequence[float] = ALPHAS,
) -> DataFrame:
    """Return next month's ``forecast`` per series, using the smallest ``alpha`` that minimizes the squared error.

    A series holds the units sold before returns in each complete month since its first sale. It is collected into
    a short array and aggregated once per alpha inside the JVM.
    """
    through = last_month_end(as_of)
    monthly = fill_months(
        aggregate_monthly_units(lines.filter(col("qty") > 0), through, policy),
        SERIES_KEY,
        through,
        flows=["qty"],
    )
    best_fit = F.filter(
        "fits", lambda fit: fit["sse"] - array_min("fits.sse") <= _TIE_TOLERANCE
    )[0]
    return (
        monthly.groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list(struct("month", "qty")))["qty"]
            .cast("array<double>")
            .alias("values")
        )
        .withColumn(
            "fits",
            array(
                *(
                    _fit_exponential_smoothing(col("values"), alpha)
                    for alpha in sorted(alphas)
                )
            ),
        )
        .select(*SERIES_KEY, size("values").alias("n_months"), inline(array(best_fit)))
    )


def _fit_exponential_smoothing(values: Column, alpha: float) -> Column:
    def build_state(sse: Column, level: Column) -> Column:
        return struct(sse.alias("sse"), level.alias("level"))

    def update_state(state: Column, value: Column) -> Column:
        error = value - state["level"]
        return build_state(state["sse"] + error**2, state["level"] + alpha * error)

    def finalize(state: Column) -> Column:
        return struct(
            lit(float(alpha)).alias("alpha"),
            state["sse"].alias("sse"),
            state["level"].alias("forecast"),
        )

    # The level is initialized to the first value, so the first update is a no-op.
    return aggregate(values, build_state(lit(0.0), values[0]), update_state, finalize)
