"""Monthly sales time series per SKU and allowed channel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lag, lit, median, year

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.operators.rows import once
from stockflow.operators.series import fill_months
from stockflow.periods import last_month_end
from stockflow.sources.movements import normalize_and_filter_channels, shipped

SERIES_KEY = ("sku", "channel")


def aggregate_monthly_units(
    lines: DataFrame, through: date, policy: ChannelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Sum net ``qty`` per SKU, normalized allowed channel and month. Months without lines are omitted."""
    sales = normalize_and_filter_channels(shipped(lines, through=through), policy)
    return (
        once(sales, "line_id", *SERIES_KEY, "month", "qty")
        .groupBy(*SERIES_KEY, "month")
        .agg(F.sum("qty").alias("qty"))
    )


def compute_monthly_trends(
    lines: DataFrame, as_of: date, policy: ChannelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return gap-filled monthly series with 1- and 12-month lags, a three-month moving average and a YTD total."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    ytd_window = Window.partitionBy(*SERIES_KEY, year("month")).orderBy("month")
    return fill_months(
        aggregate_monthly_units(lines, as_of, policy), SERIES_KEY, as_of, flows=["qty"]
    ).withColumns(
        {
            "prev_month_qty": lag("qty", 1).over(series_window),
            "prev_year_qty": lag("qty", 12).over(series_window),
            "avg_3m": avg("qty").over(series_window.rowsBetween(-2, 0)),
            "ytd_qty": F.sum("qty").over(ytd_window),
        }
    )


def find_outlier_months(
    lines: DataFrame,
    as_of: date,
    policy: ChannelPolicy = DEFAULT_POLICY,
    threshold: float = 5,
    min_months: int = 12,
) -> DataFrame:
    """Find complete months more than ``threshold`` median absolute deviations (MAD) from their series' median.

    A series spans its first to its last shipment line. The MAD is floored at one unit; otherwise every sale of a SKU
    with mostly zero sales would be flagged as an outlier.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    abs_deviation = F.abs(col("qty") - col("median_qty"))
    return (
        fill_months(
            aggregate_monthly_units(lines, last_month_end(as_of), policy),
            SERIES_KEY,
            flows=["qty"],
        )
        .withColumns(
            {
                "n_months": count("*").over(series_window),
                "median_qty": median("qty").over(series_window),
            }
        )
        .filter(col("n_months") >= min_months)
        .withColumn("mad", median(abs_deviation).over(series_window))
        .filter(abs_deviation > threshold * greatest("mad", lit(1.0)))
        .drop("n_months")
    )
