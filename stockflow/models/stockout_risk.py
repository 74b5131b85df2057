"""Score each in-stock SKU's stock-out risk with a model trained on past month-end snapshots."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    last_day,
    lit,
    log1p,
    max_by,
)

from stockflow.functions.columns import known
from stockflow.functions.dates import utc_month, within_utc_days
from stockflow.functions.numbers import null_to_zero, total
from stockflow.inventory.ledger import split_by_period, stock_ledger, stock_levels
from stockflow.models.seasons import seasonal_index_of, trailing_level, with_seasons
from stockflow.operators.rows import latest
from stockflow.operators.series import fill_months
from stockflow.periods import first_of_month, last_month_end
from stockflow.purchasing.plan import OPEN, REVISION_ORDER
from stockflow.storage.workspace import checkpoint

HORIZON_MONTHS = 2
_DAYS_PER_MONTH = 30.5
_HORIZON_DAYS = HORIZON_MONTHS * _DAYS_PER_MONTH
# Deliveries tend to arrive several days late, but a line that is a month overdue was probably never closed.
_TYPICAL_DELAY_DAYS = 10
_MAX_OVERDUE_DAYS = 30


def stockout_risk(
    receipts: DataFrame,
    lines: DataFrame,
    revisions: DataFrame,
    catalog: DataFrame,
    as_of: date,
) -> DataFrame:
    """Predict the ``risk`` of a stock-out day in the next two months for SKUs in stock at the last month end.

    A logistic regression is trained on earlier month ends whose outcome was known by that cutoff. ``ran_out`` is the
    observed outcome, included for evaluation; the model uses no data after the cutoff.
    """
    cutoff = last_month_end(as_of)
    last_month = first_of_month(cutoff)
    horizon_end = first_of_month(cutoff, HORIZON_MONTHS + 1) - timedelta(days=1)
    horizon_window = (
        Window.partitionBy("sku").orderBy("month").rowsBetween(1, HORIZON_MONTHS)
    )
    horizon_seasonality = sum(
        seasonal_index_of(add_months("month", offset))
        for offset in range(1, HORIZON_MONTHS + 1)
    )
    snapshots = checkpoint(
        _monthly_stock(receipts, lines, horizon_end)
        .withColumn("ran_out", F.max("was_out").over(horizon_window))
        .filter(col("month") <= last_month)
        .transform(with_seasons, catalog, "sold", lit(1))
        .withColumn("coming_seasons", horizon_seasonality)
        .join(_open_orders(revisions, cutoff), ["sku", "month"], "left")
        .select(
            "sku",
            "month",
            "stock",
            "ran_out",
            array(*_build_features()).alias("features"),
        )
        .filter(col("stock") > 0)
    )
    risk = _fit_logistic_regression(
        snapshots.filter(col("month") <= first_of_month(cutoff, -HORIZON_MONTHS))
    )
    return snapshots.filter(col("month") == last_month).select(
        "sku", "stock", risk.alias("risk"), "ran_out"
    )


def _monthly_stock(receipts: DataFrame, lines: DataFrame, through: date) -> DataFrame:
    return (
        split_by_period(
            stock_levels(stock_ledger(receipts, lines, through), through), "month"
        )
        .groupBy("sku", "month")
        .agg(
            max_by("stock", "day").alias("stock"),
            F.sum("sold").alias("sold"),
            (F.min("stock") <= 0).alias("was_out"),
        )
    )


def _open_orders(revisions: DataFrame, cutoff: date) -> DataFrame:
    """Return the days to the next delivery and the expected units per SKU, using the plan as of each month end."""
    days_to_due = datediff("due_on", last_day("month"))
    wait_days = greatest(days_to_due + _TYPICAL_DELAY_DAYS, lit(1))
    return (
        revisions.filter(within_utc_days("revised_at", through=cutoff))
        .withColumn("month", utc_month("revised_at"))
        .transform(latest, ["po_line_id", "month"], by=REVISION_ORDER)
        .transform(
            fill_months,
            ["po_line_id"],
            cutoff,
            only=(col("status") == OPEN) & known("sku", "due_on"),
        )
        .filter(
            (days_to_due >= -_MAX_OVERDUE_DAYS)
            & (wait_days < _HORIZON_DAYS)
            & (col("qty") > 0)
        )
        .groupBy("sku", "month")
        .agg(F.min(wait_days).alias("wait_days"), total("qty").alias("expected_units"))
    )


def _build_features() -> list[Column]:
    """Build a SKU's features as of month end. Quantities are log-transformed so the model can learn their ratios."""
    past_year_window = (
        Window.partitionBy("sku").orderBy("month").rowsBetween(-11, Window.currentRow)
    )
    demand = trailing_level("sold", 12) * col("coming_seasons")
    wait_fraction = coalesce(col("wait_days") / _HORIZON_DAYS, lit(1.0))
    stock = greatest("stock", lit(0))
    supply = stock + null_to_zero("expected_units")
    return [
        log1p(stock),
        log1p(supply),
        log1p(demand),
        log1p(demand * wait_fraction),
        log1p(trailing_level("sold", 3) * col("coming_seasons")),
        demand * wait_fraction / (1 + stock + demand * wait_fraction),
        demand / (1 + supply + demand),
        wait_fraction,
        avg(col("was_out").cast("double")).over(past_year_window),
        1 / count("*").over(past_year_window),
    ]


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Return the fitted probability as an expression over ``features``, or a smoothed base rate if a class is absent."""
    n_examples, n_stockouts = examples.agg(count("*"), count_if("ran_out")).first()
    if n_stockouts in (0, n_examples):
        return lit((n_stockouts + 1) / (n_examples + 2))
    training = examples.withColumns(
        {"features": array_to_vector("features"), "label": col("ran_out").cast("int")}
    )
    model = LogisticRegression(regParam=1e-3).fit(training)
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        weight * col("features")[i] for i, weight in enumerate(weights)
    )
    return F.round(1 / (1 + exp(-log_odds)), 6)
