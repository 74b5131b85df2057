"""Estimate price elasticity of demand, to assess the effect of a markdown on excess stock."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, regr_sxx, regr_sxy

from stockflow.functions.channels import channel_key
from stockflow.functions.numbers import safe_divide
from stockflow.operators.rows import once
from stockflow.periods import last_month_end
from stockflow.sources.movements import shipped

# A SKU whose monthly price range is at or below this has too little variation to estimate elasticity.
_MIN_PRICE_RANGE = 0.001


def category_elasticity(
    lines: DataFrame, catalog: DataFrame, as_of: date, channel: str = "online"
) -> DataFrame:
    """Return the slope of log units on log price per category, using the complete months of one channel.

    Only within-SKU variation is used (SKU fixed effects), so lower sales of expensive products do not bias the slope.
    The two co-moments are computed per SKU and then summed per category.
    """
    sales = shipped(lines, through=last_month_end(as_of)).filter(
        (col("qty") > 0) & (col("unit_price") > 0) & (channel_key() == channel)
    )
    log_price = log("price")
    log_units = log("units")
    return (
        once(sales, "line_id", "sku", "month", "qty", "unit_price")
        .groupBy("sku", "month")
        .agg(
            F.sum("qty").alias("units"),
            safe_divide(F.sum(col("qty") * col("unit_price")), F.sum("qty")).alias(
                "price"
            ),
        )
        .groupBy("sku")
        .agg(
            count("*").alias("n_points"),
            F.round(F.max("price") - F.min("price"), 10).alias("price_range"),
            regr_sxy(log_units, log_price).alias("sxy"),
            regr_sxx(log_units, log_price).alias("sxx"),
        )
        .filter(col("price_range") > _MIN_PRICE_RANGE)
        .join(catalog.select("sku", "category"), "sku", "left")
        .groupBy("category")
        .agg(
            count("*").alias("n_skus"),
            F.sum("n_points").alias("n_points"),
            safe_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
        )
    )
