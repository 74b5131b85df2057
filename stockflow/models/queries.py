"""Entry points that fit each model on the source tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.models.clusters import seasonal_clusters
from stockflow.models.delivery_delay import predict_delays
from stockflow.models.demand import forecast_with_actuals
from stockflow.models.elasticity import category_elasticity
from stockflow.models.lost_sales import lost_sales
from stockflow.models.smoothing import smoothed_forecast
from stockflow.models.stockout_risk import stockout_risk
from stockflow.periods import REPORT_DATE
from stockflow.sources.tables import read_table, read_tables


def demand_smoothing_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Forecast next month's sales per SKU and channel using simple exponential smoothing."""
    return smoothed_forecast(
        read_table(spark, data_dir, "shipment_lines"), as_of, policy
    )


def demand_forecast_model(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return a three-month demand forecast per SKU from a global seasonal model, with a naive baseline and actuals."""
    return forecast_with_actuals(
        *read_tables(spark, data_dir, "shipment_lines", "sku_catalog"), as_of
    )


def stockout_risk_model(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each in-stock SKU's predicted risk of a stock-out within two months, with the observed outcome."""
    tables = read_tables(
        spark,
        data_dir,
        "goods_receipts",
        "shipment_lines",
        "plan_revisions",
        "sku_catalog",
    )
    return stockout_risk(*tables, as_of)


def delivery_delay_model(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return predicted and actual delays for order lines placed since the year began, training on earlier years."""
    tables = read_tables(
        spark, data_dir, "plan_revisions", "goods_receipts", "sku_catalog"
    )
    return predict_delays(*tables, date(as_of.year, 1, 1))


def seasonal_sku_clusters(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Cluster SKUs by their seasonal sales profile over the previous two calendar years."""
    lines = read_table(spark, data_dir, "shipment_lines")
    return seasonal_clusters(
        lines, date(as_of.year - 2, 1, 1), date(as_of.year - 1, 12, 31)
    )


def price_elasticity(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the price elasticity of each category's online sales."""
    return category_elasticity(
        *read_tables(spark, data_dir, "shipment_lines", "sku_catalog"), as_of
    )


def lost_sales_estimate(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the units and revenue lost to stock-outs per SKU and month."""
    return lost_sales(
        *read_tables(
            spark, data_dir, "goods_receipts", "shipment_lines", "sku_catalog"
        ),
        as_of,
    )
