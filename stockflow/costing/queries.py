"""Run the costing reports on the source tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.costing.fifo import cost_of_sales, stock_by_age
from stockflow.costing.margin import gross_margin
from stockflow.costing.moving_average import average_cost
from stockflow.costing.price_variance import variance_from_standard
from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.periods import REPORT_DATE
from stockflow.sources.tables import read_tables


def fifo_cost_of_sales(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute FIFO cost of sales per SKU and month."""
    return cost_of_sales(
        *read_tables(spark, data_dir, "goods_receipts", "shipment_lines"), as_of
    )


def stock_ageing(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute stock quantity and value per SKU and age band, assuming FIFO."""
    return stock_by_age(
        *read_tables(spark, data_dir, "goods_receipts", "shipment_lines"), as_of
    )


def moving_average_cost(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Value end-of-month stock at a moving average cost."""
    return average_cost(
        *read_tables(spark, data_dir, "goods_receipts", "shipment_lines"), as_of
    )


def gross_margin_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute gross margin per category, channel and month, using the last purchase price as of each sale."""
    return gross_margin(
        *read_tables(
            spark, data_dir, "shipment_lines", "goods_receipts", "sku_catalog"
        ),
        as_of,
        policy,
    )


def purchase_price_variance(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare actual purchase cost with standard cost per supplier and month."""
    return variance_from_standard(
        *read_tables(spark, data_dir, "goods_receipts", "sku_catalog"), as_of
    )
