"""Inventory report queries that read their source tables from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.inventory.by_channel import in_transit, rebalance, roll_forward
from stockflow.inventory.counts import count_variance, counted_stock
from stockflow.inventory.monitoring import (
    out_of_stock_spells,
    projected_stock,
    quarterly_turnover,
    stock_cover,
)
from stockflow.periods import REPORT_DATE
from stockflow.sources.tables import read_table, read_tables

_LEDGER_TABLES = ("goods_receipts", "shipment_lines")


def months_of_cover(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each SKU's months of stock cover and days since its last sale."""
    return stock_cover(*read_tables(spark, data_dir, *_LEDGER_TABLES), as_of)


def stockout_spells(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each run of consecutive days on which a SKU was out of stock."""
    return out_of_stock_spells(*read_tables(spark, data_dir, *_LEDGER_TABLES), as_of)


def inventory_turnover(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return quarterly inventory turnover per SKU, based on average daily stock."""
    return quarterly_turnover(*read_tables(spark, data_dir, *_LEDGER_TABLES), as_of)


def stock_projection(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Project each SKU's stock and shortfalls six months ahead from the purchase plan and recent demand."""
    return projected_stock(
        *read_tables(spark, data_dir, *_LEDGER_TABLES, "plan_revisions"), as_of
    )


def channel_stock_rollforward(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return opening stock, receipts, transfers, shipments and closing stock per SKU, channel and month."""
    return roll_forward(
        *read_tables(spark, data_dir, *_LEDGER_TABLES, "stock_transfers"), as_of
    )


def channel_rebalancing(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Suggest transfers that allocate each SKU's stock across the allowed channels in proportion to recent sales."""
    return rebalance(
        *read_tables(spark, data_dir, *_LEDGER_TABLES, "stock_transfers"), as_of, policy
    )


def transfers_in_transit(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the stock in transit between channels at each month end."""
    return in_transit(read_table(spark, data_dir, "stock_transfers"), as_of)


def counted_stock_eom(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return end-of-month stock from physical counts, forward-filling each bin's latest count over missing months."""
    return counted_stock(read_table(spark, data_dir, "stock_counts"), as_of)


def stock_count_variance(
    spark: SparkSession, data_dir: str, *, policy: ChannelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare physical counts with book stock on the count date to find shrinkage and booking errors."""
    return count_variance(
        *read_tables(
            spark, data_dir, "stock_counts", *_LEDGER_TABLES, "stock_transfers"
        ),
        policy,
    )
