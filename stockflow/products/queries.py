"""Product report entry points that read source tables from a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.periods import REPORT_DATE
from stockflow.products.kits import compute_component_demand
from stockflow.products.successors import compute_family_sales
from stockflow.sources.tables import read_tables


def sku_successor_sales(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each SKU's current code and the units sold under that code and all its predecessors."""
    return compute_family_sales(
        *read_tables(spark, data_dir, "sku_catalog", "shipment_lines"), as_of
    )


def kit_demand_explosion(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return monthly demand per leaf SKU from both direct sales and nested kits."""
    return compute_component_demand(
        *read_tables(spark, data_dir, "kit_components", "shipment_lines"), as_of
    )
