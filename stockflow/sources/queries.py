"""Run the packaged SQL queries against the source tables in a data directory."""

from __future__ import annotations

from importlib import resources
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from stockflow.periods import REPORT_DATE
from stockflow.sources.sql_files import Params, run_sql_file
from stockflow.sources.tables import register_sources

SQL_DIR = resources.files(__package__) / "sql"

# One value per type coercion rule. The label is bound as a parameter, so its quotes cannot inject SQL.
EXAMPLE_PARAMS = MappingProxyType(
    {
        "today": REPORT_DATE.isoformat(),
        "min_qty": 3,
        "rate": 2.5,
        "flag": True,
        "code": "42",
        "stamp": "2025/10/28",
        "label": "x' OR '1'='1",
        "unused": None,
    }
)


def sql_file_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments per product tag and year, using a SQL file without parameters."""
    register_sources(spark, data_dir, ["shipment_lines", "sku_catalog"])
    return run_sql_file(spark, SQL_DIR / "shipments_by_tag.sql")


def sql_typed_params(
    spark: SparkSession, data_dir: str, *, params: Params = EXAMPLE_PARAMS
) -> DataFrame:
    """Return large shipment lines per month, using a SQL file with date, numeric and string parameters."""
    register_sources(spark, data_dir, ["shipment_lines"])
    return run_sql_file(spark, SQL_DIR / "large_lines_by_month.sql", params)
