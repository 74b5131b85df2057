"""Data quality queries over the source tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.operators.rows import union_by_name
from stockflow.periods import REPORT_DATE
from stockflow.quality.channel_policy import (
    compute_policy_impact,
    audit_channel_spellings,
)
from stockflow.quality.completeness import summarize_late_arrivals, find_restated_sales
from stockflow.quality.reconciliation import (
    find_duplicate_budget_keys,
    find_unmatched_lines,
)
from stockflow.quality.validation import validate_sources
from stockflow.sources.tables import (
    MOVEMENT_COLUMNS,
    read_with_inferred_schema,
    read_table,
    read_tables,
)
from stockflow.storage.workspace import new_scratch_path

# Proposed policy change: report the marketplace channel and exclude staff and outlet sales from revenue.
EXTENDED_POLICY = DEFAULT_POLICY.extended(
    allow=["marketplace"], exclude=["staff", "outlet"]
)


def source_validation(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Count validation errors by type in the four movement tables and quarantine invalid rows in ``store``."""
    sources = {
        name: read_with_inferred_schema(spark, data_dir, name)
        for name in MOVEMENT_COLUMNS
    }
    catalog = read_table(spark, data_dir, "sku_catalog")
    return validate_sources(
        sources, catalog, store or new_scratch_path(spark, "quarantine")
    )


def channel_policy_audit(
    spark: SparkSession, data_dir: str, *, policy: ChannelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """List every channel spelling in the sources and how the policy classifies it."""
    table_names = (
        "shipment_lines",
        "revenue_postings",
        "stock_transfers",
        "stock_counts",
        "budget_rows",
    )
    return audit_channel_spellings(
        {name: read_table(spark, data_dir, name) for name in table_names}, policy
    )


def channel_policy_impact(
    spark: SparkSession, data_dir: str, *, policy: ChannelPolicy = EXTENDED_POLICY
) -> DataFrame:
    """Compare the rows and units kept by the default and extended policies, on tables with and without a channel."""
    policies = {"default": DEFAULT_POLICY, "extended": policy}

    def compute_table_impact(name: str) -> DataFrame:
        impact = compute_policy_impact(
            read_with_inferred_schema(spark, data_dir, name),
            MOVEMENT_COLUMNS[name].row_id,
            policies,
        )
        return impact.select(lit(name).alias("source"), "*")

    return union_by_name(
        compute_table_impact("shipment_lines"), compute_table_impact("goods_receipts")
    )


def month_close_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's late-arriving rows, which reached the warehouse after month end."""
    table_names = ("shipment_lines", "revenue_postings", "goods_receipts")
    return summarize_late_arrivals(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def sales_restatements(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Find monthly sales figures restated by late-arriving lines after month close."""
    return find_restated_sales(
        read_table(spark, data_dir, "shipment_lines"), as_of, policy
    )


def monthly_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate budget keys after normalization and report whether their quantities conflict."""
    return find_duplicate_budget_keys(read_table(spark, data_dir, "budget_rows"))


def shipment_revenue_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipment lines with missing or mismatched postings, and postings without a shipment."""
    return find_unmatched_lines(
        *read_tables(spark, data_dir, "shipment_lines", "revenue_postings")
    )
