"""Sales report queries over the source tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.periods import REPORT_DATE
from stockflow.sales.baskets import find_frequent_pairs
from stockflow.sales.breakdowns import pivot_by_channel, build_sales_cube
from stockflow.sales.comparisons import (
    compute_budget_attainment,
    compute_cohort_sell_through,
    compute_revenue_bridge,
)
from stockflow.sales.rankings import classify_abc_xyz, rank_skus_by_revenue
from stockflow.sales.returns import compute_returns_by_sale_month
from stockflow.sales.sketches import (
    activity_sketches,
    estimate_distinct_activity,
    find_heavy_hitters,
    estimate_price_quantiles,
)
from stockflow.sales.trends import find_outlier_months, compute_monthly_trends
from stockflow.sources.tables import read_table, read_tables
from stockflow.storage.stored_table import StoredTable
from stockflow.storage.workspace import new_scratch_path


def sales_trend_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return gap-filled monthly sales with prior-month and prior-year values, a moving average and a YTD total."""
    return compute_monthly_trends(
        read_table(spark, data_dir, "shipment_lines"), as_of, policy
    )


def sales_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Find outliers in monthly sales per SKU and channel."""
    return find_outlier_months(
        read_table(spark, data_dir, "shipment_lines"), as_of, policy
    )


def sales_cube(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate sales over every combination of category, channel and month, with exact SKU and order counts."""
    return build_sales_cube(
        *read_tables(spark, data_dir, "shipment_lines", "sku_catalog"), as_of, policy
    )


def channel_mix_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Pivot each SKU's monthly sales by allowed channel, with extra columns for channels outside the allow list."""
    return pivot_by_channel(
        read_table(spark, data_dir, "shipment_lines"), as_of, policy
    )


def top_skus(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the top ten SKUs by revenue for each allowed channel and month."""
    return rank_skus_by_revenue(
        read_table(spark, data_dir, "revenue_postings"), as_of, policy
    )


def abc_xyz_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Classify SKUs by share of annual revenue (ABC) and revenue variability (XYZ)."""
    return classify_abc_xyz(
        read_table(spark, data_dir, "revenue_postings"), as_of, policy
    )


def price_volume_bridge(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Split the year-over-year revenue change into volume and average selling price effects."""
    return compute_revenue_bridge(
        *read_tables(spark, data_dir, "shipment_lines", "revenue_postings"),
        as_of,
        policy,
    )


def budget_vs_actual(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare the manually entered sales budget with actual units sold."""
    return compute_budget_attainment(
        *read_tables(spark, data_dir, "budget_rows", "shipment_lines"), as_of, policy
    )


def launch_sell_through(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute first-year sell-through for the monthly launch cohorts of the current and previous two years."""
    tables = read_tables(
        spark, data_dir, "sku_catalog", "goods_receipts", "shipment_lines"
    )
    return compute_cohort_sell_through(*tables, date(as_of.year - 2, 1, 1), as_of)


def return_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the return rate and average days to return per SKU, channel and month of sale."""
    return compute_returns_by_sale_month(
        read_table(spark, data_dir, "shipment_lines"), as_of, policy
    )


def approx_distinct_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
    store: str | None = None,
) -> DataFrame:
    """Estimate distinct orders and SKUs per channel and period from monthly sketches written to ``store``."""
    sketch_table = StoredTable(
        spark, store or new_scratch_path(spark, "activity-sketches")
    )
    sketch_table.replace(
        activity_sketches(read_table(spark, data_dir, "shipment_lines"), as_of, policy)
    )
    return estimate_distinct_activity(sketch_table.read())


def approx_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate selling price quantiles per category, channel and year."""
    return estimate_price_quantiles(
        *read_tables(spark, data_dir, "shipment_lines", "sku_catalog"), as_of, policy
    )


def approx_heavy_skus(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Find the SKUs that account for a large share of each channel's shipment lines, with approximate counts."""
    return find_heavy_hitters(
        read_table(spark, data_dir, "shipment_lines"), as_of, policy
    )


def skus_bought_together(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Find SKU pairs that share at least three orders, with their support, confidence and lift."""
    return find_frequent_pairs(
        read_table(spark, data_dir, "shipment_lines"), as_of, policy
    )
