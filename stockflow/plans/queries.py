"""Entry points that run the dataset queries and load jobs on the source tables in a directory.

Jobs that write output take a ``store`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.periods import REPORT_DATE, same_day_each_month
from stockflow.plans.backfill import backfill
from stockflow.plans.batch_load import Manifest, load_batch
from stockflow.plans.current_plan import CurrentPlanTable
from stockflow.plans.datasets import (
    DATASET_SOURCES,
    MANIFEST,
    query_datasets,
    register_dataset_sources,
)
from stockflow.plans.loads import build_load_windows
from stockflow.plans.report_ingest import ReportLineStore
from stockflow.plans.stock_sheet import compute_decimal_revenue, build_stock_sheet
from stockflow.sources.tables import read_table, read_tables
from stockflow.storage.workspace import new_scratch_path


def sales_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the sales dataset: net units sold per SKU, allowed channel and month."""
    register_dataset_sources(spark, data_dir, ["shipment_lines"], policy)
    return _dataset(spark, "sales", as_of)


def revenue_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the revenue dataset: net sales amount per SKU, channel and month, excluding channels on the denylist."""
    register_dataset_sources(spark, data_dir, ["revenue_postings"], policy)
    return _dataset(spark, "revenue", as_of)


def purchase_monthly(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the purchase dataset: net units received per SKU and month."""
    register_dataset_sources(spark, data_dir, ["goods_receipts"])
    return _dataset(spark, "purchase", as_of)


def purchase_plan_monthly(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the purchase plan dataset: units due after the as-of date, per SKU and month."""
    register_dataset_sources(spark, data_dir, ["plan_revisions"])
    return _dataset(spark, "purchase_plan", as_of)


def invent_eom(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the inventory dataset: each SKU's book stock at the end of every month."""
    register_dataset_sources(spark, data_dir, ["goods_receipts", "shipment_lines"])
    return _dataset(spark, "invent_eom", as_of)


def transfer_monthly(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the transfer dataset: units moved between two different channels, per SKU, route and month."""
    register_dataset_sources(spark, data_dir, ["stock_transfers"])
    return _dataset(spark, "transfer", as_of)


def dataset_batch_load(
    spark: SparkSession,
    data_dir: str,
    *,
    manifest: Manifest = MANIFEST,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
    store: str | None = None,
) -> DataFrame:
    """Load the six datasets for one as-of date, register each as a temporary view, and report row and column counts."""
    register_dataset_sources(spark, data_dir, DATASET_SOURCES, policy)
    return (
        load_batch(spark, manifest, as_of, store=store, inputs=f"{data_dir} {policy}")
        .report()
        .drop("status")
    )


def monthly_stock_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Combine the six datasets into a wide table with one row per SKU and month."""
    register_dataset_sources(spark, data_dir, DATASET_SOURCES, policy)
    revenue = compute_decimal_revenue(
        read_table(spark, data_dir, "revenue_postings"), as_of, policy
    )
    return build_stock_sheet({**query_datasets(spark, as_of), "revenue": revenue})


def asof_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    dates: Sequence[date] = (),
    store: str | None = None,
) -> DataFrame:
    """Backfill point-in-time stock reports for ``dates``, defaulting to 12 monthly snapshots ending on ``as_of``."""
    tables = read_tables(
        spark, data_dir, "goods_receipts", "shipment_lines", "plan_revisions"
    )
    return backfill(
        *tables,
        dates or same_day_each_month(as_of, 12),
        store or new_scratch_path(spark, "backfill"),
    )


def plan_revision_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    store: str | None = None,
) -> DataFrame:
    """Build the current purchase plan by upserting three loads: prior years, the year to ``as_of``, and later dates."""
    revisions = read_table(spark, data_dir, "plan_revisions")
    plan = CurrentPlanTable(spark, store or new_scratch_path(spark, "current-plan"))
    for load in build_load_windows([date(as_of.year - 1, 12, 31), as_of]):
        plan.apply(revisions, load)
    return plan.read()


def report_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: ChannelPolicy = DEFAULT_POLICY,
    store: str | None = None,
) -> DataFrame:
    """Ingest shop report files into one table, quarantine malformed records and return the accepted lines."""
    report_store = ReportLineStore(
        spark, store or new_scratch_path(spark, "report-lines"), policy
    )
    report_store.ingest(read_table(spark, data_dir, "report_files"))
    return report_store.lines()


def _dataset(spark: SparkSession, name: str, as_of: date) -> DataFrame:
    return query_datasets(spark, as_of, [name])[name]
