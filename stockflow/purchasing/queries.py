"""Purchasing report entry points that read source tables from a data directory."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stockflow.periods import REPORT_DATE, first_of_month
from stockflow.purchasing.backtest import backtest_reorder_policies
from stockflow.purchasing.buying import build_purchase_plan, get_monthly_budgets
from stockflow.purchasing.history import plan_history
from stockflow.purchasing.plan import compute_backlog
from stockflow.purchasing.reorder import compute_reorder_quantities
from stockflow.purchasing.suppliers import compute_delivery_scores
from stockflow.sources.tables import read_table, read_tables
from stockflow.storage.stored_table import StoredTable
from stockflow.storage.workspace import new_scratch_path

_BUYING_INPUTS = ("sku_catalog", "goods_receipts", "shipment_lines", "plan_revisions")


def plan_history_table(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Write purchase plan versions with validity periods and due date slippage to ``store``, and return the table."""
    history = StoredTable(spark, store or new_scratch_path(spark, "plan-history"))
    history.replace(plan_history(read_table(spark, data_dir, "plan_revisions")))
    return history.read()


def open_purchase_backlog(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return open order lines that are not yet fully received, with the number of days overdue."""
    return compute_backlog(
        *read_tables(spark, data_dir, "plan_revisions", "goods_receipts"), as_of
    )


def supplier_delivery_score(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each supplier's delivery performance against the original plan, with actual lead times."""
    return compute_delivery_scores(
        *read_tables(spark, data_dir, "plan_revisions", "goods_receipts"), as_of
    )


def reorder_proposal(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each SKU's reorder point, including safety stock, and its order quantity rounded up to whole packs."""
    return compute_reorder_quantities(
        *read_tables(spark, data_dir, *_BUYING_INPUTS), as_of
    )


def purchase_plan_optimization(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DATE,
    monthly_budget: Decimal | None = None,
) -> DataFrame:
    """Plan the next six months of orders to minimize lost margin, given monthly budgets, pack sizes and lead times.

    Budgets are read from ``buying_budgets`` unless ``monthly_budget`` is set, in which case it applies to every month.
    """
    months = [first_of_month(as_of, offset) for offset in range(1, 7)]
    if monthly_budget is None:
        budgets = get_monthly_budgets(
            read_table(spark, data_dir, "buying_budgets"), months
        )
    else:
        budgets = dict.fromkeys(months, monthly_budget)
    return build_purchase_plan(
        *read_tables(spark, data_dir, *_BUYING_INPUTS), as_of, budgets
    )


def reorder_policy_backtest(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Simulate each SKU's fill rate and average stock over the last 21 months with one to three months of cover."""
    return backtest_reorder_policies(
        *read_tables(spark, data_dir, "sku_catalog", "shipment_lines"), as_of
    )
