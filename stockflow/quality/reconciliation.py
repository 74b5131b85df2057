"""Reconciliation checks for shipments, revenue postings and budget entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from stockflow.functions.columns import known
from stockflow.functions.numbers import MONEY, money_total
from stockflow.operators.ordering import MONTHLY_KEY
from stockflow.operators.rows import once, union_by_name
from stockflow.sources.budget import parse_budget_entries


def find_unmatched_lines(lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Return shipment lines whose value differs from the posted amount, and postings with no matching line.

    ``finding`` is the first applicable of ``no_shipment``, ``unpriced``, ``unposted`` and ``mismatch``.
    """
    # Lines need no separate deduplication: duplicates have the same expected amount, the only value used.
    expected_amounts = lines.select(
        "line_id",
        lit(True).alias("is_line"),
        (col("qty") * col("unit_price")).cast(MONEY).alias("expected"),
    )
    posted_amounts = once(
        postings.filter(known("line_id")), "posting_id", "line_id", "amount"
    )
    finding = (
        when(~col("has_line"), "no_shipment")
        .when(col("expected").isNull(), "unpriced")
        .when(col("posted") == col("expected"), None)
        .when(col("n_postings") == 0, "unposted")
        .otherwise("mismatch")
    )
    return (
        union_by_name(
            expected_amounts, posted_amounts.withColumn("is_line", lit(False))
        )
        .groupBy("line_id")
        .agg(
            F.max("is_line").alias("has_line"),
            F.max("expected").alias("expected"),
            money_total("amount").alias("posted"),
            count_if(~col("is_line")).alias("n_postings"),
        )
        .select("line_id", finding.alias("finding"), "expected", "posted", "n_postings")
        .filter(known("finding"))
    )


def find_duplicate_budget_keys(budget: DataFrame) -> DataFrame:
    """Return duplicate (SKU, channel, month) keys with the number of distinct quantities for each."""
    return (
        parse_budget_entries(budget)
        .groupBy(*MONTHLY_KEY)
        .agg(
            count("*").alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            count_distinct("qty").alias("n_values"),
            F.min("qty").alias("min_qty"),
            F.max("qty").alias("max_qty"),
        )
        .filter(col("n_rows") > 1)
    )
