"""Queries that apply the cleaning operators to the source tables in a directory, using inferred schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.operators.channels import drop_excluded, keep_allowed
from stockflow.operators.cleaning import clean_table
from stockflow.operators.conform import with_channel, with_measures, with_month_start
from stockflow.operators.ordering import with_row_index, write_sorted
from stockflow.operators.rows import union_by_name
from stockflow.sources.tables import read_with_inferred_schema
from stockflow.storage.workspace import new_scratch_path


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each budget row's manually entered date to the start of its month, or null if it is invalid."""
    return with_month_start(
        read_with_inferred_schema(spark, data_dir, "budget_rows").select(
            "row_id", "month_text"
        ),
        "month_text",
    )


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the budget's string, decimal and boolean measures to double. Invalid values become null."""
    budget = read_with_inferred_schema(
        spark, data_dir, "budget_rows"
    ).withColumnRenamed("qty_text", "qty")
    measures = ["qty", "amount", "approved"]
    return with_measures(budget, measures).select("row_id", *measures)


def default_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform goods receipts to the measure columns of other tables, adding missing columns as 0.0."""
    receipts = read_with_inferred_schema(spark, data_dir, "goods_receipts").drop(
        "loaded_at"
    )
    return with_measures(receipts, ["returns", "qty", "amount", "unit_cost"])


def ensure_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union receipts and transfers into one bookings table, adding the channel column that receipts lack."""

    def read_bookings(source: str, id_col: str, date_col: str) -> DataFrame:
        return (
            with_channel(read_with_inferred_schema(spark, data_dir, source))
            .withColumnsRenamed({id_col: "record_id", date_col: "booked_on"})
            .select(
                lit(source).alias("source"),
                "record_id",
                "sku",
                "channel",
                "booked_on",
                "qty",
            )
        )

    return union_by_name(
        read_bookings("goods_receipts", "receipt_id", "received_on"),
        read_bookings("stock_transfers", "transfer_id", "moved_on"),
    )


def exclude_channels(
    spark: SparkSession, data_dir: str, *, policy: ChannelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return revenue postings, excluding channels on the denylist."""
    postings = read_with_inferred_schema(spark, data_dir, "revenue_postings")
    return with_channel(drop_excluded(postings, policy)).select(
        "posting_id", "line_id", "sku", "channel", "amount"
    )


def allow_channels(
    spark: SparkSession, data_dir: str, *, policy: ChannelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return shipment lines for channels on the allowlist."""
    lines = read_with_inferred_schema(spark, data_dir, "shipment_lines")
    return with_channel(keep_allowed(lines, policy)).select(
        "line_id", "order_id", "sku", "channel", "qty"
    )


def key_sort(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Write stock counts to the new directory ``store``, sorted by SKU, channel and month, and return them."""
    counts = with_month_start(
        read_with_inferred_schema(spark, data_dir, "stock_counts"), "counted_at"
    )
    output_df = counts.select("sku", "channel", "month", "count_id", "qty")
    return write_sorted(
        output_df, store or new_scratch_path(spark, "sorted-counts"), ties=["count_id"]
    )


def sorted_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment lines with a zero-based row index ordered by SKU, channel and month."""
    lines = with_month_start(
        read_with_inferred_schema(spark, data_dir, "shipment_lines"), "shipped_at"
    )
    return with_row_index(
        lines.select("line_id", "sku", "channel", "month"), ties=["line_id"]
    )


def clean_monthly_table(
    spark: SparkSession, data_dir: str, *, policy: ChannelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Clean the manually entered budget: filter channels, parse months, cast measures, sort and add a row index."""
    budget = read_with_inferred_schema(spark, data_dir, "budget_rows")
    raw_df = budget.withColumnsRenamed({"month_text": "month", "qty_text": "qty"}).drop(
        "approved", "note"
    )
    return clean_table(
        raw_df, ["qty", "amount", "returns"], policy=policy, ties=["row_id"]
    )
