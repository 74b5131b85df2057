"""Filter the movement tables to valid rows: those with a non-null SKU, date and measure.

Each view adds UTC ``day`` and ``month`` columns and accepts inclusive date bounds that are pushed down to the Parquet
scan. Duplicates are retained, because deduplication is cheaper after a report has selected its columns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stockflow.functions.channels import ChannelPolicy, channel_key
from stockflow.functions.columns import known
from stockflow.functions.dates import month_of, utc_day, within_days, within_utc_days


def shipped(
    lines: DataFrame, since: date | None = None, through: date | None = None
) -> DataFrame:
    """Return valid shipment lines. A negative ``qty`` is a return."""
    valid_df = lines.filter(
        known("sku", "qty") & within_utc_days("shipped_at", since, through)
    )
    return _with_date_columns(valid_df, utc_day("shipped_at"))


def posted(
    postings: DataFrame, since: date | None = None, through: date | None = None
) -> DataFrame:
    """Return valid revenue postings. A negative ``amount`` is a credit."""
    valid_df = postings.filter(
        known("sku", "amount") & within_utc_days("posted_at", since, through)
    )
    return _with_date_columns(valid_df, utc_day("posted_at"))


def received(
    receipts: DataFrame, since: date | None = None, through: date | None = None
) -> DataFrame:
    """Return valid goods receipts. A negative ``qty`` is a return to the supplier."""
    valid_df = receipts.filter(
        known("sku", "qty") & within_days("received_on", since, through)
    )
    return _with_date_columns(valid_df, col("received_on"))


def get_valid_transfers(
    transfers: DataFrame, since: date | None = None, through: date | None = None
) -> DataFrame:
    """Return valid transfers between different normalized channels (compared null-safely), dated by departure."""
    valid_df = (
        transfers.filter(known("sku", "qty") & within_days("moved_on", since, through))
        .withColumns(
            {"channel": channel_key("channel"), "to_channel": channel_key("to_channel")}
        )
        .filter(~col("channel").eqNullSafe(col("to_channel")))
    )
    return _with_date_columns(valid_df, col("moved_on"))


def normalize_and_filter_channels(df: DataFrame, policy: ChannelPolicy) -> DataFrame:
    """Normalize channel names and keep only rows whose channel the policy allows."""
    return df.withColumn("channel", channel_key()).filter(
        col("channel").isin(*policy.allowed)
    )


def _with_date_columns(df: DataFrame, day: Column) -> DataFrame:
    return df.withColumns({"day": day, "month": month_of(day)})
