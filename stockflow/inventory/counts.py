"""Stock levels from physical bin counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, count_if, lit

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy, channel_key
from stockflow.functions.columns import known
from stockflow.functions.dates import month_of, utc_day, utc_month, within_utc_days
from stockflow.inventory.ledger import channel_ledger, net_channel_change
from stockflow.operators.ordering import MONTHLY_KEY
from stockflow.operators.rows import latest, union_by_name
from stockflow.operators.series import fill_months, running_total
from stockflow.operators.spread import spread, co_partition


def last_count_of_month(counts: DataFrame, through: date | None = None) -> DataFrame:
    """Return the latest valid count per bin and month, with the SKU and normalized channel recorded on that count."""
    valid_counts = counts.filter(
        known("sku")
        & (col("qty") >= 0)
        & within_utc_days("counted_at", through=through)
    )
    return (
        valid_counts.withColumn("month", utc_month("counted_at"))
        .transform(spread, ["bin_id", "month"])
        .transform(latest, ["bin_id", "month"], by=["counted_at", "count_id"])
        .select(
            "bin_id",
            "sku",
            channel_key().alias("channel"),
            "month",
            utc_day("counted_at").alias("day"),
            "qty",
        )
    )


def counted_stock(counts: DataFrame, as_of: date) -> DataFrame:
    """Return end-of-month stock per SKU and channel, forward-filling each bin's latest count over missing months."""
    return (
        fill_months(last_count_of_month(counts, as_of), ["bin_id"], as_of)
        .groupBy(*MONTHLY_KEY)
        .agg(
            F.sum("qty").alias("qty"),
            count("*").alias("n_bins"),
            count_if(col("day") < col("month")).alias("n_carried"),
        )
    )


def count_variance(
    counts: DataFrame,
    receipts: DataFrame,
    lines: DataFrame,
    transfers: DataFrame,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare monthly counted stock with book stock on the last count date, per SKU and allowed channel.

    Counts are unioned with the daily ledger and sorted after the same day's net change, so a running total gives
    their book balance. This avoids a range join against all movements up to the count date.
    """
    partition_keys = ["sku", "channel"]
    monthly_counts = (
        last_count_of_month(counts)
        .groupBy(*MONTHLY_KEY)
        .agg(F.max("day").alias("day"), F.sum("qty").alias("counted"))
    )
    ledger = channel_ledger(receipts, lines, transfers, through=None)
    daily_changes = ledger.groupBy(*partition_keys, "day").agg(
        net_channel_change().alias("change")
    )
    return (
        union_by_name(
            *co_partition(
                [
                    monthly_counts.drop("month").withColumn("change", lit(0)),
                    daily_changes,
                ],
                partition_keys,
            )
        )
        .filter(col("channel").isin(*policy.allowed))
        .withColumn(
            "book",
            running_total("change", partition_keys, "day", asc_nulls_first("counted")),
        )
        .filter(known("counted"))
        .select(
            *partition_keys,
            month_of("day").alias("month"),
            col("day").alias("counted_on"),
            "counted",
            "book",
            (col("counted") - col("book")).alias("difference"),
        )
    )
