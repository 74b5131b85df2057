"""Measure late-arriving data to determine when a monthly report is complete and which figures need restating."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, last_day, lit, when

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.functions.dates import utc_day, within_utc_days
from stockflow.functions.numbers import total
from stockflow.operators.conform import with_month_start
from stockflow.operators.ordering import MONTHLY_KEY
from stockflow.operators.rows import once, union_by_name
from stockflow.sources.movements import normalize_and_filter_channels, shipped
from stockflow.sources.tables import MOVEMENT_COLUMNS

# Maps each count column to its grace period: the days after month end beyond which a row counts as late.
_GRACE_DAYS = {"n_late": 0, "n_late_5": 5, "n_late_30": 30}


def summarize_late_arrivals(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return total and late row counts, the number of affected SKUs and the last load date, per source and month."""
    days_late = datediff("loaded_on", last_day("month"))
    counts = {
        "n_rows": F.count("*"),
        **{name: count_if(days_late > days) for name, days in _GRACE_DAYS.items()},
    }
    return (
        union_by_name(
            *(_summarize_source_arrivals(name, df) for name, df in sources.items())
        )
        .groupBy("source", "month", "late_sku")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max("loaded_on").alias("loaded_on"),
        )
        .groupBy("source", "month")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.count("late_sku").alias("n_late_skus"),
            F.max("loaded_on").alias("complete_on"),
        )
    )


def find_restated_sales(
    lines: DataFrame,
    as_of: date,
    policy: ChannelPolicy = DEFAULT_POLICY,
    closing_days: int = 5,
) -> DataFrame:
    """Return monthly sales figures that changed after the month was closed, ``closing_days`` days after month end.

    ``reported_qty`` is the net quantity per SKU and allowed channel at close. ``current_qty`` is the same figure
    including all lines loaded through ``as_of``.
    """
    loaded_lines = shipped(lines, through=as_of).filter(
        within_utc_days("loaded_at", through=as_of)
    )
    is_late = datediff("loaded_on", last_day("month")) > closing_days
    return (
        normalize_and_filter_channels(loaded_lines, policy)
        .transform(
            once,
            "line_id",
            *MONTHLY_KEY,
            "qty",
            utc_day("loaded_at").alias("loaded_on"),
        )
        .groupBy(*MONTHLY_KEY)
        .agg(
            total("qty", where=~is_late).alias("reported_qty"),
            total("qty").alias("current_qty"),
            total("qty", where=is_late).alias("change"),
            count_if(is_late).alias("n_late_lines"),
            F.max("loaded_on").alias("last_loaded_on"),
        )
        .filter(col("change") != 0)
    )


def _summarize_source_arrivals(source_name: str, df: DataFrame) -> DataFrame:
    columns = MOVEMENT_COLUMNS[source_name]
    dated_df = with_month_start(df.filter(col(columns.date).isNotNull()), columns.date)
    late_sku = when(col("loaded_on") > last_day("month"), col("sku")).alias("late_sku")
    arrivals = once(
        dated_df.withColumn("loaded_on", utc_day("loaded_at")),
        columns.row_id,
        "month",
        "loaded_on",
        late_sku,
    )
    return arrivals.withColumn("source", lit(source_name))
