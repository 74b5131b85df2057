"""Approximate aggregates from mergeable, bounded-size sketches, for groups too large to count or sort exactly."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    month,
    xxhash64,
)

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.functions.columns import known
from stockflow.functions.dates import utc_day, within_utc_days
from stockflow.functions.numbers import to_wide_decimal
from stockflow.operators.lookup import lookup
from stockflow.operators.rows import once
from stockflow.sources.movements import normalize_and_filter_channels, shipped

# 2**14 HyperLogLog registers take at most 16 KB, and give a standard error of 0.8%.
_REGISTER_BITS = 14

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_TOTAL = "all"


def activity_sketches(
    lines: DataFrame, as_of: date, policy: ChannelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build HLL sketches of ``orders`` and ``skus`` per allowed channel and month. Duplicate rows have no effect."""
    return (
        normalize_and_filter_channels(shipped(lines, through=as_of), policy)
        .groupBy("channel", "month")
        .agg(
            hll_sketch_agg("order_id", _REGISTER_BITS).alias("orders"),
            # Hash the SKU first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("sku"), _REGISTER_BITS).alias("skus"),
        )
    )


def estimate_distinct_activity(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct orders and SKUs by period (month, year or ``all``) and channel or ``all``."""
    year = format_string("%04d", F.year("month"))
    periods = array(format_string("%s-%02d", year, month("month")), year, lit(_TOTAL))
    return (
        sketches.withColumn("channel", explode(array("channel", lit(_TOTAL))))
        .withColumn("period", explode(periods))
        .groupBy("channel", "period")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"n_{name}")
                for name in ("orders", "skus")
            )
        )
    )


def estimate_price_quantiles(
    lines: DataFrame,
    catalog: DataFrame,
    as_of: date,
    policy: ChannelPolicy = DEFAULT_POLICY,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of selling price per category, allowed channel and year.

    Each estimate is a price observed in the group, with a normalized rank error below ``rank_error`` with very high
    probability. The sketch stores integer cents because doubles cannot represent every price exactly.
    """
    priced_lines = lines.filter(
        (col("qty") > 0)
        & known("unit_price")
        & within_utc_days("shipped_at", through=as_of)
    )
    sales = (
        normalize_and_filter_channels(priced_lines, policy)
        .select(
            "line_id",
            "sku",
            "channel",
            F.year(utc_day("shipped_at")).alias("year"),
            "unit_price",
        )
        .transform(lookup, catalog.select("sku", "category"), "sku", ["line_id"])
    )
    # The rank error of a size-k KLL sketch exceeds 3 / k about 1% of the time, and almost never exceeds 6 / k.
    sketch = kll_sketch_agg_bigint(
        (col("unit_price") * 100).cast("bigint"), math.ceil(6 / rank_error)
    )
    cents = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank))
        for name, rank in _QUANTILES.items()
    }
    return (
        once(sales, "line_id", "category", "channel", "year", "unit_price")
        .groupBy("category", "channel", "year")
        .agg(count("*").alias("n_lines"), sketch.alias("sketch"))
        .withColumns(
            {
                name: (to_wide_decimal(value) / 100).cast("decimal(18,2)")
                for name, value in cents.items()
            }
        )
        .drop("sketch")
    )


def find_heavy_hitters(
    lines: DataFrame,
    as_of: date,
    policy: ChannelPolicy = DEFAULT_POLICY,
    min_share: float = 0.005,
    share_error: float = 0.0005,
) -> DataFrame:
    """Find SKUs with at least ``min_share`` of an allowed channel's lines, using a frequent-items sketch.

    The sketch never undercounts, and overcounts by at most ``share_error`` of the lines. There are therefore no false
    negatives, and any false positive is within ``share_error`` of the threshold.
    """
    # The error is at most 3.5 / map size, and Spark makes the sketch's map larger than the number of items tracked.
    max_items_tracked = math.ceil(3.5 / share_error)
    max_heavy_hitters = math.ceil(1 / (min_share - share_error))
    top_k = call_function(
        "approx_top_k", col("sku"), lit(max_heavy_hitters), lit(max_items_tracked)
    )
    return (
        once(
            normalize_and_filter_channels(shipped(lines, through=as_of), policy),
            "line_id",
            "channel",
            "sku",
        )
        .groupBy("channel")
        .agg(count("*").alias("channel_lines"), top_k.alias("heaviest"))
        .select(
            "channel", inline("heaviest").alias("sku", "est_lines"), "channel_lines"
        )
        .filter(col("est_lines") / col("channel_lines") >= min_share)
    )
