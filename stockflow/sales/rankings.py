"""Rank and classify SKUs by revenue without sorting all SKUs in a single partition."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    avg,
    broadcast,
    col,
    count,
    desc,
    lit,
    row_number,
    sqrt,
    var_pop,
    when,
)

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.functions.numbers import MONEY, money_total, safe_divide
from stockflow.operators.channels import drop_excluded
from stockflow.operators.ordering import with_exclusive_prefix_sums
from stockflow.operators.rows import once
from stockflow.periods import complete_months
from stockflow.sources.movements import normalize_and_filter_channels, posted
from stockflow.storage.workspace import checkpoint

_RANKING_KEY = ["channel", "month"]
_CLASSIFICATION_MONTHS = 12


def rank_skus_by_revenue(
    postings: DataFrame,
    as_of: date,
    policy: ChannelPolicy = DEFAULT_POLICY,
    places: int = 10,
) -> DataFrame:
    """Return the top SKUs by revenue per allowed channel and month, with revenue share and previous-month rank.

    Only SKUs with positive revenue are ranked, and ties are broken by ascending SKU. The previous rank may be far
    outside the top ``places``, so it is computed by counting higher-ranked SKUs. Every broadcast DataFrame has at most
    ``places`` rows per allowed channel and month.
    """
    sales = normalize_and_filter_channels(posted(postings, through=as_of), policy)
    sku_revenue = checkpoint(
        once(sales, "posting_id", "sku", *_RANKING_KEY, "amount")
        .groupBy("sku", *_RANKING_KEY)
        .agg(money_total("amount").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    # Spark pushes down the rank limit, so only each task's top rows are shuffled.
    rank = row_number().over(
        Window.partitionBy(*_RANKING_KEY).orderBy(desc("revenue"), "sku")
    )
    top_skus = checkpoint(
        sku_revenue.withColumn("place", rank).filter(col("place") <= places)
    )
    group_totals = sku_revenue.groupBy(*_RANKING_KEY).agg(
        F.sum("revenue").alias("board_revenue")
    )
    return (
        top_skus.join(broadcast(group_totals), _RANKING_KEY)
        .join(
            broadcast(_get_previous_month_ranks(top_skus, sku_revenue)),
            [*_RANKING_KEY, "sku"],
            "left",
        )
        .select(
            *_RANKING_KEY,
            "place",
            "sku",
            "revenue",
            safe_divide("revenue", "board_revenue").alias("share"),
            "prev_place",
        )
    )


def _get_previous_month_ranks(top_skus: DataFrame, sku_revenue: DataFrame) -> DataFrame:
    prev_revenue = sku_revenue.withColumn("month", add_months("month", 1))
    top_sku_prev_revenue = prev_revenue.join(
        broadcast(top_skus.select(*_RANKING_KEY, "sku")),
        [*_RANKING_KEY, "sku"],
        "left_semi",
    )
    peer_skus = prev_revenue.withColumnsRenamed(
        {"sku": "rival", "revenue": "rival_revenue"}
    )
    ranks_at_or_above = (col("rival_revenue") > col("revenue")) | (
        (col("rival_revenue") == col("revenue")) & (col("rival") <= col("sku"))
    )
    return (
        peer_skus.join(broadcast(top_sku_prev_revenue), _RANKING_KEY)
        .filter(ranks_at_or_above)
        .groupBy(*_RANKING_KEY, "sku")
        .agg(count("*").cast("int").alias("prev_place"))
    )


def classify_abc_xyz(
    postings: DataFrame, as_of: date, policy: ChannelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Classify SKUs by revenue share (ABC) and revenue variability (XYZ) over the last twelve complete months.

    In descending revenue order, class A SKUs start within the first 80% of cumulative revenue and class B within 95%.
    ``variation`` is the coefficient of variation of monthly revenue: X is below 0.5 and Y below 1.
    """
    period_postings = drop_excluded(
        posted(postings, *complete_months(as_of, _CLASSIFICATION_MONTHS)), policy
    )
    # Treat months without postings as a second, all-zero group and compute the combined variance of both groups.
    active_share = count("*") / _CLASSIFICATION_MONTHS
    amount = col("amount").cast("double")
    variance = active_share * (var_pop(amount) + (1 - active_share) * avg(amount) ** 2)
    sku_stats = (
        once(period_postings, "posting_id", "sku", "month", "amount")
        .groupBy("sku", "month")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("sku")
        .agg(money_total("amount").alias("revenue"), sqrt(variance).alias("deviation"))
        .filter(col("revenue") > 0)
    )
    ranked, grand_totals = with_exclusive_prefix_sums(
        sku_stats, [desc("revenue"), asc("sku")], {"before": "revenue"}
    )
    total_revenue = lit(grand_totals["before"]).cast(MONEY)
    scaled_prefix_sum = col("before") * 100
    variation = safe_divide(col("deviation") * _CLASSIFICATION_MONTHS, "revenue")
    rounded_variation = F.round(variation, 6)
    return ranked.select(
        "sku",
        "revenue",
        safe_divide("before", total_revenue).alias("share_before"),
        when(scaled_prefix_sum < total_revenue * 80, "A")
        .when(scaled_prefix_sum < total_revenue * 95, "B")
        .otherwise("C")
        .alias("abc"),
        variation.alias("variation"),
        when(rounded_variation < 0.5, "X")
        .when(rounded_variation < 1, "Y")
        .otherwise("Z")
        .alias("xyz"),
    )
