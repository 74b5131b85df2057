"""Tests that approximate reports match the exact results within their error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from stockflow.sales.queries import (
    approx_distinct_activity,
    approx_heavy_skus,
    approx_price_quantiles,
)
from stockflow.sales.sketches import (
    activity_sketches,
    estimate_distinct_activity,
    find_heavy_hitters,
)
from tests.support import day, duckdb_result, rows

SALES_CTE = r"""
    WITH sales AS (
        SELECT DISTINCT line_id, order_id, sku, qty, unit_price, CAST(shipped_at AS DATE) AS day,
            lower(regexp_replace(l.channel, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')) AS cleaned
        FROM shipment_lines l
        WHERE day <= DATE '2025-10-28' AND qty IS NOT NULL AND cleaned IN ('online', 'retail', 'wholesale')
    )
"""


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_lines(spark):
    """Lines whose SKU and order cardinality far exceeds sketch capacity. Two SKUs straddle the 0.5% threshold."""
    bucket = col("id") % 1000
    sku = when(bucket < 5, "on the limit").when(
        (bucket < 9) & (col("id") > 9), "just too few"
    )
    return spark.range(200_000).select(
        col("id").alias("line_id"),
        col("id").alias("order_id"),
        sku.otherwise(col("id").cast("string")).alias("sku"),
        lit("online").alias("channel"),
        timestamp_seconds(col("id") * 20).alias("shipped_at"),
        lit(1).alias("qty"),
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT channel, period, count(DISTINCT order_id), count(DISTINCT sku)
        FROM (
            SELECT *, unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period
            FROM (SELECT *, unnest([cleaned, 'all']) AS channel FROM sales WHERE sku IS NOT NULL)
        )
        GROUP BY ALL
    """
    exact_counts = rows(duckdb_result(data_dir, SALES_CTE + exact_sql))
    expected = {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact_counts
    }
    assert {
        row[:2]: row[2:] for row in rows(approx_distinct_activity(spark, data_dir))
    } == expected


def test_sketches_have_bounded_size_and_are_mergeable(many_lines):
    sketches_df = activity_sketches(many_lines, day("1970-12-31"))
    assert all(
        len(order_sketch) < 17_000 and len(sku_sketch) < 17_000
        for _, _, order_sketch, sku_sketch in rows(sketches_df)
    )
    totals = {row[:2]: row[2:] for row in rows(estimate_distinct_activity(sketches_df))}
    assert totals["all", "1970"] == pytest.approx((200_000, 198_206), rel=0.05)


def test_price_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, data_dir
):
    exact_sql = """
        SELECT category, cleaned, year(day), list(unit_price)
        FROM sales LEFT JOIN sku_catalog USING (sku)
        WHERE qty > 0 AND unit_price IS NOT NULL
        GROUP BY ALL
    """
    prices_by_group = {
        row[:3]: row[3] for row in rows(duckdb_result(data_dir, SALES_CTE + exact_sql))
    }
    actual = {row[:3]: row[3:] for row in rows(approx_price_quantiles(spark, data_dir))}
    assert actual.keys() == prices_by_group.keys()
    for key, (n_lines, *estimates) in actual.items():
        prices = prices_by_group[key]
        assert n_lines == len(prices)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip([0.1, 0.5, 0.9], estimates):
            assert estimate in prices
            assert (
                sum(price < estimate for price in prices) <= (quantile + 0.01) * n_lines
            )
            assert (
                sum(price <= estimate for price in prices)
                >= (quantile - 0.01) * n_lines
            )


def test_heavy_hitters_include_all_frequent_skus_and_exclude_infrequent_skus(
    spark, data_dir
):
    exact_sql = """
        SELECT cleaned, sku, count(*), CAST(sum(count(*)) OVER (PARTITION BY cleaned) AS BIGINT)
        FROM sales WHERE sku IS NOT NULL GROUP BY cleaned, sku
    """
    exact_counts = {
        row[:2]: row[2:] for row in rows(duckdb_result(data_dir, SALES_CTE + exact_sql))
    }
    actual = {row[:2]: row[2:] for row in rows(approx_heavy_skus(spark, data_dir))}
    assert actual.keys() >= {
        key
        for key, (sku_count, channel_total) in exact_counts.items()
        if 200 * sku_count >= channel_total
    }
    for key, (estimate, channel_lines) in actual.items():
        sku_count, channel_total = exact_counts[key]
        assert channel_lines == channel_total
        assert sku_count >= 0.004 * channel_total
        assert abs(estimate - sku_count) <= 0.001 * channel_total


def test_heavy_hitter_threshold_holds_when_sketch_capacity_is_exceeded(many_lines):
    assert rows(find_heavy_hitters(many_lines, day("1970-12-31"))) == [
        ("online", "on the limit", pytest.approx(1050, abs=50), 200_000)
    ]
