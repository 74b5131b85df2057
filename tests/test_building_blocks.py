from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from stockflow import periods
from stockflow.concurrency import run_concurrently
from stockflow.operators.lookup import find_hot_keys, lookup
from stockflow.operators.rows import latest
from stockflow.operators.series import fill_months
from stockflow.products.kits import compute_component_demand
from stockflow.products.successors import resolve_current_skus
from tests.support import (
    assert_rows,
    collect_column,
    day,
    make_df,
    physical_plan,
    rows,
    source,
)


@pytest.mark.parametrize(
    ("as_of", "month_end", "quarter_start", "last_year"),
    [
        ("2025-10-28", "2025-09-30", "2025-07-01", ("2024-01-01", "2024-09-30")),
        ("2025-02-28", "2025-02-28", "2024-12-01", ("2024-01-01", "2024-02-29")),
        ("2025-01-15", "2024-12-31", "2024-10-01", ("2023-01-01", "2023-12-31")),
    ],
)
def test_periods_end_with_last_complete_month(
    as_of, month_end, quarter_start, last_year
):
    assert periods.complete_months(day(as_of), 3) == (
        day(quarter_start),
        day(month_end),
    )
    assert periods.year_to_date(day(as_of), years_back=1) == tuple(map(day, last_year))


def test_monthly_dates_clamp_to_month_end():
    expected = [day("2024-01-30"), day("2024-02-29"), day("2024-03-30")]
    assert periods.same_day_each_month(day("2024-03-30"), 3) == expected


def test_fill_months_forward_fills_balances_and_zero_fills_flows(spark):
    schema = "sku STRING, month DATE, sold INT, stock INT"
    monthly = make_df(
        spark, schema, (None, "2024-12-01", 2, 8), (None, "2025-02-01", 3, 5)
    )
    expected = [
        (None, day("2024-12-01"), 2, 8),
        (None, day("2025-01-01"), 0, 8),
        (None, day("2025-02-01"), 3, 5),
    ]
    assert_rows(fill_months(monthly, ["sku"], flows=["sold"]), expected)
    assert_rows(
        fill_months(monthly, ["sku"], day("2025-03-15"), ["sold"]),
        [*expected, (None, day("2025-03-01"), 0, 5)],
    )
    assert_rows(
        fill_months(
            monthly, ["sku"], day("2025-03-15"), ["sold"], only=col("stock") > 5
        ),
        expected[:2],
    )


def test_latest_applies_partial_window_limit_before_shuffle(spark):
    result = latest(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], by=["id"]
    )
    assert_rows(result, [(98, 0), (99, 1)])
    assert "row_number(), 1, Partial" in physical_plan(result)


def test_non_broadcast_lookup_salts_hot_and_null_keys(spark, without_broadcasts):
    key = when(col("id") % 10 < 5, 7).when(col("id") % 10 < 6, col("id"))
    facts = spark.range(0, 20_000, numPartitions=1).withColumn("key", key)
    dimension = spark.range(1000).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lookup(facts, dimension, "key", ["id"])
        assert_rows(joined, rows(facts.join(dimension, "key", "left")))
        assert (
            max(collect_column(joined.groupBy(spark_partition_id()).count(), "count"))
            < 8000
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_only_hot_keys_are_salted_in_proportion_to_frequency(spark, without_broadcasts):
    uniform = spark.range(8000).withColumn("key", col("id") % 100)
    assert "Generate" not in physical_plan(
        lookup(uniform, uniform.select("key").distinct(), "key", ["id"])
    )
    skewed = uniform.withColumn(
        "key", when(col("id") < 4000, -1).when(col("id") >= 6000, col("key"))
    )
    assert find_hot_keys(skewed, "key") == {-1: 8, None: 4}


def test_dimension_is_broadcast_only_when_measured_size_is_small(spark):
    facts = spark.range(10**6)
    for width, is_broadcast in [(10, True), (20_000, False)]:
        dimension = (
            spark.range(10**6)
            .filter("id < 1000")
            .withColumn("text", repeat(lit("x"), width))
        )
        assert (
            "Broadcast" in physical_plan(lookup(facts, dimension, "id", ["id"]))
        ) == is_broadcast


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0])


def test_successor_resolution_distinguishes_long_chains_from_cycles(spark):
    chain = [{"sku": f"c{i}", "replaced_by": f"c{i + 1}"} for i in range(70)]
    cycle = [{"sku": f"l{i}", "replaced_by": f"l{i % 40 + 1}"} for i in range(41)]
    expected = [(f"c{i}", "c70", 70 - i, False) for i in range(70)]
    expected += [(record["sku"], record["sku"], None, True) for record in cycle]
    assert_rows(
        resolve_current_skus(source(spark, "sku_catalog", *chain, *cycle)), expected
    )


def test_component_demand_sums_over_all_paths_in_nested_kits(spark):
    depth = 10
    kit_components = [
        {
            "kit_sku": f"{prefix}{level}",
            "component_sku": f"{child_prefix}{level + 1}",
            "qty": 1,
        }
        for level in range(depth)
        for prefix in "ab"
        for child_prefix in "ab"
    ]
    lines = source(
        spark, "shipment_lines", {"sku": "a0", "shipped_at": "2025-01-05", "qty": 3}
    )
    demand = compute_component_demand(
        source(spark, "kit_components", *kit_components), lines, day("2025-01-31")
    )
    assert_rows(
        demand,
        [
            (f"{prefix}{depth}", day("2025-01-01"), 0, 3 * 2 ** (depth - 1))
            for prefix in "ab"
        ],
    )
