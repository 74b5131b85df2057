"""Tests that partition count scales with table size, keeping partitions bounded and results unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id
from stockflow.operators.rows import once
from stockflow.operators.spread import spread
from stockflow.registry import named_queries
from stockflow.sources.tables import read_table
from tests.support import collect_column, write_tables

QUERIES = named_queries()
TASK_BYTES = "stockflow.operators.spread._TASK_BYTES"


def write_sample_tables(data_dir, n_skus):
    """Write two monthly shipments and one stock count per SKU, with every shipment line duplicated."""
    items = [{"sku": f"SKU-{i}", "channel": "online", "qty": i} for i in range(n_skus)]
    lines = [
        {**item, "shipped_at": ts}
        for item in items
        for ts in ("2025-09-05", "2025-10-05")
    ]
    return write_tables(
        data_dir,
        shipment_lines=[{**line, "line_id": i} for i, line in enumerate(lines)] * 2,
        stock_counts=[
            {**item, "bin_id": i, "counted_at": "2025-10-05"}
            for i, item in enumerate(items)
        ],
    )


def max_partition_rows(df):
    return max(collect_column(df.groupBy(spark_partition_id()).count(), "count"))


@pytest.fixture
def two_sizes(spark, tmp_path, monkeypatch):
    """Two data directories: one whose shipment lines fill one task per core, and one four times as large."""
    n_cores = max(spark.sparkContext.defaultParallelism, 2)
    data_dirs = write_sample_tables(
        tmp_path / "small", 200 * n_cores
    ), write_sample_tables(tmp_path / "large", 800 * n_cores)
    monkeypatch.setattr(
        TASK_BYTES,
        (tmp_path / "small" / "shipment_lines.parquet").stat().st_size // n_cores,
    )
    return data_dirs


def test_small_and_non_file_backed_tables_are_not_repartitioned(spark, tmp_path):
    for df in (
        read_table(spark, write_sample_tables(tmp_path, 5), "shipment_lines"),
        spark.range(10**12).toDF("line_id"),
    ):
        assert spread(df, ["line_id"]) is df


def test_deduplication_partition_size_stays_bounded_as_input_grows(spark, two_sizes):
    input_dfs = [
        read_table(spark, data_dir, "shipment_lines") for data_dir in two_sizes
    ]
    small_df, large_df = (
        once(lines_df, "line_id", "channel") for lines_df in input_dfs
    )
    assert max_partition_rows(large_df) < 2 * max_partition_rows(small_df)
    assert 2 * large_df.count() == input_dfs[1].count()


@pytest.mark.parametrize("name", ["monthly_stock_sheet", "stock_count_variance"])
def test_report_partition_size_stays_bounded_as_input_grows(spark, two_sizes, name):
    small_df, large_df = (QUERIES[name](spark, data_dir) for data_dir in two_sizes)
    assert max_partition_rows(large_df) < 2 * max_partition_rows(small_df)
