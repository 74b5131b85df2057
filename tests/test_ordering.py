from __future__ import annotations

import math
from decimal import Decimal
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, spark_partition_id

from stockflow import sort_by_keys, with_row_index, write_sorted
from stockflow.operators.ordering import (
    with_key_total_before,
    with_exclusive_prefix_sums,
)
from stockflow.operators.queries import clean_monthly_table, key_sort
from stockflow.operators.schema import SchemaMismatchError
from tests.support import assert_rows, collect_column, make_df, physical_plan, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def nulls_last(values):
    return [(value is None, value) for value in values]


def test_sort_is_stable_and_orders_by_code_point_with_nulls_last(spark):
    df = make_df(
        spark,
        "id INT, sku STRING, channel STRING, month DATE",
        (0, None, "online", "2025-01-01"),
        (1, "a", "online", "2025-01-01"),
        (2, "B", None, "2025-01-01"),
        (3, "B", "online", None),
        (5, "B", "online", "2025-02-01"),
        (4, "B", "online", "2025-02-01"),
        (6, "B", "online", "2025-01-01"),
        (7, "\U0001f375", "", None),
        (8, "Ａ", "", None),
    )
    assert collect_column(sort_by_keys(df), "id") == [6, 5, 4, 3, 2, 1, 8, 7, 0]
    assert collect_column(sort_by_keys(df, ties=["id"]), "id") == [
        6,
        4,
        5,
        3,
        2,
        1,
        8,
        7,
        0,
    ]


def test_sort_uses_one_shuffle_and_limit_returns_first_rows(spark):
    sorted_df = sort_by_keys(
        spark.range(1000).select((col("id") * 37 % 1000).cast("double").alias("key")),
        ["key"],
    )
    assert physical_plan(sorted_df).count("rangepartitioning(") == 1
    assert rows(sorted_df.limit(300).agg(F.max("key"))) == [(299,)]


def test_nan_ties_with_null(spark):
    df = make_df(
        spark,
        "id INT, rate DOUBLE",
        (3, math.nan),
        (2, None),
        (1, math.nan),
        (4, math.inf),
    )
    assert collect_column(sort_by_keys(df, ["rate"], ["id"]), "id") == [4, 1, 2, 3]


def test_missing_sort_key_raises_and_empty_keys_preserve_order(spark):
    df = make_df(spark, "sku STRING", ["B"], ["A"])
    with pytest.raises(SchemaMismatchError, match="'channel'"):
        sort_by_keys(df)
    assert rows(with_row_index(df, keys=[])) == [(0, "B"), (1, "A")]


@given(
    st.lists(
        st.tuples(
            st.none() | st.text("aB茶", max_size=2), st.none() | st.integers(0, 3)
        )
    ),
    st.integers(1, 9),
)
def test_row_index_follows_sort_order_regardless_of_partitioning(
    spark, records, n_partitions
):
    df = make_df(spark, "sku STRING, n INT", *records).repartition(n_partitions)
    expected = [
        (index, *record) for index, record in enumerate(sorted(records, key=nulls_last))
    ]
    assert rows(with_row_index(df, ["sku", "n"])) == expected


def test_row_index_distributes_skewed_key_across_partitions(spark):
    indexed_df = with_row_index(
        spark.range(0, 8000, numPartitions=8).select(lit("hot").alias("sku")), ["sku"]
    )
    assert collect_column(indexed_df, "row_index") == list(range(8000))
    assert (
        max(collect_column(indexed_df.groupBy(spark_partition_id()).count(), "count"))
        <= 2000
    )
    assert "SinglePartition" not in physical_plan(indexed_df)


def test_exclusive_prefix_sums_accumulate_across_range_partitions(spark):
    amounts = [Decimal(i * 37 % 101) / 4 for i in range(200)]
    df = make_df(
        spark, "id INT, amount DECIMAL(18,2)", *enumerate(amounts), (200, None)
    ).repartition(5)
    result, grand_totals = with_exclusive_prefix_sums(
        df, [asc("id")], {"before": "amount", "ids": "id"}
    )
    assert collect_column(result.orderBy("id"), "before") == list(
        accumulate(amounts, initial=0)
    )
    assert grand_totals == {"before": sum(amounts), "ids": sum(range(201))}


def test_running_total_distributes_skewed_key_and_matches_window_sum(spark):
    events = spark.range(4000).selectExpr(
        "if(id % 4 = 0, id % 40, 20) AS sku", "id", "id % 7 - 3 AS qty"
    )
    preceding_window = (
        Window.partitionBy("sku")
        .orderBy(desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result = with_key_total_before(events, "sku", [desc("id")], "qty", "before")
    assert_rows(
        result,
        rows(
            events.withColumn("before", F.sum("qty").over(preceding_window)).fillna(0)
        ),
    )
    assert (
        max(
            collect_column(
                result.groupBy(spark_partition_id()).agg(
                    count("*").alias("n"), F.max("before")
                ),
                "n",
            )
        )
        < 2000
    )


def test_output_files_are_globally_sorted_in_filename_order(
    spark, awkward_dir, tmp_path
):
    result = key_sort(spark, awkward_dir, store=str(tmp_path / "sorted"))
    assert "Exchange" not in physical_plan(result)
    result_rows = rows(result)
    files = sorted((tmp_path / "sorted").glob("*.parquet"))
    assert len(files) > 1
    assert (
        [row for file in files for row in rows(pq.read_table(file))]
        == result_rows
        == sorted(result_rows, key=nulls_last)
    )


def test_write_sorted_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_sorted(spark.range(3), str(tmp_path), ["id"])


def test_clean_monthly_table_is_ordered_by_row_index(spark, awkward_dir):
    indexes = collect_column(clean_monthly_table(spark, awkward_dir), "row_index")
    assert indexes == list(range(len(indexes)))
