"""Global ordering operations: sorting, row numbers and running totals.

An unpartitioned window, or one partitioned by a skewed key, would send too many rows to one task. Instead the table
is range-partitioned by the sort order and checkpointed, so that every later read sees the same partitions. Each
partition's starting offset is then computed from one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
)

from stockflow.functions.columns import known
from stockflow.functions.numbers import null_to_zero
from stockflow.operators.schema import require_field, values_of
from stockflow.storage.workspace import checkpoint

# The key columns of a monthly table, also used as its default sort order.
MONTHLY_KEY = ("sku", "channel", "month")

# The column holding each row's range partition ID. IDs follow the sort order.
RANGE_ID_COLUMN = "_range"


def sort_by_keys(
    table: DataFrame, keys: Sequence[str] = MONTHLY_KEY, ties: Sequence[str] = ()
) -> DataFrame:
    """Sort ascending by ``keys`` and then ``ties``, with null and NaN last and strings compared by code point.

    The sort is stable: tied rows keep their order in ``table``. A missing column raises an error. With no sort
    columns, the table is returned unchanged.
    """
    order = [
        values_of(require_field(table, name)).asc_nulls_last()
        for name in (*keys, *ties)
    ]
    if not order:
        return table
    # Using the input partition ID as the last key spreads tied rows across ranges. Row order may change on a task
    # retry, so it must not affect the partitioning. The repartition and the sort share one shuffle.
    return (
        table.withColumns(
            {"_source": spark_partition_id(), "_arrival": monotonically_increasing_id()}
        )
        .repartitionByRange(*order, "_source")
        .orderBy(*order, "_source", "_arrival")
        .drop("_source", "_arrival")
    )


def write_sorted(
    table: DataFrame,
    output_dir: str,
    keys: Sequence[str] = MONTHLY_KEY,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Write a sorted table to a new Parquet directory and return the sorted rows. File names follow the sort order.

    The files and the result come from one checkpoint, since reading the files back would not preserve their order.
    """
    sorted_table = checkpoint(sort_by_keys(table, keys, ties))
    sorted_table.write.parquet(str(output_dir))
    return sorted_table


def with_row_index(
    table: DataFrame,
    keys: Sequence[str] = MONTHLY_KEY,
    ties: Sequence[str] = (),
    name: str = "row_index",
) -> DataFrame:
    """Sort with ``sort_by_keys`` and prepend a consecutive, zero-based row index."""
    partitioned = checkpoint(
        sort_by_keys(table, keys, ties)
        .drop(name)
        .withColumns(
            {
                RANGE_ID_COLUMN: spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    summaries = _summarize_ranges(
        partitioned, count("*").alias("size"), F.min("_place").alias("first_place")
    )
    start_indices = accumulate(
        (summary.size if summary else 0 for summary in summaries), initial=0
    )
    offsets = [
        start - summary.first_place if summary else 0
        for start, summary in zip(start_indices, summaries)
    ]
    index = col("_place") + _look_up_by_range(offsets, "bigint")
    return partitioned.select(index.alias(name), "*").drop(RANGE_ID_COLUMN, "_place")


def in_ranges(table: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition the table by ``order``, add the partition ID as ``RANGE_ID_COLUMN`` and checkpoint the result."""
    return checkpoint(
        table.repartitionByRange(*order).withColumn(
            RANGE_ID_COLUMN, spark_partition_id()
        )
    )


def with_key_total_before(
    table: DataFrame, key: str, order: Sequence[Column], measure: str, name: str
) -> DataFrame:
    """Add the sum of ``measure`` over the preceding rows with the same non-null ``key``. Handles skewed keys.

    ``order`` must be unique within each key.
    """
    partitioned = in_ranges(table, [asc(key), *order])
    preceding_ranges = (
        Window.partitionBy(key)
        .orderBy(RANGE_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(key, RANGE_ID_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first key can appear in earlier partitions, so this has at most one row per partition.
    offsets = (
        partitioned.groupBy(key, RANGE_ID_COLUMN)
        .agg(F.sum(measure).alias("_total"))
        .select(
            key,
            RANGE_ID_COLUMN,
            F.sum("_total").over(preceding_ranges).alias("_carried"),
        )
        .filter(known("_carried"))
    )
    prefix_sum = null_to_zero("_carried") + null_to_zero(
        F.sum(measure).over(preceding_rows)
    )
    return partitioned.join(broadcast(offsets), [key, RANGE_ID_COLUMN], "left").select(
        *table.columns, prefix_sum.alias(name)
    )


def with_exclusive_prefix_sums(
    table: DataFrame, order: Sequence[Column], sums: Mapping[str, str]
) -> tuple[DataFrame, dict[str, int | Decimal]]:
    """Add the sum of each measure over all preceding rows. ``sums`` maps output column names to measures.

    ``order`` must be unique across all rows. Also returns the grand totals, keyed by output column name.
    """
    partitioned = in_ranges(table, order)
    aggregates = [
        null_to_zero(F.sum(measure)).alias(name) for name, measure in sums.items()
    ]
    summaries = _summarize_ranges(partitioned, *aggregates)
    preceding_rows = (
        Window.partitionBy(RANGE_ID_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    columns, grand_totals = {}, {}
    for name, dtype in partitioned.agg(*aggregates).dtypes:
        *offsets, grand_totals[name] = accumulate(
            (summary[name] if summary else 0 for summary in summaries), initial=0
        )
        columns[name] = (
            _look_up_by_range(offsets, dtype)
            + null_to_zero(F.sum(sums[name]).over(preceding_rows))
        ).cast(dtype)
    return partitioned.withColumns(columns).drop(RANGE_ID_COLUMN), grand_totals


def _summarize_ranges(partitioned: DataFrame, *aggregates: Column) -> list[Row | None]:
    """Collect one summary row per range partition, regardless of table size, with None for an empty partition."""
    summary_by_range = {
        row[RANGE_ID_COLUMN]: row
        for row in partitioned.groupBy(RANGE_ID_COLUMN).agg(*aggregates).collect()
    }
    return [
        summary_by_range.get(range_id)
        for range_id in range(max(summary_by_range, default=0) + 1)
    ]


def _look_up_by_range(values: Sequence[int | Decimal], dtype: str) -> Column:
    """Index ``values`` by the row's range ID. The list is one string literal that Spark constant-folds to an array."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{dtype}>")[
        col(RANGE_ID_COLUMN)
    ]
