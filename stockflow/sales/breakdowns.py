"""Sales aggregates by category, channel and month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lit,
    struct,
    when,
)

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy, channel_key
from stockflow.functions.columns import known
from stockflow.functions.numbers import safe_divide, total
from stockflow.operators.lookup import lookup
from stockflow.operators.rows import once, union_by_name
from stockflow.sources.movements import normalize_and_filter_channels, shipped

# Maps each cube dimension to the bit it sets in total_level (the grouping ID) when it is rolled up.
_DIMENSIONS = {"category": 4, "channel": 2, "month": 1}
_LEVELS = range(2 ** len(_DIMENSIONS))


def pivot_by_channel(
    lines: DataFrame, as_of: date, policy: ChannelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Pivot net units per SKU and month into one column per allowed channel, plus ``excluded`` and ``unlisted``.

    The last column is the first allowed channel's share of all allowed channels.
    """
    columns = [*policy.allowed, "excluded", "unlisted"]
    column_index = coalesce(
        *(
            when(col("channel") == channel, i)
            for i, channel in enumerate(policy.allowed)
        ),
        when(col("channel").isin(*policy.excluded), len(columns) - 2).otherwise(
            len(columns) - 1
        ),
    )
    sales = shipped(lines, through=as_of).withColumn("channel", channel_key())
    channel_units = [total("qty", where=col("place") == i) for i in range(len(columns))]
    allowed_units = total("qty", where=col("place") < len(policy.allowed))
    return (
        once(sales, "line_id", "sku", "month", column_index.alias("place"), "qty")
        .groupBy("sku", "month")
        .agg(
            *(column.alias(name) for column, name in zip(channel_units, columns)),
            F.sum("qty").alias("total_qty"),
            safe_divide(channel_units[0], allowed_units).alias(f"{columns[0]}_share"),
        )
    )


def build_sales_cube(
    lines: DataFrame,
    catalog: DataFrame,
    as_of: date,
    policy: ChannelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute net units and exact SKU and order counts for all eight grouping sets of category, channel and month.

    ``total_level`` distinguishes a subtotal from a null category. A plain cube with two distinct counts would shuffle
    every line 24 times. Here the counts are made additive first, so only the finest-grain cells are expanded eightfold.
    """
    sales = normalize_and_filter_channels(shipped(lines, through=as_of), policy)
    categories = catalog.select("sku", "category")
    sku_sales = (
        once(sales, "line_id", "sku", "channel", "month", "qty")
        .groupBy("sku", "channel", "month")
        .agg(F.sum("qty").alias("qty"))
        .join(categories, "sku", "left")
    )
    order_lines = lookup(
        sales.filter(known("order_id")), categories, "sku", ["order_id"]
    )
    orders = order_lines.select("order_id", *_DIMENSIONS).distinct()
    level = col("total_level")
    return (
        union_by_name(
            _compute_additive_distinct_counts(
                sku_sales, "sku", F.sum("qty").alias("qty")
            ),
            _compute_additive_distinct_counts(orders, "order_id"),
        )
        .withColumn("total_level", explode(lit(list(_LEVELS))))
        .withColumns(
            {
                name: when(level.bitwiseAND(bit) == 0, col(name))
                for name, bit in _DIMENSIONS.items()
            }
        )
        .groupBy("total_level", *_DIMENSIONS)
        .agg(
            F.sum("qty").alias("qty"),
            total(col("sku_counts")[level]).alias("n_skus"),
            total(col("order_id_counts")[level]).alias("n_orders"),
        )
    )


def _compute_additive_distinct_counts(
    df: DataFrame, key_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return additive distinct counts of ``key_col`` per finest-grain cell, as an array indexed by grouping level.

    At each level, a key is counted only in the cell that holds its first row within the group. ``df`` has one row per
    key and finest-grain cell, so even a heavily skewed key has few rows.
    """
    dimensions = list(_DIMENSIONS)
    is_first = {0: lit(True)}
    # Any one or two of the three dimensions form a prefix of some rotation, so three sorts cover all levels.
    for rotation in range(len(dimensions)):
        sort_cols = dimensions[rotation:] + dimensions[:rotation]
        window = Window.partitionBy(key_col).orderBy(*sort_cols)
        df = df.withColumn(f"before_{rotation}", lag(struct(*sort_cols)).over(window))
        prev_row = col(f"before_{rotation}")
        level = max(_LEVELS)
        is_first[level] = prev_row.isNull()
        for name in sort_cols[:-1]:
            is_first[level - _DIMENSIONS[name]] = is_first[level] | ~prev_row[
                name
            ].eqNullSafe(col(name))
            level -= _DIMENSIONS[name]
    counts = array(*(count_if(is_first[level]) for level in _LEVELS))
    return df.groupBy(*dimensions).agg(counts.alias(f"{key_col}_counts"), *extra_aggs)
