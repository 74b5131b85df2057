"""Market basket analysis: find SKUs ordered together, to identify kit candidates and sales at risk from a stock-out.

A single very large order must not incur quadratic cost. A pair that shares ``min_orders`` orders must share at least
one outside both SKUs' ``min_orders - 1`` largest orders. Each SKU therefore defers up to that many of its largest bulk
orders, candidate pairs are counted over the rest, and only those candidates are checked against the deferred orders.
The remaining items of each bulk order are split into blocks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from stockflow.functions.channels import DEFAULT_POLICY, ChannelPolicy
from stockflow.functions.columns import known
from stockflow.operators.lookup import lookup
from stockflow.operators.rows import union_by_name
from stockflow.sources.movements import normalize_and_filter_channels, shipped
from stockflow.storage.workspace import materialize

# An order with more SKUs than this is a bulk order.
_BLOCK_SKUS = 100


def find_frequent_pairs(
    lines: DataFrame,
    as_of: date,
    policy: ChannelPolicy = DEFAULT_POLICY,
    min_orders: int = 3,
) -> DataFrame:
    """Return support, confidence and lift, in both directions, for SKU pairs sharing at least ``min_orders`` orders."""
    sales = normalize_and_filter_channels(
        shipped(lines, through=as_of).filter(known("order_id") & (col("qty") > 0)),
        policy,
    )
    items = materialize(sales.select("order_id", "sku").distinct(), "order-items")
    order_sizes = materialize(
        items.groupBy("order_id").agg(count("*").alias("size")), "order-sizes"
    )
    items_with_size = lookup(
        items, order_sizes.filter(col("size") > _BLOCK_SKUS), "order_id", ["sku"]
    )
    pairs = materialize(_count_shared_orders(items_with_size, min_orders), "sku-pairs")

    sku_order_counts = materialize(
        items.groupBy("sku").agg(count("*").alias("own_orders")), "sku-orders"
    )
    total_orders = order_sizes.count()
    confidence = col("n_orders") / col("own_orders")
    return (
        union_by_name(pairs, pairs.toDF("other_sku", "sku", "n_orders"))
        .transform(lookup, sku_order_counts, "sku", ["other_sku"])
        .transform(
            lookup,
            sku_order_counts.toDF("other_sku", "other_orders"),
            "other_sku",
            ["sku"],
        )
        .select(
            "sku",
            "other_sku",
            "n_orders",
            (col("n_orders") / total_orders).alias("support"),
            confidence.alias("confidence"),
            (
                col("n_orders")
                * float(total_orders)
                / (col("own_orders") * 1.0 * col("other_orders"))
            ).alias("lift"),
        )
    )


def _count_shared_orders(items: DataFrame, min_orders: int) -> DataFrame:
    """Return one row per frequent pair with its order count. ``size`` in ``items`` is non-null only for bulk orders."""
    bulk_items = materialize(items.filter(known("size")), "bulk-items")
    size_rank = row_number().over(
        Window.partitionBy("sku").orderBy(desc("size"), "order_id")
    )
    largest_orders = bulk_items.withColumn("place", size_rank).filter(
        col("place") < min_orders
    )
    deferred_orders = largest_orders.groupBy("sku").agg(
        sort_array(collect_list("order_id")).alias("aside")
    )
    remaining_items = (
        lookup(items, deferred_orders, "sku", ["order_id"])
        .withColumn("aside", coalesce("aside", array()))
        .filter(~array_contains("aside", col("order_id")))
    )
    candidate_pairs = materialize(
        _generate_item_pairs(remaining_items)
        .groupBy("sku", "other_sku", "aside")
        .agg(count("*").alias("n_orders"))
        .filter(col("n_orders") + size("aside") >= min_orders),
        "counted-pairs",
    )
    deferred_matches = (
        candidate_pairs.select(
            "sku",
            "other_sku",
            explode("aside").alias("order_id"),
            lit(1).alias("n_orders"),
        )
        .join(bulk_items, ["order_id", "sku"], "left_semi")
        .join(
            bulk_items.withColumnRenamed("sku", "other_sku"),
            ["order_id", "other_sku"],
            "left_semi",
        )
    )
    totals = (
        union_by_name(candidate_pairs, deferred_matches)
        .groupBy("sku", "other_sku")
        .agg(F.sum("n_orders").alias("n_orders"))
    )
    return totals.filter(col("n_orders") >= min_orders)


def _generate_item_pairs(items: DataFrame) -> DataFrame:
    """Generate each order's SKU pairs, using one join key per pair of blocks to spread the work across tasks."""
    blocks = (
        items.withColumn("blocks", ceil(coalesce("size", lit(1)) / _BLOCK_SKUS))
        .groupBy(
            "order_id", "blocks", pmod(xxhash64("sku"), col("blocks")).alias("block")
        )
        .agg(collect_list(struct("sku", "aside")).alias("members"))
        .filter((col("blocks") > 1) | (size("members") > 1))
        .select(
            "order_id",
            "block",
            explode(sequence(lit(0), col("blocks") - 1)).alias("partner"),
            "members",
        )
    )
    return (
        blocks.join(
            blocks.toDF("order_id", "partner", "block", "others"),
            ["order_id", "block", "partner"],
        )
        .select(explode("members").alias("one"), "others")
        .select("one", explode("others").alias("other"))
        .filter(col("one.sku") < col("other.sku"))
        .select(
            "one.sku",
            col("other.sku").alias("other_sku"),
            array_union("one.aside", "other.aside").alias("aside"),
        )
    )
