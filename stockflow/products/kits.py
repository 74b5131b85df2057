"""Explode sales of nested kits into demand for their leaf component SKUs."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stockflow.functions.numbers import total
from stockflow.operators.iteration import iterate_until_convergence
from stockflow.operators.lookup import HotKeys, find_hot_keys, lookup
from stockflow.operators.rows import once, union_by_name
from stockflow.sources.movements import shipped
from stockflow.storage.workspace import materialize


def compute_component_demand(
    components: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Return monthly units per leaf SKU, sold directly (``direct_qty``) and as part of kits (``kit_qty``).

    Monthly totals are propagated one level at a time and aggregated after each level, so the cost scales with the
    number of kit-component edges rather than the number of paths through the graph.
    """
    kit_components, depth = resolve_kit_components(components)
    sales = once(shipped(lines, through=as_of), "line_id", "sku", "month", "qty")
    levels = [
        materialize(
            sales.groupBy("sku", "month").agg(F.sum("qty").alias("qty")),
            "monthly-sales",
        )
    ]
    hot_keys = find_hot_keys(kit_components, "sku")
    for _ in range(depth):
        levels.append(
            materialize(
                _propagate_demand(levels[-1], kit_components, hot_keys), "kit-demand"
            )
        )
    is_direct = col("level") == 0
    return (
        union_by_name(
            *(
                demand.withColumn("level", lit(level))
                for level, demand in enumerate(levels)
            )
        )
        .groupBy("sku", "month")
        .agg(
            total("qty", where=is_direct).alias("direct_qty"),
            total("qty", where=~is_direct).alias("kit_qty"),
        )
        .join(kit_components.select("sku").distinct(), "sku", "left_anti")
    )


def resolve_kit_components(components: DataFrame) -> tuple[DataFrame, int]:
    """Return ``sku``, ``component`` and ``units`` for acyclic kits, and an upper bound on their nesting depth.

    Duplicate kit-component pairs use the maximum quantity. Kits whose components lead to a cycle cannot be exploded
    and are excluded. They are detected by iteratively pruning edges to leaf components: any remaining edge is part
    of a cycle or leads to one.
    """
    edges = (
        components.filter(col("qty") > 0)
        .groupBy(col("kit_sku").alias("sku"), col("component_sku").alias("component"))
        .agg(F.max("qty").alias("units"))
    )
    prune_leaves = partial(
        _prune_leaf_components, common_parts=find_hot_keys(edges, "component")
    )
    cyclic_edges, depth = iterate_until_convergence(
        edges.select("sku", "component"), prune_leaves
    )
    acyclic_edges = (
        _flag_kits(edges, "sku", among=cyclic_edges)
        .filter(col("is_kit").isNull())
        .drop("is_kit")
    )
    return materialize(acyclic_edges, "kits"), depth


def _propagate_demand(
    demand: DataFrame, kit_components: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Convert monthly kit demand into monthly demand for the kits' direct components."""
    return (
        lookup(kit_components, demand, "sku", ["component"], hot_keys)
        .filter(col("month").isNotNull())
        .groupBy(col("component").alias("sku"), "month")
        .agg(F.sum(col("qty") * col("units")).alias("qty"))
    )


def _prune_leaf_components(entries: DataFrame, common_parts: HotKeys) -> DataFrame:
    return (
        _flag_kits(entries, "component", among=entries, hot=common_parts)
        .filter(col("is_kit"))
        .drop("is_kit")
    )


def _flag_kits(
    entries: DataFrame, column: str, among: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add ``is_kit``: true if the SKU in ``column`` appears as a kit in ``among``, otherwise null."""
    kits = among.select(col("sku").alias(column), lit(True).alias("is_kit")).distinct()
    return lookup(entries, kits, column, ["sku", "component"], hot)
