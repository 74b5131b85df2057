"""Resolve superseded SKUs to their current code to preserve sales history across code changes."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from stockflow.functions.columns import known
from stockflow.functions.numbers import null_to_zero
from stockflow.operators.iteration import iterate_until_convergence
from stockflow.operators.lookup import HotKeys, find_hot_keys, lookup
from stockflow.operators.rows import once
from stockflow.sources.movements import shipped
from stockflow.storage.workspace import materialize


def resolve_current_skus(catalog: DataFrame) -> DataFrame:
    """Return each catalog SKU's ``current_sku`` and the number of ``hops`` to reach it.

    A replacement chain terminates at a SKU that has no successor or is missing from the catalog. A SKU whose chain
    leads to a cycle is flagged as ``looped``, maps to itself and has null hops.

    Pointer jumping doubles the distance covered in each iteration, so a chain of n SKUs takes log2(n) iterations.
    An acyclic chain has a node at every distance from its terminal SKU, so once an iteration completes no walks, all
    remaining walks lead to cycles.
    """
    first_hops = catalog.filter(known("replaced_by")).select(
        "sku",
        col("replaced_by").alias("reached"),
        lit(1).cast("bigint").alias("hops"),
        lit(False).alias("ended"),
    )
    step = partial(_apply_pointer_jumping, hubs=find_hot_keys(first_hops, "reached"))
    walks, _ = iterate_until_convergence(first_hops, step, unfinished=~col("ended"))
    has_cycle = ~coalesce("ended", lit(True))
    return catalog.join(walks, "sku", "left").select(
        "sku",
        when(col("ended"), col("reached")).otherwise(col("sku")).alias("current_sku"),
        when(~has_cycle, null_to_zero("hops")).cast("int").alias("hops"),
        has_cycle.alias("looped"),
    )


def _apply_pointer_jumping(walks: DataFrame, hubs: HotKeys) -> DataFrame:
    """Extend each unfinished walk with the walk from its ``reached`` SKU. A SKU with no walk is terminal.

    Completed walks are excluded from the join because they would skew it on terminal SKUs. Hot keys (SKUs that
    replace many others) are salted, and adaptive query execution handles any skew on intermediate SKUs.
    """
    next_hops = walks.select(
        col("sku").alias("reached"), struct("reached", "hops", "ended").alias("onward")
    )
    extended = lookup(
        walks.filter(~col("ended")), next_hops, "reached", ["sku"], hubs
    ).select(
        "sku",
        coalesce("onward.reached", "reached").alias("reached"),
        (col("hops") + null_to_zero("onward.hops")).alias("hops"),
        coalesce("onward.ended", lit(True)).alias("ended"),
    )
    return extended.unionByName(walks.filter(col("ended")))


def compute_family_sales(
    catalog: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Return the output of ``resolve_current_skus`` with net units shipped per SKU and per ``current_sku`` family."""
    sales = once(shipped(lines, through=as_of), "line_id", "sku", "qty")
    sku_totals = sales.groupBy("sku").agg(F.sum("qty").alias("own_qty"))
    sku_sales = materialize(
        resolve_current_skus(catalog)
        .join(sku_totals, "sku", "left")
        .withColumn("own_qty", null_to_zero("own_qty")),
        "families",
    )
    family_totals = sku_sales.groupBy("current_sku").agg(
        F.sum("own_qty").alias("family_qty")
    )
    return lookup(sku_sales, family_totals, "current_sku", ["sku"]).select(
        *sku_sales.columns, "family_qty"
    )
