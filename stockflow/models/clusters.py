"""Cluster SKUs by monthly sales profile, so that each cluster can be planned with one seasonal pattern."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    transform,
)

from stockflow.functions.numbers import total
from stockflow.operators.rows import once
from stockflow.sources.movements import shipped
from stockflow.storage.workspace import checkpoint

_MONTHS = range(12)
_SKUS_PER_TASK = 250_000


def seasonal_clusters(
    lines: DataFrame,
    since: date,
    through: date,
    clusters: int = 6,
    min_units: int = 50,
    seed: int = 1,
) -> DataFrame:
    """Return each SKU's k-means ``cluster`` and the Euclidean ``distance`` from its profile to the centroid.

    A profile is the SKU's share of units sold in each calendar month. SKUs below ``min_units`` are excluded.
    """
    profiles = checkpoint(_build_seasonal_profiles(lines, since, through, min_units))
    assignments = _assign_clusters(profiles, clusters, seed)
    centroids = assignments.groupBy("cluster").agg(
        array(*(avg(col("profile")[month]) for month in _MONTHS)).alias("centre")
    )
    distance = sqrt(
        sum((col("profile")[month] - col("centre")[month]) ** 2 for month in _MONTHS)
    )
    return assignments.join(broadcast(centroids), "cluster").select(
        "sku", "total_qty", "peak_month", "cluster", distance.alias("distance")
    )


def _build_seasonal_profiles(
    lines: DataFrame, since: date, through: date, min_units: int
) -> DataFrame:
    sales = shipped(lines, since, through).filter(col("qty") > 0)
    monthly_units = array(
        *(total("qty", where=col("calendar_month") == month + 1) for month in _MONTHS)
    )
    return (
        once(sales, "line_id", "sku", F.month("day").alias("calendar_month"), "qty")
        .groupBy("sku")
        .agg(F.sum("qty").alias("total_qty"), monthly_units.alias("units"))
        .filter(col("total_qty") >= min_units)
        .select(
            "sku",
            "total_qty",
            array_position("units", array_max("units")).cast("int").alias("peak_month"),
            transform("units", lambda qty: qty / col("total_qty")).alias("profile"),
        )
    )


def _assign_clusters(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    n_skus = profiles.count()
    if not n_skus:
        return profiles.withColumn("cluster", lit(0))
    # Initial centroids are sampled per partition, so reproducibility needs deterministic partitioning and row order.
    partitioned = profiles.repartition(
        math.ceil(n_skus / _SKUS_PER_TASK), "sku"
    ).sortWithinPartitions("sku")
    training = checkpoint(partitioned).withColumn(
        "features", array_to_vector("profile")
    )
    # The default block solver fails when there are fewer distinct profiles than clusters.
    return (
        KMeans(k=clusters, seed=seed, solver="row", predictionCol="cluster")
        .fit(training)
        .transform(training)
    )
