"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from stockflow.llm.batches import rebatch_by_key
from stockflow.llm.joins import broadcast_if_small, stored
from stockflow.storage.workspace import materialize

EDGE_SCHEMA = "node BIGINT, root BIGINT"

_CHUNK_BYTES = 1 << 24


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots get no row of their own.

    Takes edges between ``node`` and ``root``. Each iteration contracts every partition's edges into stars, then
    redirects edges from a root to that root's parent. Edges are partitioned by their larger endpoint, so even a root
    with a third of all nodes does not cause skew. Each iteration is materialized in the shared directory.
    """
    # After this local contraction, a node is the larger endpoint of at most one edge per chunk.
    edges = edges.sortWithinPartitions("node").mapInArrow(
        _contract_to_stars, EDGE_SCHEMA
    )
    while True:
        oriented = edges.select(
            greatest("node", "root").alias("node"), least("node", "root").alias("root")
        )
        stars = materialize(
            oriented.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_to_stars, EDGE_SCHEMA),
            "stars",
        )
        endpoints = array(
            struct(col("node").alias("id"), col("root").alias("above")),
            struct(col("root").alias("id"), lit(None).cast("bigint").alias("above")),
        )
        unconverged, n_unconverged = stored(
            stars.select(inline(endpoints))
            .groupBy("id")
            .agg(F.min("above").alias("above"), count("*").alias("links"))
            .filter("above IS NOT NULL AND links > 1")
            .select(col("id").alias("root"), "above"),
            "unsettled-nodes",
        )
        if not n_unconverged:
            return stars
        with_parents = stars.join(
            broadcast_if_small(unconverged, n_unconverged), "root", "left"
        )
        edges = with_parents.select("node", coalesce("above", "root").alias("root"))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_key(batches, ["node"], _CHUNK_BYTES):
        nodes, endpoints = np.unique(
            [chunk["node"].to_numpy(), chunk["root"].to_numpy()], return_inverse=True
        )
        parents = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            endpoints = parents[endpoints]
        is_child = parents != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[is_child], "root": nodes[parents[is_child]]}
        )
