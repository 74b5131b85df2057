"""Link group members by a pairwise predicate without materializing all pairs or loading a large group into one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stockflow.llm.batches import concat_ranges, run_starts, rebatch_by_key
from stockflow.llm.components import EDGE_SCHEMA
from stockflow.llm.joins import broadcast_if_small, stored
from stockflow.storage.workspace import materialize

# Takes a batch of members and two arrays of row indices, and returns a boolean mask of the pairs to link.
PairPredicate = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]

_ANCHOR_LOTS = 8
_CHUNK_BYTES = 1 << 22
_TILE_KEYS = ("group", "block", "stray_block")


def link_groups(members: DataFrame, test: PairPredicate) -> DataFrame:
    """Return edges that give the same connected components as applying ``test`` to all pairs within each group.

    ``members`` must contain ``group``, ``node``, ``blocks`` (the number of blocks to split the group into),
    ``centrality`` (an estimate of how well connected the node is) and any columns that ``test`` reads.

    Each task processes one block and emits at most one edge per member. A few high-centrality members (anchors) are
    replicated to every block of their group. Members connected to a majority of the anchors are transitively connected
    across blocks, so near-duplicates of one original cost about one comparison each, even if they are not similar to
    each other. Only the remaining unanchored members (flagged ``stray``) are then compared against the other blocks.
    """
    members = members.withColumn("home", pmod(xxhash64("node"), col("blocks")))
    multi_block_members = members.filter("blocks > 1")
    member_hash = xxhash64("group", "node")
    # The group's minimum node is also an anchor, so edges from all blocks point to the same root.
    anchor_nodes = array_distinct(
        array(F.max(struct("centrality", "node"))["node"], F.min("node"))
    ).alias("picks")
    anchor_buckets = (
        multi_block_members.groupBy("group", pmod(member_hash, lit(_ANCHOR_LOTS)))
        .agg(anchor_nodes)
        .withColumn("anchor", lit(True))
    )
    anchors, n_anchors = stored(
        anchor_buckets.select("group", explode("picks").alias("node"), "anchor"),
        "anchors",
    )
    with_anchor_flag = members.join(
        broadcast_if_small(anchors, n_anchors), ["group", "node"], "left"
    ).fillna(False, "anchor")
    assigned_blocks = when(col("anchor"), _index_sequence("blocks")).otherwise(
        array("home")
    )
    tiled_members = _assign_to_tiles(
        with_anchor_flag, assigned_blocks, array(lit(0)), seeks=True, sought=True
    )
    first_pass = materialize(_link_tiles(tiled_members, test), "block-links")

    edges = first_pass.filter(col("node") != col("root")).select("node", "root")
    unanchored = first_pass.filter("stray").select("group", "node")
    if not n_anchors or unanchored.isEmpty():
        return edges
    flagged_members = multi_block_members.join(
        unanchored.withColumn("stray", lit(True)), ["group", "node"], "left"
    )
    n_probe_blocks = ceil(F.max("blocks") * count("stray") / count("*")).alias(
        "stray_blocks"
    )
    unresolved_groups, n_unresolved = stored(
        flagged_members.groupBy("group").agg(n_probe_blocks).filter("stray_blocks > 0"),
        "open-groups",
    )
    unresolved_members = flagged_members.join(
        broadcast_if_small(unresolved_groups, n_unresolved), "group"
    ).withColumn("anchor", lit(False))
    probe_block = array(pmod(member_hash, col("stray_blocks")))
    probes = _assign_to_tiles(
        unresolved_members.filter("stray"),
        _index_sequence("blocks"),
        probe_block,
        seeks=True,
        sought=False,
    )
    targets = _assign_to_tiles(
        unresolved_members,
        array("home"),
        _index_sequence("stray_blocks"),
        seeks=False,
        sought=True,
    )
    second_pass = materialize(
        _link_tiles(probes.unionByName(targets), test), "stray-links"
    )
    return edges.unionByName(
        second_pass.filter(col("node") != col("root")).select("node", "root")
    )


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(count_col) - 1)


def _assign_to_tiles(
    members: DataFrame,
    block_ids: Column,
    probe_block_ids: Column,
    seeks: bool,
    sought: bool,
) -> DataFrame:
    return (
        members.withColumn("block", explode(block_ids))
        .withColumn("stray_block", explode(probe_block_ids))
        .withColumns({"seeks": lit(seeks), "sought": lit(sought)})
    )


def _link_tiles(tiled_members: DataFrame, test: PairPredicate) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_spanning_stars(batch, test)
            for batch in rebatch_by_key(batches, _TILE_KEYS, _CHUNK_BYTES)
        )

    tiles = tiled_members.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "sought", desc("centrality"), "node"
    )
    return tiles.mapInArrow(
        link_partition, f"group BIGINT, {EDGE_SCHEMA}, stray BOOLEAN"
    )


def _build_spanning_stars(batch: pa.RecordBatch, test: PairPredicate) -> pa.RecordBatch:
    """Link each node to the minimum node of its component within a tile, vectorized across tiles.

    Each probe row (``seeks``) is compared in turn with the later target rows (``sought``) not yet in its component.
    """
    is_probe, is_target, is_anchor, nodes, n_blocks, block, home_block = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("seeks", "sought", "anchor", "node", "blocks", "block", "home")
    )
    starts = run_starts(batch, _TILE_KEYS)
    sizes = np.diff(starts, append=len(batch))
    component = np.arange(len(batch))
    probes, ends = starts, starts + sizes
    while (is_active := is_probe[probes] & (probes + 1 < ends)).any():
        probes, ends = probes[is_active], ends[is_active]
        left = np.repeat(probes, ends - probes - 1)
        right = concat_ranges(probes + 1, ends - probes - 1)
        should_compare = is_target[right] & (component[left] != component[right])
        left = left[should_compare]
        right = right[should_compare]
        if len(left) and (is_match := test(batch, left, right)).any():
            label_map = np.arange(len(batch))
            label_map[component[right[is_match]]] = component[left[is_match]]
            component = label_map[component]
        probes = probes + 1

    anchors_in_component = np.bincount(component, is_anchor, len(batch))[component]
    anchors_in_tile = np.repeat(
        np.add.reduceat(is_anchor, starts, dtype=np.int64), sizes
    )
    is_unanchored = (
        (n_blocks > 1)
        & (block == home_block)
        & (2 * anchors_in_component <= anchors_in_tile)
    )
    min_node = nodes.copy()
    np.minimum.at(min_node, component, nodes)
    edges = pa.record_batch(
        {
            "group": batch["group"],
            "node": nodes,
            "root": min_node[component],
            "stray": is_unanchored,
        }
    )
    return edges.filter(is_unanchored | (nodes != min_node[component]))
