"""Approximate nearest neighbour search by cosine similarity over balanced posting lists (SPANN; Chen et al., 2021).

Centroids are trained on a bounded sample and broadcast with their graph. Each distinct vector is assigned to the
posting list of its nearest centroid, and boundary vectors are replicated to a few more. A query probes the lists whose
centroids are almost as close as the nearest one. Neighbouring lists form a shard, which is split into pages of bounded
size. A task keeps one page in memory and streams its queries, so a query is shuffled once per page, not once per list.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from stockflow.llm.batches import lists, run_starts, share
from stockflow.llm.centroid_graph import (
    CentroidGraph,
    build_centroid_graph,
    l2_normalize,
)
from stockflow.llm.joins import skew_aware_join, deduplicate_by_id, stored
from stockflow.storage.workspace import materialize

_PAGE_VALUES = 1 << 20
_SAMPLES_PER_LIST = 8
_CHUNK_ROWS = 512

_RoutingFunction = Callable[[CentroidGraph, np.ndarray], tuple[np.ndarray, np.ndarray]]


class VectorIndex(NamedTuple):
    """Vector index. ``postings`` keys distinct vectors by minimum id (``first``); ``members`` maps rows to that id."""

    graph: CentroidGraph
    lists_per_shard: int
    postings: DataFrame
    members: DataFrame


def build_index(
    vectors: DataFrame,
    list_size: int = 64,
    replicas: int = 4,
    boundary_ratio: float = 1.3,
    sample_values: int = 1 << 23,
) -> VectorIndex:
    """Build an index of the ``embedding`` column, keyed by ``vec_id``.

    Centroids are fitted on a sample of at most about ``sample_values`` values (131,072 vectors of 64 dimensions), which
    also caps the number of posting lists. Past that cap, lists exceed ``list_size`` and span more pages.

    Rows are dropped if the id is null, or if the vector is null, zero, has a null or non-finite component, or does not
    have the most common dimension. For duplicate ids, the greatest vector is kept. Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    dimension_counts = valid_df.groupBy(size("embedding").alias("length")).count()
    dimensions, n_rows = dimension_counts.orderBy(desc("count"), "length").first() or (
        1,
        0,
    )
    distinct_df, n_distinct, members = _deduplicate_vectors(
        valid_df, dimensions, n_rows
    )

    sample_modulus = max(1, math.ceil(n_distinct * dimensions / sample_values))
    sample_table = (
        distinct_df.filter(pmod("hash", lit(sample_modulus)) == 0)
        .select("hash", "embedding")
        .toArrow()
        .sort_by("hash")
    )
    sample = (
        _to_matrix(sample_table["embedding"].combine_chunks())
        if len(sample_table)
        else np.ones((1, dimensions))
    )
    n_lists = max(1, min(n_distinct // list_size, len(sample) // _SAMPLES_PER_LIST))
    graph = build_centroid_graph(l2_normalize(sample), n_lists)

    lists_per_shard = max(
        1, _PAGE_VALUES * n_lists // max(1, n_distinct * replicas * dimensions)
    )
    router = partial(CentroidGraph.homes, replicas=replicas, ratio=boundary_ratio)
    postings = materialize(
        _route_to_shards(distinct_df, graph, lists_per_shard, router), "postings"
    )
    return VectorIndex(graph, lists_per_shard, postings, members)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    probe_ratio: float = 1.3,
    min_lists: int = 16,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours, excluding its id: ``query_id, rank, vec_id, score``.

    ``score`` is the double-precision cosine similarity of the original vectors; ties go to the smaller id. Queries use
    the same columns as the indexed table, and those that fail its validation return no rows. A list is probed if its
    centroid is within ``probe_ratio`` times the nearest centroid's distance; infinity gives an exact, full scan.
    """
    valid_df = _filter_valid_vectors(queries)
    n_rows = valid_df.count()
    distinct_df, n_distinct, query_members = _deduplicate_vectors(
        valid_df, index.graph.centroids.shape[1], n_rows
    )
    pruned_router = partial(
        CentroidGraph.probes, min_lists=min_lists, ratio=probe_ratio
    )
    probes = _route_to_shards(
        distinct_df,
        index.graph,
        index.lists_per_shard,
        _route_to_all_lists if math.isinf(probe_ratio) else pruned_router,
    )

    # Keep k + 1 to allow for the query's own row. Among duplicate vectors, only the k + 1 smallest ids can rank.
    score_window = Window.partitionBy("asker").orderBy(desc("score"), "first")
    nearest = _keep_top_k(
        _scan_pages(index, probes, k + 1).distinct(), score_window, k + 1
    )
    top_members = _keep_top_k(
        index.members, Window.partitionBy("first").orderBy("vec_id"), k + 1
    )
    results = (
        nearest.join(top_members, "first")
        .groupBy(col("asker").alias("first"))
        .agg(
            sort_array(
                collect_list(struct((-col("score")).alias("order"), "vec_id", "score"))
            ).alias("found")
        )
        .join(distinct_df.select("first", "n"), "first")
    )
    neighbours = F.slice(
        F.filter("found", lambda row: row["vec_id"] != col("vec_id")), 1, k
    )
    return (
        skew_aware_join(
            query_members,
            n_rows,
            materialize(results, "answers"),
            n_distinct * (k + 1),
            ["first"],
        )
        .select(
            col("vec_id").alias("query_id"), posexplode(neighbours).alias("at", "row")
        )
        .select("query_id", (col("at") + 1).alias("rank"), "row.vec_id", "row.score")
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int = 5, **search_kwargs: float
) -> float:
    """Return the recall@k of ``search``, or 1 if there are no true neighbours. Scans all lists for every query."""
    ground_truth = stored(search(index, queries, k, math.inf), "exact-neighbours")
    return _recall(search(index, queries, k, **search_kwargs), *ground_truth)


def tune_probe_ratio(
    index: VectorIndex,
    queries: DataFrame,
    target_recall: float = 0.95,
    k: int = 5,
    min_lists: int = 16,
    ratios: Sequence[float] = (1.0, 1.1, 1.2, 1.25, 1.3, 1.5, 2.0),
) -> float:
    """Return the smallest of ``ratios`` that reaches ``target_recall`` on sample queries, or infinity if none does.

    Clustered embeddings need far fewer lists than uniform ones, so tune on a few hundred queries before a large search.
    A larger ratio only adds lists, which allows a binary search. The sample queries scan all lists once.
    """
    ground_truth = stored(search(index, queries, k, math.inf), "exact-neighbours")

    def meets_target_recall(ratio: float) -> bool:
        return (
            _recall(search(index, queries, k, ratio, min_lists), *ground_truth)
            >= target_recall
        )

    sorted_ratios = sorted(ratios)
    return [*sorted_ratios, math.inf][
        bisect_left(sorted_ratios, True, key=meets_target_recall)
    ]


def _recall(approx_df: DataFrame, exact_df: DataFrame, n_exact: int) -> float:
    return 1 - exact_df.join(
        approx_df, ["query_id", "vec_id"], "left_anti"
    ).count() / max(n_exact, 1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    deduped_df = deduplicate_by_id(
        vectors.select(col("vec_id").cast("bigint"), "embedding"), "vec_id", "embedding"
    )
    squared_norm = aggregate(
        col("embedding").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    return deduped_df.filter((squared_norm > 0) & (squared_norm < math.inf))


def _deduplicate_vectors(
    valid_df: DataFrame, dimensions: int, n_rows: int
) -> tuple[DataFrame, int, DataFrame]:
    """Return the distinct vectors, their count, and a mapping from each ``vec_id`` to its canonical id, ``first``."""
    hashed_df = valid_df.filter(size("embedding") == dimensions).withColumns(
        {"hash": xxhash64("embedding"), "check": xxhash64(lit(1), "embedding")}
    )
    grouped_df = hashed_df.groupBy("hash", "check", "embedding").agg(
        F.min("vec_id").alias("first"), count("*").alias("n")
    )
    distinct_df, n_distinct = stored(grouped_df, "distinct-vectors")
    members = skew_aware_join(
        hashed_df.drop("embedding"),
        n_rows,
        distinct_df.drop("embedding"),
        n_distinct,
        ["hash", "check"],
    )
    return (
        distinct_df,
        n_distinct,
        materialize(members.select("vec_id", "first"), "vector-copies"),
    )


def _keep_top_k(rows: DataFrame, order: Window, k: int) -> DataFrame:
    return (
        rows.withColumn("place", row_number().over(order))
        .filter(col("place") <= k)
        .drop("place")
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _route_to_all_lists(
    graph: CentroidGraph, units: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.arange(len(units) * len(graph.centroids)), len(graph.centroids))


def _route_to_shards(
    vectors: DataFrame,
    graph: CentroidGraph,
    lists_per_shard: int,
    router: _RoutingFunction,
) -> DataFrame:
    """Return one row per vector and shard, with the ``lists`` that ``router`` selected in that shard."""
    get_graph = share(vectors.sparkSession, graph)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_graph = get_graph()
        for chunk in (
            batch[i : i + _CHUNK_ROWS]
            for batch in batches
            for i in range(0, len(batch), _CHUNK_ROWS)
        ):
            rows, list_ids = router(
                local_graph, l2_normalize(_to_matrix(chunk["embedding"]))
            )
            order = np.lexsort((list_ids, rows))
            rows = rows[order]
            list_ids = list_ids[order].astype(np.int32)
            shards = list_ids // np.int32(lists_per_shard)
            starts = np.flatnonzero(
                np.diff(rows, prepend=-1) | np.diff(shards, prepend=-1)
            )
            routes = chunk.take(rows[starts]).append_column(
                "shard", pa.array(shards[starts])
            )
            yield routes.append_column(
                "lists", lists(list_ids, np.append(starts, len(rows)))
            )

    vectors = vectors.select("first", "embedding")
    return vectors.mapInArrow(
        route, f"{vectors.schema.toDDL()}, shard INT, lists ARRAY<INT>"
    )


def _scan_pages(index: VectorIndex, probes: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` vectors per query and page, from the posting lists that the query probes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_key, page_batches = None, []
        for batch in batches:
            for start, end in pairwise(
                [*run_starts(batch, ["shard", "page", "is_query"]), len(batch)]
            ):
                run = batch[start:end]
                if page_key != (run["shard"][0], run["page"][0]):
                    page_key = (run["shard"][0], run["page"][0])
                    page_batches = []
                if not run["is_query"][0].as_py():
                    page_batches.append(run)
                elif page_batches:
                    yield from _find_top_k_in_page(
                        pa.concat_batches(page_batches), run, k
                    )

    rows_per_page = max(1, _PAGE_VALUES // index.graph.centroids.shape[1])
    # Safe to broadcast: the shard count is bounded by the number of posting lists.
    page_counts = broadcast(
        index.postings.groupBy("shard").agg(
            ceil(count("*") / rows_per_page).alias("pages")
        )
    )
    paged_postings = index.postings.join(page_counts, "shard").withColumn(
        "page", pmod(xxhash64("first"), col("pages"))
    )
    paged_probes = probes.join(page_counts, "shard").withColumn(
        "page", explode(sequence(lit(0), col("pages") - 1))
    )
    combined_df = paged_postings.withColumn("is_query", lit(0)).unionByName(
        paged_probes.withColumn("is_query", lit(1))
    )
    partitioned_df = combined_df.repartition("shard", "page").sortWithinPartitions(
        "shard", "page", "is_query"
    )
    return partitioned_df.mapInArrow(scan, "asker BIGINT, first BIGINT, score DOUBLE")


def _group_rows_by_list(rows: pa.RecordBatch) -> dict[int, np.ndarray]:
    list_ids = rows["lists"].flatten().to_numpy()
    order = np.argsort(list_ids)
    row_indices = np.repeat(
        np.arange(len(rows)), rows["lists"].value_lengths().to_numpy()
    )[order]
    unique_list_ids, starts = np.unique(list_ids[order], return_index=True)
    return dict(zip(unique_list_ids.tolist(), np.split(row_indices, starts[1:])))


def _find_top_k_in_page(
    page: pa.RecordBatch, probes: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    vectors = _to_matrix(page["embedding"])
    ids = page["first"].to_numpy()
    rows_by_list = _group_rows_by_list(page)
    norms = np.linalg.norm(vectors, axis=1)
    for chunk in (
        probes[i : i + _CHUNK_ROWS] for i in range(0, len(probes), _CHUNK_ROWS)
    ):
        queries = _to_matrix(chunk["embedding"])
        query_norms = np.linalg.norm(queries, axis=1)
        candidate_pairs = [np.zeros(0, np.int64)]
        cutoffs = np.full(len(chunk), -np.inf)
        for list_id, query_rows in _group_rows_by_list(chunk).items():
            if (rows := rows_by_list.get(list_id)) is not None:
                cosines = (
                    queries[query_rows]
                    @ vectors[rows].T
                    / np.outer(query_norms[query_rows], norms[rows])
                )
                if len(rows) >= k:
                    cutoffs[query_rows] = np.maximum(
                        cutoffs[query_rows], np.partition(cosines, -k, axis=1)[:, -k]
                    )
                # Rounding in matrix products depends on position, so keep near ties and rescore them pairwise.
                query_hits, vector_hits = np.nonzero(
                    cosines >= cutoffs[query_rows, None] - 1e-12
                )
                candidate_pairs.append(
                    query_rows[query_hits] * len(page) + rows[vector_hits]
                )
        query_rows, rows = np.divmod(
            np.unique(np.concatenate(candidate_pairs)), len(page)
        )
        scores = (queries[query_rows] * vectors[rows]).sum(axis=1) / (
            query_norms[query_rows] * norms[rows]
        )
        order = np.lexsort((ids[rows], -scores, query_rows))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_rows, query_rows) < k
        ]
        yield pa.record_batch(
            {
                "asker": chunk["first"].take(query_rows[top_k]),
                "first": ids[rows[top_k]],
                "score": scores[top_k],
            }
        )
