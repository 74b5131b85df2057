from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from stockflow.llm import joins, neighbours
from stockflow.llm.centroid_graph import build_centroid_graph, l2_normalize
from stockflow.llm.neighbours import (
    build_index,
    tune_probe_ratio,
    measure_recall,
    search,
)
from stockflow.llm.queries import nearest_neighbours
from stockflow.sources.tables import read_with_inferred_schema
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, make_df, rows

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def make_clustered_vectors(count, dimensions=16):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, dimensions))
    return (
        centres[rng.integers(30, size=count)] + rng.normal(0, 0.3, (count, dimensions))
    ).astype(np.float32)


def reference_knn(vectors, query_ids, k=5):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        top_k = [
            neighbour_id
            for neighbour_id in np.argsort(-scores, kind="stable").tolist()
            if neighbour_id != query_id
        ][:k]
        yield from (
            (query_id, rank, neighbour_id, scores[neighbour_id])
            for rank, neighbour_id in enumerate(top_k, 1)
        )


def test_graph_finds_nearest_centroid_with_balanced_and_pruned_posting_lists():
    unit_vectors = l2_normalize(make_clustered_vectors(6000))
    graph = build_centroid_graph(unit_vectors, 200)
    nearest = graph.nearest(unit_vectors, 12)[0][:, 0]
    assert (nearest == (unit_vectors @ graph.centroids.T).argmax(axis=1)).mean() > 0.99
    assert np.bincount(nearest).max() < 4 * 30
    replica_counts = np.bincount(
        graph.homes(unit_vectors, replicas=4, ratio=1.3)[0], minlength=len(unit_vectors)
    )
    assert replica_counts.min() == 1 and 1 < replica_counts.max() <= 4
    assert len(graph.probes(unit_vectors, 4, 1.3)[0]) < 0.05 * 200 * len(unit_vectors)


def test_search_across_pages_with_hot_vector_and_small_sample(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(neighbours, "_PAGE_VALUES", 16 * 40)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    vectors = make_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    df = make_df(spark, SCHEMA, *enumerate(vectors.tolist()))
    index = build_index(df, sample_values=16 * 500)
    queries = df.where("vec_id % 50 = 0")
    assert (
        index.members.count() == 3000
        and index.postings.select("first").distinct().count() == 2001
    )
    assert_rows(
        search(index, queries, probe_ratio=math.inf),
        reference_knn(vectors, range(0, 3000, 50)),
    )
    assert measure_recall(index, queries, min_lists=3) >= 0.9


def test_tuning_selects_smallest_probe_ratio_meeting_target_recall(spark):
    df = make_df(
        spark,
        SCHEMA,
        *enumerate(np.random.default_rng(2).normal(size=(600, 16)).tolist()),
    )
    index = build_index(df, list_size=16, replicas=1)
    queries = df.where("vec_id % 20 = 0")
    # With uniform vectors, one posting list holds few of a query's neighbours, while a ratio of 3 probes nearly all lists.
    assert tune_probe_ratio(index, queries, min_lists=1, ratios=(9.0, 1.0, 3.0)) == 3.0


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, 2, 3],
    ]
    valid_vector_rows = [
        (10, [1, 0]),
        (10, [1, 0]),
        (11, [0, 2]),
        (12, [0, -1]),
        (13, [-3, 4]),
        (None, [1, 0]),
    ]
    df = with_conflicting_columns(
        make_df(spark, SCHEMA, *enumerate(invalid_vectors), *valid_vector_rows)
    )
    result = search(build_index(df), df.where(col("vec_id") <= 10))
    assert_rows(result, [(10, 1, 11, 0.0), (10, 2, 12, 0.0), (10, 3, 13, -0.6)])


def test_empty_index_returns_no_results(spark):
    assert search(
        build_index(make_df(spark, SCHEMA)), make_df(spark, SCHEMA, (1, [1.0]))
    ).isEmpty()


def test_recall_on_sample_embeddings(spark, large_dir):
    vectors = np.stack(
        read_with_inferred_schema(spark, large_dir, "embeddings")
        .orderBy("vec_id")
        .toPandas()
        .embedding
    )
    exact = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in reference_knn(
            vectors, range(0, len(vectors), 50)
        )
    }
    actual = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in rows(
            nearest_neighbours(spark, large_dir)
        )
    }
    assert len(actual) == len(exact) and len(actual.keys() & exact.keys()) >= 0.9 * len(
        exact
    )
    assert all(
        actual[pair] == pytest.approx(exact[pair], abs=1e-14)
        for pair in actual.keys() & exact.keys()
    )
