from __future__ import annotations

import itertools
import random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stockflow.llm import joins, near_dedup
from stockflow.llm.components import EDGE_SCHEMA, connected_components
from stockflow.llm.linking import link_groups
from stockflow.llm.near_dedup import near_duplicate_groups
from stockflow.llm.queries import near_dedup as near_dedup_query
from stockflow.llm.set_sketch import estimate_similarity, merged, sketch_sets
from stockflow.sources.tables import read_with_inferred_schema
from tests.llm.corpus import (
    documents,
    replace_random_words,
    reference_connected_components,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, collect_column, make_df, rows


def reference_near_dedup(docs, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in docs:
        words = split_words(text)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    component_ids = reference_connected_components(
        shingles,
        (
            pair
            for pair in itertools.combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def sketch(*sets, registers=1024):
    return sketch_sets(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), registers)


def test_sketches_merge_exactly_and_are_batch_independent():
    elements = np.random.default_rng(1).integers(2**64, size=5000, dtype=np.uint64)
    head, tail, full, empty = sketch(elements[:3], elements[3:], elements, elements[:0])
    assert (merged(head, tail) == full).all() and (
        sketch(elements[:3])[0] == head
    ).all()
    assert head.all() and not empty.any()


@pytest.mark.parametrize(
    ("size", "other_size", "common"),
    [(900, 900, 800), (10, 20, 10), (5000, 500, 0), (4, 4, 4)],
)
def test_similarity_estimate_approximates_exact_jaccard(size, other_size, common):
    elements = np.random.default_rng(2).integers(
        2**64, size=size + other_size - common, dtype=np.uint64
    )
    sketches = sketch(elements[:size], elements[-other_size:])
    estimate, _ = estimate_similarity(
        sketches[:1], sketches[1:], np.array([size]), np.array([other_size]), 0.8
    )
    assert estimate[0] == pytest.approx(common / len(elements), abs=0.04)


def test_connected_components_on_chains_stars_and_random_edges(spark, many_partitions):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(600, 900)),
        (7, 7),
        (2**62, -(2**62)),
    ]
    edges += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(200)]
    component_ids = reference_connected_components(itertools.chain(*edges), edges)
    assert_rows(
        connected_components(make_df(spark, EDGE_SCHEMA, *edges)),
        [row for row in component_ids.items() if row[0] != row[1]],
    )


def test_split_groups_preserve_connectivity_without_emitting_all_pairs(
    spark, many_partitions
):
    def are_close(members, left, right):
        values = members["value"].to_numpy()
        return abs(values[left] - values[right]) <= 1

    rng = random.Random(1)
    members = [
        (1, node, 9, rng.choice([0, 0, 0, rng.randrange(200)])) for node in range(400)
    ]
    members += [(2, node, 5, rng.randrange(300)) for node in range(400, 550)] + [
        (3, 600, 1, 0),
        (3, 601, 1, 1),
    ]
    df = make_df(spark, "group BIGINT, node BIGINT, blocks BIGINT, value INT", *members)
    edges = rows(link_groups(df.withColumn("centrality", lit(0)), are_close))
    pairs = itertools.combinations(members, 2)
    expected = [
        (left[1], right[1])
        for left, right in pairs
        if left[0] == right[0] and abs(left[3] - right[3]) <= 1
    ]
    nodes = [node for _, node, _, _ in members]
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, expected)
    assert len(edges) < 4 * len(members) < len(expected) / 10


def test_groups_match_brute_force_with_large_groups_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_MEMBERS", 16)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    base_text = generate_text(1, 100)
    long_text = generate_text(2, 100_000)
    boundary_text = generate_text(3, 24)
    texts = [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two words more",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 1, 50),
    ]
    texts += [boundary_text, boundary_text[: 20 * 6 - 1], boundary_text[5 * 6 :]]
    texts += [
        replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(80)
    ] + [base_text] * 120
    texts += itertools.accumulate(
        range(12),
        lambda text, seed: replace_random_words(text, seed, 1),
        initial=generate_text(4, 70),
    )
    texts += [
        f"{generate_text(5, 60)} {generate_text(seed, 12)}" for seed in range(10, 50)
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, (3, texts[3]), (None, base_text))
    )
    assert_rows(
        near_duplicate_groups(docs), reference_near_dedup(enumerate(texts), 5, 80)
    )


def test_shared_boilerplate_causes_no_hot_buckets_or_missed_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_BLOCK_MEMBERS", 2)
    texts = [
        f"{generate_text(0, 80)} {generate_text(seed, 30)}" for seed in range(1, 400)
    ]
    with patch.object(
        near_dedup, "link_groups", side_effect=link_groups
    ) as link_groups_spy:
        result = near_duplicate_groups(
            documents(spark, [*texts, replace_random_words(texts[7], 1, 1)])
        )
    assert_rows(result.filter("NOT kept").select("doc_id", "component_id"), [(399, 7)])
    assert set(collect_column(link_groups_spy.call_args_list[0].args[0], "blocks")) == {
        1
    }


def test_star_shaped_cluster_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    comparison_count = spark.sparkContext.accumulator(0)
    original_are_similar = near_dedup._are_similar

    def count_and_compare(members, left, right, threshold):
        comparison_count.add(len(left))
        return original_are_similar(members, left, right, threshold)

    monkeypatch.setattr(near_dedup, "_are_similar", count_and_compare)
    texts = [
        f"{generate_text(0, 100)} {generate_text(seed, 20)}" for seed in range(1, 1200)
    ]
    result = near_duplicate_groups(
        documents(spark, [*texts[:600], generate_text(0, 100), *texts[600:]])
    )
    assert set(collect_column(result, "component_id")) == {0}
    assert comparison_count.value < 2 * len(texts)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_documents(spark, tiny_dir):
    docs = rows(
        read_with_inferred_schema(spark, tiny_dir, "documents").select("doc_id", "text")
    )
    assert_rows(near_dedup_query(spark, tiny_dir), reference_near_dedup(docs, 3, 85))
