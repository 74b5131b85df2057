from __future__ import annotations

import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

from stockflow.llm.queries import sharding
from stockflow.llm.sharding import assign_shards, write_shards
from stockflow.sources.tables import read_with_inferred_schema
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows, rows


def assert_balanced_and_contiguous(assignments, num_shards):
    sizes = assignments.groupby("shard")["size"].sum()
    mean_size = assignments["size"].sum() / num_shards
    assert list(sizes.index) == list(range(num_shards))
    assert (sizes - mean_size).abs().max() <= max(
        0.02 * mean_size, assignments["size"].max()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_splits_skewed_group_and_colocates_small_groups(
    spark, many_partitions, tmp_path
):
    rng = random.Random(1)
    texts = [generate_text(0, 10)] * 3000 + [
        generate_text(seed, rng.randint(1, 20)) for seed in range(1, 2001)
    ] * 3
    docs = documents(spark, texts).withColumn("size", length("text"))
    sharded = assign_shards(docs, 7, "size", range_rows=400)
    result = sharded.toPandas()
    assert_balanced_and_contiguous(result, 7)
    shards_per_text = result.groupby("text").shard.nunique()
    assert list(shards_per_text[shards_per_text > 1].index) == [texts[0]]
    assert_rows(
        assign_shards(docs.repartition(5), 7, "size", range_rows=400), rows(sharded)
    )

    write_shards(sharded, tmp_path / "shards")
    written_slots = [
        pq.read_table(path)["slot"].to_pylist()
        for path in sorted(tmp_path.glob("shards/shard=3/*.parquet"))
    ]
    assert sum(written_slots, []) == list(range((result.shard == 3).sum()))


def test_preserves_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [None, "", "x" * 2_000_000], (None, "a"), (7, "b"), (7, "b"))
    )
    result = assign_shards(docs, 4, length("text"))
    assert_rows(result.drop("shard", "slot"), rows(docs.drop("shard", "slot")))
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result.toPandas().groupby("shard").slot
    )
    assert assign_shards(documents(spark, []), 4, length("text")).isEmpty()
    with pytest.raises(ValueError, match="shards"):
        assign_shards(docs, 0, length("text"))


def test_sample_documents_produce_sixteen_balanced_shards(spark, small_dir):
    result = (
        sharding(spark, small_dir)
        .join(read_with_inferred_schema(spark, small_dir, "documents"), "doc_id")
        .toPandas()
    )
    assert len(result) == 1000
    assert_balanced_and_contiguous(result, 16)
    assert list(result["size"]) == [len(text.encode()) + 1 for text in result.text]
    assert list(result.text_crc32) == [
        zlib.crc32(text.encode()) for text in result.text
    ]
