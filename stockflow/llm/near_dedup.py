"""Find near-duplicate documents using SetSketch, locality-sensitive hashing (LSH) and exact Jaccard verification.

1. Sketch each document's set of word shingles in one pass. Deduplicate identical sets, keeping the lowest id.
2. Bucket documents that match on all registers of a band. Pairs within a bucket are candidates unless the joint
   likelihood of their sketches rules out the threshold. Connected candidates form clusters (families).
3. Recompute shingles only for members of these clusters, and link them by exact similarity on the full sets.

Boilerplate shared by many documents produces oversized buckets. These are first pruned of documents with too many
unique shingles to be similar to any other, which needs only shingle counts and no pairwise comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    size,
    substring,
    xxhash64,
)

from stockflow.llm.batches import (
    lists,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    splitmix64_finalize,
    split_words,
    slice_texts_by_bytes,
    utf8_bytes,
)
from stockflow.llm.components import connected_components
from stockflow.llm.joins import (
    broadcast_if_small,
    skew_aware_join,
    deduplicate_by_id,
    stored,
    without,
)
from stockflow.llm.linking import link_groups
from stockflow.llm.set_sketch import estimate_similarity, sketch_sets
from stockflow.storage.workspace import materialize

_SLICE_BYTES = 1 << 19
_BLOCK_MEMBERS = 256
_BLOCK_SHINGLES = 1 << 20
# Log-likelihood ratio cutoff. A pair at the similarity threshold is falsely rejected once in a billion times.
_REJECTION_THRESHOLD = 18


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    band_registers: int = 5,
) -> DataFrame:
    """Group near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    ``component_id`` is the lowest id in the document's connected component, and ``kept`` is true for that id only.

    Documents are linked if the Jaccard similarity of their sets of 64-bit shingle hashes is at least ``threshold``.
    The false negative rate is ``(1 - similarity ** band_registers) ** bands``, or 3 in a million at similarity 0.8 with
    the defaults. Text is split on ASCII whitespace, with A-Z lowercased.

    A text shorter than ``shingle_words`` words yields one shingle. Null or blank text yields none and is never linked.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest text.
    """
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), "text")
    ).withColumnRenamed("doc_id", "node")
    sketch_partition = partial(
        _compute_sketches, shingle_words=shingle_words, registers=bands * band_registers
    )
    schema = "node BIGINT, size BIGINT, digest BINARY, sketch BINARY"
    sketches, n_docs = stored(docs.mapInArrow(sketch_partition, schema), "sketches")
    non_empty_sketches = sketches.filter("size > 0")
    duplicates, n_duplicates = stored(
        _find_identical_sets(non_empty_sketches, n_docs), "equal-sets"
    )
    distinct_sketches = without(
        non_empty_sketches,
        broadcast_if_small(duplicates.select("node"), n_duplicates),
        "node",
    )

    exact_threshold = Fraction(str(threshold)).limit_denominator(10**6)
    add_shingles = partial(_add_shingle_sets, docs=docs, shingle_words=shingle_words)
    buckets = _build_lsh_buckets(distinct_sketches, bands, band_registers, n_docs)
    # An original shares more buckets with its near-duplicates than they share with each other.
    centrality = broadcast_if_small(
        *stored(
            buckets.groupBy("node").agg(F.sum("n").alias("centrality")), "centrality"
        )
    )
    candidates = materialize(
        distinct_sketches.drop("digest").join(centrality, "node"), "candidates"
    )
    members = broadcast_if_small(
        *_add_block_counts(_prune_large_buckets(buckets, add_shingles, exact_threshold))
    )
    bucket_sketches = materialize(candidates.join(members, "node"), "bucket-sketches")
    clusters = connected_components(
        link_groups(bucket_sketches, partial(_may_be_similar, threshold=threshold))
    )
    cluster_shingles = materialize(
        add_shingles(*_family_members(clusters, candidates)), "family-sets"
    )
    components = connected_components(
        link_groups(cluster_shingles, partial(_are_similar, threshold=exact_threshold))
    )

    # Look up each duplicated set once to avoid skew, as a single set may account for a third of all documents.
    duplicate_groups = duplicates.groupBy("first").agg(F.count("*").alias("n"))
    duplicate_groups = stored(
        duplicate_groups.join(components.toDF("first", "root"), "first", "left"),
        "copy-roots",
    )
    duplicate_roots = skew_aware_join(
        duplicates, n_duplicates, *duplicate_groups, ["first"]
    ).select("node", coalesce("root", "first"))
    component_id = coalesce("root", "node")
    return sketches.join(components.union(duplicate_roots), "node", "left").select(
        col("node").alias("doc_id"),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("node")).alias("kept"),
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    # Zero-pad each text so that a short text still yields one full shingle.
    starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + shingle_words * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, n_words)] = words.hashes()[words.codes]
    hashes = padded[:-shingle_words]
    for shift in range(1, shingle_words):
        hashes = splitmix64_finalize(hashes) + padded[shift : shift - shingle_words]

    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    hashes = hashes[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = hashes[1:] != hashes[:-1]
    is_new[offsets[:-1][counts > 0]] = True
    return hashes[is_new], lengths_to_offsets(sum_segments(is_new, offsets, np.int64))


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, registers: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in slice_texts_by_bytes(batch["text"], _SLICE_BYTES):
            shingles, offsets = build_shingle_sets(batch["text"][span], shingle_words)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ]
            sketches = [
                row.tobytes() for row in sketch_sets(shingles, offsets, registers)
            ]
            yield pa.record_batch(
                {
                    "node": batch["node"][span],
                    "size": np.diff(offsets),
                    "digest": digests,
                    "sketch": sketches,
                }
            )


def _find_identical_sets(sketches: DataFrame, n_docs: int) -> DataFrame:
    """Map each duplicate ``node`` to ``first``, the lowest id with an identical shingle set."""
    duplicate_digests = (
        sketches.groupBy("digest")
        .agg(F.count("*").alias("n"), F.min("node").alias("first"))
        .filter("n > 1")
    )
    members = skew_aware_join(
        sketches.select("node", "digest"),
        n_docs,
        *stored(duplicate_digests, "set-digests"),
        ["digest"],
    )
    return members.filter(col("node") != col("first")).select("node", "first")


def _build_lsh_buckets(
    sketches: DataFrame, bands: int, band_registers: int, n_docs: int
) -> DataFrame:
    """Return the members of each LSH bucket of size ``n`` > 1, deduplicating buckets with identical members."""
    band_bytes = 2 * band_registers
    bucket_key = xxhash64(
        "band", substring("sketch", col("band") * band_bytes + 1, band_bytes)
    )
    banded = sketches.withColumn("band", explode(sequence(lit(0), lit(bands - 1))))
    banded = banded.select("node", bucket_key.alias("group"))
    distinct_buckets = (
        banded.groupBy("group")
        .agg(
            F.count("*").alias("n"),
            F.min("node").alias("least"),
            bit_xor(xxhash64("node")).alias("members"),
        )
        .filter("n > 1")
        .groupBy("n", "least", "members")
        .agg(F.min("group").alias("group"))
    )
    bucket_sizes = stored(distinct_buckets.select("group", "n"), "bucket-sizes")
    return materialize(
        skew_aware_join(banded, n_docs * bands, *bucket_sizes, ["group"]),
        "bucket-members",
    )


def _prune_large_buckets(
    members: DataFrame,
    add_shingles: Callable[[DataFrame, int], DataFrame],
    threshold: Fraction,
) -> DataFrame:
    """Remove documents from oversized buckets if they share too few shingles with other documents in such buckets."""
    is_oversized = col("n") > _BLOCK_MEMBERS
    oversized_bucket_nodes, n_nodes = stored(
        members.filter(is_oversized).select("node").distinct(), "crowd"
    )
    if not n_nodes:
        return members.drop("n")
    isolated_nodes, n_isolated = stored(
        add_shingles(oversized_bucket_nodes, n_nodes)
        .select(
            "node",
            size("set").cast("bigint").alias("size"),
            explode("set").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter("holders = 1")
        .groupBy("node", "size")
        .agg(F.count("*").alias("own"))
        .filter(
            (col("size") - col("own")) * threshold.denominator
            < col("size") * threshold.numerator
        )
        .select("node", lit(True).alias("is_loner")),
        "loners",
    )
    flagged_members = members.join(
        broadcast_if_small(isolated_nodes, n_isolated), "node", "left"
    )
    return flagged_members.filter(~is_oversized | col("is_loner").isNull()).select(
        "group", "node"
    )


def _add_block_counts(
    members: DataFrame, *min_block_exprs: Column
) -> tuple[DataFrame, int]:
    """Drop singleton groups and add a ``blocks`` count that covers the group size and each ``min_block_exprs`` aggregate."""
    n_blocks = ceil(
        greatest(lit(1), F.count("*") / _BLOCK_MEMBERS, *min_block_exprs)
    ).alias("blocks")
    group_sizes, n_groups = stored(
        members.groupBy("group").agg(F.count("*").alias("n"), n_blocks).filter("n > 1"),
        "group-sizes",
    )
    members_with_blocks = skew_aware_join(
        members,
        group_sizes.agg(F.sum("n")).first()[0] or 0,
        group_sizes,
        n_groups,
        ["group"],
    )
    return stored(members_with_blocks.drop("n"), "group-members")


def _family_members(
    clusters: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, int]:
    members = clusters.union(clusters.select("root", "root").distinct()).toDF(
        "node", "group"
    )
    members_with_sizes = materialize(
        members.join(candidates.drop("sketch"), "node"), "family-members"
    )
    return _add_block_counts(members_with_sizes, F.sum("size") / _BLOCK_SHINGLES)


def _add_shingle_sets(
    members: DataFrame, count: int, docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Add each member's full shingle set as the ``set`` column. ``count`` is the row count of ``members``."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in slice_texts_by_bytes(batch["text"], _SLICE_BYTES):
                shingles, offsets = build_shingle_sets(
                    batch["text"][span], shingle_words
                )
                yield batch[span].drop_columns("text").append_column(
                    "set", lists(shingles.view(np.int64), offsets)
                )

    texts = docs.join(broadcast_if_small(members, count), "node").select(
        *members.columns, "text"
    )
    return texts.mapInArrow(
        shingle_partition, f"{members.schema.toDDL()}, set ARRAY<BIGINT>"
    )


def _may_be_similar(
    members: pa.RecordBatch, one: np.ndarray, other: np.ndarray, threshold: float
) -> np.ndarray:
    sketches = (
        utf8_bytes(members["sketch"])[0].view(np.uint16).reshape(len(members), -1)
    )
    sizes = members["size"].to_numpy()
    estimate, log_likelihood_ratio = estimate_similarity(
        sketches[one], sketches[other], sizes[one], sizes[other], threshold
    )
    passes_size_filter = np.minimum(
        sizes[one], sizes[other]
    ) + 1 > threshold * np.maximum(sizes[one], sizes[other])
    return passes_size_filter & (
        (estimate >= threshold) | (log_likelihood_ratio < _REJECTION_THRESHOLD)
    )


def _are_similar(
    members: pa.RecordBatch, one: np.ndarray, other: np.ndarray, threshold: Fraction
) -> np.ndarray:
    sets = members["set"]
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    intersection_sizes = np.empty(len(one), np.int64)
    for start, end in pairwise([*np.flatnonzero(np.diff(one, prepend=-1)), len(one)]):
        candidate_indices = other[start:end]
        is_shared = pc.is_in(
            sets.take(candidate_indices).values, sets[one[start]].values
        ).to_numpy(zero_copy_only=False)
        intersection_sizes[start:end] = sum_segments(
            is_shared, lengths_to_offsets(sizes[candidate_indices]), np.int64
        )
    return threshold.denominator * intersection_sizes >= threshold.numerator * (
        sizes[one] + sizes[other] - intersection_sizes
    )
