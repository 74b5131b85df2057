"""Queries that run each operator on the full tables of a data directory, using production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    xxhash64,
)

from stockflow.llm.block_classifier import train_block_weights
from stockflow.llm.decontamination import find_contamination
from stockflow.llm.expressions import is_held_out
from stockflow.llm.extraction import extract_main_text
from stockflow.llm.language import identify_languages, train_language_model
from stockflow.llm.licenses import scan_licenses
from stockflow.llm.line_dedup import remove_repeated_runs
from stockflow.llm.lm_scoring import score_documents, train_recurrent_model
from stockflow.llm.near_dedup import near_duplicate_groups
from stockflow.llm.neighbours import build_index, search
from stockflow.llm.piece_model import load_piece_model
from stockflow.llm.pieces import encode_texts
from stockflow.llm.sharding import assign_shards
from stockflow.sources.tables import read_with_inferred_schema
from stockflow.storage.workspace import materialize


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with a 20% holdout."""
    docs = read_with_inferred_schema(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out(5)
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "coverage"
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, piece count, and whether the ids decode to the original text."""
    encoded_df = encode_texts(
        read_with_inferred_schema(spark, data_dir, "documents"),
        load_piece_model(model_path),
    )
    return encoded_df.select(
        "doc_id", "piece_ids", array_size("piece_ids").alias("n_pieces"), "round_trip"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other embeddings by cosine similarity for each embedding whose id is divisible by 50."""
    vectors = read_with_inferred_schema(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text and its length, using a block classifier trained on pages with article markup."""
    pages = read_with_inferred_schema(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, train_block_weights(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, the most restrictive category, and the matching sentences."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    return scan_licenses(docs).select(
        "doc_id", "licenses", "license_category", "license_matches"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with a benchmark item, and hash the matching item ids."""
    contamination_df = find_contamination(
        read_with_inferred_schema(spark, data_dir, "documents"),
        read_with_inferred_schema(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def sharding(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and keeping identical texts adjacent."""
    digests = read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("bigint") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    sharded_df = assign_shards(
        materialize(digests, "text-digests"), shards, size="size", group="text_hash"
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping first occurrences and chance repeats, and count removed lines per document."""
    docs = read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    return remove_repeated_runs(docs, count_as="n_lines_removed")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at a Jaccard threshold of 0.85 on 3-word shingles, flagging each group's representative."""
    return near_duplicate_groups(
        read_with_inferred_schema(spark, data_dir, "documents"),
        shingle_words=3,
        threshold=0.85,
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a recurrent model trained with a 10% holdout."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    held_out = is_held_out(10)
    model = train_recurrent_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
