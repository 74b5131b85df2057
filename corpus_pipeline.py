"""Turn raw documents into tokenized training data: filter by language, deduplicate, decontaminate and encode.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet to the shared directory in
``spark.checkpoint.dir``, so losing an executor does not recompute earlier stages. All stages except the last preserve
their input columns, including any extra ones, and every stage returns an empty DataFrame for empty input.

The three stages that compare documents require ids: they drop rows with a null ``doc_id`` and deduplicate on
``doc_id``.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from stockflow.llm.batches import use_small_batches
from stockflow.llm.decontamination import find_contamination
from stockflow.llm.joins import broadcast_if_small, deduplicate_by_id, stored, without
from stockflow.llm.language import predict_language, train_language_model
from stockflow.llm.line_dedup import remove_repeated_runs
from stockflow.llm.near_dedup import near_duplicate_groups
from stockflow.llm.piece_model import load_piece_model
from stockflow.llm.pieces import encode_texts
from stockflow.llm.stages import run_stages
from stockflow.session import build_session
from stockflow.sources.tables import read_with_inferred_schema

MIN_LANGUAGE_SCORE = 0.65
MIN_LANGUAGE_COVERAGE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently classified as a labelled language.

    Documents without a ``lang`` label can still pass. If no document is labelled, all documents are dropped.
    """
    use_small_batches(spark)
    prediction = predict_language(spark, train_language_model(docs))
    return docs.filter(
        (prediction["score"] >= MIN_LANGUAGE_SCORE)
        & (prediction["coverage"] >= MIN_LANGUAGE_COVERAGE)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated line sequences, keeping the first occurrence, and recompute ``n_chars``.

    Documents left null or blank are dropped. This removes exact duplicates, unless short enough to match by chance.
    """
    deduped_df = remove_repeated_runs(docs).filter(col("text").rlike(r"\S"))
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (similarity threshold of 0.8 on five-word shingles).

    Documents with no words are retained.
    """
    use_small_batches(spark)
    return _drop_rejected_docs(docs, near_duplicate_groups(docs).filter(~col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item. Documents with no words are retained."""
    return _drop_rejected_docs(
        docs,
        find_contamination(
            docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
        ).filter("n_hit > 0"),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text``, replacing it with ``piece_ids`` and a ``round_trip`` flag. Both are null for null text."""
    use_small_batches(spark)
    return encode_texts(docs, load_piece_model()).drop("text")


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, store_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Set ``store_dir`` to make the run resumable."""
    return run_stages(spark, STAGES, sf_dir, store_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, logging each stage's document count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--store",
        required=True,
        help="shared folder for the stages' results; a stopped run resumes",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockflow").setLevel(logging.INFO)
    run(build_session(), args.data, args.store)


def _drop_rejected_docs(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    return without(
        deduplicate_by_id(docs),
        broadcast_if_small(*stored(rejected_df.select("doc_id"), "rejected")),
    )


if __name__ == "__main__":
    main()
