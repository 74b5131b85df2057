"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each task counts n-grams per language and bucket, and Spark sums the counts. The resulting log-probability matrix has a
fixed size, so it is broadcast and texts are scored without a shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from stockflow.llm.batches import (
    lengths_to_offsets,
    sum_segments,
    share,
    slice_texts_by_bytes,
)
from stockflow.storage.workspace import materialize

UNDETERMINED = "und"

_PREDICTION_FIELDS = ("lang_pred", "score", "coverage")
_LETTER = r"\p{L}"
_SLICE_BYTES = 1 << 20
_BLOCK_CHARS = 1 << 17
# Maximum matrix size to collect and broadcast: 128 MB, or 256 languages at the default number of buckets.
_MAX_CELLS = 1 << 25


class LanguageModel(NamedTuple):
    """Log-priors per language, and log-likelihoods of each n-gram bucket (columns) given a language (rows).

    The last column is all zeros and belongs to the padding bucket, which marks positions with no n-gram.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_gram: int
    bucket_bits: int


def train_language_model(
    docs: DataFrame,
    max_ngram_length: int = 4,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full ``text`` of rows with a non-null ``lang`` and at least one letter, without deduplicating."""
    num_buckets = 1 << bucket_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An extra bucket holds the document count, used for the priors.
        counts = defaultdict(lambda: np.zeros(num_buckets + 1, np.int64))
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                counts[lang][num_buckets] += len(texts)
                for span in slice_texts_by_bytes(texts, _SLICE_BYTES):
                    for bucket_ids, _ in _hash_char_ngrams(
                        texts[span], max_ngram_length, bucket_bits
                    ):
                        counts[lang][:num_buckets] += np.bincount(
                            bucket_ids.ravel(), minlength=num_buckets
                        )[:num_buckets]
        for lang, row in counts.items():
            seen_buckets = np.flatnonzero(row)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(seen_buckets)),
                    "bucket": seen_buckets,
                    "n": row[seen_buckets],
                }
            )

    labelled_df = docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    partial_counts_df = labelled_df.mapInArrow(
        count_ngrams, "lang STRING, bucket BIGINT, n BIGINT"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n")),
        "language-counts",
    )
    totals = (
        counts_df.filter(col("bucket") == num_buckets)
        .orderBy("lang")
        .take(_MAX_CELLS // num_buckets + 1)
    )
    if len(totals) * num_buckets > _MAX_CELLS:
        raise ValueError(
            f"more than {_MAX_CELLS // num_buckets} languages; lower bucket_bits"
        )

    languages = [row.lang for row in totals]
    doc_counts = np.array([row.n for row in totals])
    ngram_counts = counts_df.filter(col("bucket") < num_buckets).toArrow()
    lang_indices = pc.index_in(
        ngram_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.full((len(languages), num_buckets), smoothing)
    counts[lang_indices, ngram_counts["bucket"].to_numpy()] += ngram_counts[
        "n"
    ].to_numpy()
    log_likelihoods = np.pad(
        np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
        [(0, 0), (0, 1)],
    )
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        log_likelihoods,
        max_ngram_length,
        bucket_bits,
    )


def predict_language(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return a struct of the full text's most likely language ``lang_pred``, its posterior ``score`` and ``coverage``.

    The posterior only compares the known languages, so it is high for almost any long text. Coverage is the fraction
    of the text that the language explains better than chance, and is low for unknown scripts and for noise.

    Returns ``und`` and zeros if the text is null or has no letters, or if the model has no languages.
    Ties go to the language that sorts first.
    """
    get_model = share(spark, model)

    @arrow_udf("lang_pred STRING, score DOUBLE, coverage DOUBLE")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = get_model()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _predict(local_model, texts[span])
                    for span in slice_texts_by_bytes(texts, _SLICE_BYTES)
                ]
            )

    return predict_udf(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the three ``predict_language`` fields as columns, replacing any existing columns with those names."""
    prediction = predict_language(docs.sparkSession, model)
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_FIELDS})


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    lang_indices = np.full(len(texts), len(model.languages))
    metrics = np.zeros((2, len(texts)))
    if model.languages:
        log_joint = np.repeat(model.log_priors[:, None], len(texts), axis=1)
        covered_chars = np.zeros_like(log_joint)
        lengths = np.zeros(len(texts))
        uniform_log_prob = -model.longest_gram * model.bucket_bits * math.log(2)
        # Equivalent to multiplying a sparse (texts, buckets) count matrix by each language's log-likelihoods.
        for bucket_ids, offsets in _hash_char_ngrams(
            texts, model.longest_gram, model.bucket_bits
        ):
            lengths += np.diff(offsets)
            for lang_index, row in enumerate(model.log_likelihoods):
                char_log_probs = row.take(bucket_ids).sum(axis=0)
                log_joint[lang_index] += sum_segments(char_log_probs, offsets)
                covered_chars[lang_index] += sum_segments(
                    char_log_probs > uniform_log_prob, offsets, np.int32
                )
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER).fill_null(False)
        )
        lang_indices[valid_indices] = log_joint.argmax(axis=0)[valid_indices]
        metrics[0, valid_indices] = (
            1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)[valid_indices]
        )
        metrics[1, valid_indices] = (
            covered_chars[lang_indices[valid_indices], valid_indices]
            / lengths[valid_indices]
        )
    labels = pa.array([*model.languages, UNDETERMINED]).take(lang_indices)
    return pa.StructArray.from_arrays([labels, *metrics], _PREDICTION_FIELDS)


def _hash_char_ngrams(
    texts: pa.Array, max_ngram_length: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's n-gram bucket ids, shaped (n-gram length, position), and the text offsets within the block.

    Texts are lowercased and padded with a space on each side. N-grams that would cross into the next text are assigned
    the padding bucket ``2 ** bucket_bits``.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer(
        ("".join(padded) + " " * max_ngram_length).encode("utf-32-le"), np.uint32
    )
    for start in range(0, offsets[-1], _BLOCK_CHARS):
        size = min(_BLOCK_CHARS, offsets[-1] - start)
        bucket_ids = np.empty((max_ngram_length, size), np.intp)
        hashes = np.ones(size, np.uint32)
        for i in range(max_ngram_length):
            hashes = (
                hashes ^ (hashes >> np.uint32(15)) ^ code_points[start + i :][:size]
            ) * np.uint32(0x9E3779B1)
            bucket_ids[i] = hashes >> np.uint32(32 - bucket_bits)
            invalid_starts = (offsets[1:, None] - start - np.arange(1, i + 1)).ravel()
            bucket_ids[
                i, invalid_starts[(invalid_starts >= 0) & (invalid_starts < size)]
            ] = (1 << bucket_bits)
        yield bucket_ids, (offsets - start).clip(0, size)
