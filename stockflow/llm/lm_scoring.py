"""Score whole documents with a gated recurrent (GRU) language model trained on the corpus itself.

A token's probability is the product of P(class), P(symbol | class) and P(word | symbol). The first two come from the
network's hidden state. Frequent words have dedicated symbols. Rarer words share a symbol by suffix and split its
probability in proportion to their corpus counts. This keeps the network size fixed. The word count table grows with the
corpus and is never collected in full: the most frequent words (the head) are broadcast, and the long tail is joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, log10, pmod

from stockflow.llm import gru
from stockflow.llm.batches import (
    TokenizedTexts,
    lists,
    lengths_to_offsets,
    sum_segments,
    share,
    split_words,
    slice_texts_by_bytes,
    utf8_bytes,
)
from stockflow.llm.joins import deduplicate_by_id
from stockflow.storage.workspace import materialize

_SLICE_BYTES = 1 << 22
_HEAD_WORDS = 1 << 18
_MAX_BUFFERED_WORDS = 1 << 20
_SCORING_BATCH_TOKENS = 1 << 23
_NUM_SUFFIXES = 1 << 16
# (start bucket, end bucket, learning rate) per stage, with documents hashed into 16 buckets. Parameters are averaged
# across tasks after each stage. Early stages are short because tasks diverge most while the network is still untrained.
_TRAINING_STAGES = ((0, 1, 0.03), (1, 3, 0.02), (3, 8, 0.01), (8, 16, 0.004))


class Vocabulary(NamedTuple):
    """Hashes and counts of the most frequent words, by descending count, and the symbol mapping for all other words."""

    head: pd.Index
    head_counts: np.ndarray
    own_symbols: int
    ending_symbols: np.ndarray

    def read(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts' EOS-terminated symbols, plus each distinct word's hash and head index (-1 if absent)."""
        hashes = words.hashes().view(np.int64)
        head_indices = self.head.get_indexer(hashes)
        has_dedicated_symbol = (head_indices >= 0) & (head_indices < self.own_symbols)
        symbols = np.where(
            has_dedicated_symbol,
            head_indices + 1,
            self.ending_symbols[_encode_suffixes(words)],
        ).astype(np.uint16)
        return (
            np.insert(symbols[words.codes], words.offsets[1:], gru.EOS_SYMBOL),
            hashes,
            head_indices,
        )


class RecurrentModel(NamedTuple):
    """A trained language model. ``symbol_mass`` is the smoothed word count per symbol, including one unseen word."""

    vocabulary: Vocabulary
    network: gru.Network
    symbol_mass: np.ndarray
    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int
    smoothing: float


def train_recurrent_model(
    docs: DataFrame,
    hidden: int = 12,
    n_classes: int = 16,
    window: int = 16,
    smoothing: float = 0.1,
) -> RecurrentModel:
    """Count the tokens in the ``text`` column and train the network on them for one epoch.

    Text is split on ASCII whitespace, with A-Z lowercased and an EOS token appended. Null text is treated as empty.
    The model has ``n_classes ** 2`` symbols and is uniform over them if the input has no rows.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_words, "word BIGINT, ending INT, n BIGINT")
    word_counts = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("n")),
        "word-counts",
    )
    n_docs = texts.count()
    vocabulary, token_counts, distinct_counts = _build_vocabulary(
        word_counts, n_docs, n_classes * n_classes
    )
    is_shared = np.arange(len(token_counts)) > vocabulary.own_symbols
    symbol_mass = token_counts + smoothing * np.maximum(distinct_counts + is_shared, 1)

    get_vocabulary = share(spark, vocabulary)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocabulary = get_vocabulary()
        for batch, words in _tokenize_batches(batches):
            symbols = np.split(
                local_vocabulary.read(words)[0],
                (words.offsets + np.arange(len(batch) + 1))[1:-1],
            )
            yield pa.record_batch(
                {
                    "part": batch["part"],
                    "symbols": [sequence.tobytes() for sequence in symbols],
                }
            )

    bucketed_texts = texts.withColumn(
        "part", pmod(F.hash("text"), lit(_TRAINING_STAGES[-1][1]))
    )
    encoded = materialize(
        bucketed_texts.mapInArrow(encode_partition, "part INT, symbols BINARY"),
        "symbols",
    )
    network = gru.init_network(symbol_mass.reshape(n_classes, n_classes), hidden)
    for start, end, rate in _TRAINING_STAGES:
        # An averaged update is no larger than the per-task updates, so avoid spreading few tokens over many tasks.
        n_tasks = 1 + int(token_counts.sum()) * (end - start) // (
            _TRAINING_STAGES[-1][1] * gru.symbols_for_full_batch(window)
        )
        stage_docs = encoded.where(col("part").between(start, end - 1)).coalesce(
            n_tasks
        )
        network = _train_stage(stage_docs, network, window, rate)
    return RecurrentModel(
        vocabulary,
        network,
        symbol_mass,
        word_counts,
        n_docs,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        smoothing,
    )


def score_documents(docs: DataFrame, model: RecurrentModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per document.

    ``score`` is the model's log10 probability of the full text including EOS. ``base_score`` is the log10 probability
    under a smoothed unigram baseline. Null or empty text is scored as a single EOS token. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the greatest text. Other columns are ignored.
    """
    get_model = share(docs.sparkSession, model._replace(word_counts=None))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = get_model()
        for batch, symbols in _coalesce_batches(
            _score_frequent_words(local_model, *chunk)
            for chunk in _tokenize_batches(batches)
        ):
            log_likelihoods = gru.log_likelihoods(
                local_model.network,
                symbols,
                lengths_to_offsets(batch["n_tokens"].to_numpy()),
            )
            yield batch.append_column(
                "log_symbols", pa.array(log_likelihoods / math.log(10))
            )

    schema = (
        "doc_id BIGINT, n_tokens BIGINT, known BIGINT, log_counts DOUBLE, log_masses DOUBLE, rare ARRAY<BIGINT>, "
        "log_symbols DOUBLE"
    )
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), "text"))
    head_scores = materialize(texts.mapInArrow(score_partition, schema), "head-scores")
    # Each word outside the head accounts for at most 1 in 262,144 training tokens, so no known word is a hot join key.
    rare_word_scores = (
        head_scores.select("doc_id", explode("rare").alias("word"))
        .join(model.word_counts.hint("shuffle_hash"), "word")
        .groupBy("doc_id")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("n") / model.smoothing + 1)).alias("rare_gain"),
        )
    )
    log_counts = col("log_counts") + coalesce("rare_gain", lit(0.0))
    log_total = math.log10(model.tokens + model.smoothing * (model.distinct_tokens + 1))
    return head_scores.join(rare_word_scores, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (col("known") + coalesce("rare_known", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (col("log_symbols") + log_counts - col("log_masses")).alias("score"),
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in batches:
        for span in slice_texts_by_bytes(batch["text"], _SLICE_BYTES):
            yield batch[span], split_words(batch["text"][span])


def _coalesce_batches(
    chunks: Iterator[tuple[pa.RecordBatch, np.ndarray]],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Merge small batches to amortize scoring, which takes one step per token of a batch's longest document."""
    batch_buffer, symbol_buffer = [], []
    for batch, symbols in chunks:
        if sum(map(len, symbol_buffer)) >= _SCORING_BATCH_TOKENS:
            yield pa.concat_batches(batch_buffer), np.concatenate(symbol_buffer)
            batch_buffer, symbol_buffer = [], []
        batch_buffer.append(batch)
        symbol_buffer.append(symbols)
    if batch_buffer:
        yield pa.concat_batches(batch_buffer), np.concatenate(symbol_buffer)


def _encode_suffixes(words: TokenizedTexts) -> np.ndarray:
    """Encode the last two bytes of each distinct word as an integer."""
    data, offsets = utf8_bytes(words.distinct)
    return (
        data[np.maximum(offsets[1:] - 2, offsets[:-1])].astype(np.int32) << 8
        | data[offsets[1:] - 1]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(partial_counts)
            .group_by(["word", "ending"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns(["word", "ending", "n"]).to_batches()

    buffer = []
    for _, words in _tokenize_batches(batches):
        counts = np.bincount(words.codes)
        buffer.append(
            pa.record_batch(
                {
                    "word": words.hashes().view(np.int64),
                    "ending": _encode_suffixes(words),
                    "n": counts,
                }
            )
        )
        if sum(map(len, buffer)) >= _MAX_BUFFERED_WORDS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _build_vocabulary(
    word_counts: DataFrame, n_docs: int, symbols: int
) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """Build a vocabulary that assigns half the symbols to frequent words and the rest to suffixes.

    Also returns the total and distinct token counts per symbol.
    """
    # The count histogram is far smaller than the word table and is enough to find the frequency cutoff for the head.
    histogram = (
        word_counts.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    )
    count_cutoff = (
        histogram["n"][histogram["count"].cumsum() > _HEAD_WORDS]
        .to_numpy()
        .max(initial=0)
    )
    head = (
        word_counts.where(col("n") > int(count_cutoff))
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    top_words = head[: symbols // 2 - 1]

    suffix_counts = (
        word_counts.groupBy("ending")
        .agg(F.sum("n").alias("n"), count("*").alias("types"))
        .toArrow()
    )
    token_counts = _count_by_suffix(suffix_counts, "n") - _count_by_suffix(
        top_words, "n"
    )
    distinct_counts = _count_by_suffix(suffix_counts, "types") - _count_by_suffix(
        top_words
    )
    ranks = np.argsort(np.argsort(-token_counts, kind="stable"))
    suffix_symbols = np.minimum(len(top_words) + 1 + ranks, symbols - 1)
    token_counts, distinct_counts = (
        np.bincount(suffix_symbols, values, symbols)
        for values in (token_counts, distinct_counts)
    )
    token_counts[: len(top_words) + 1] = np.append(n_docs, top_words["n"].to_numpy())
    distinct_counts[: len(top_words) + 1] = token_counts[: len(top_words) + 1] > 0
    return (
        Vocabulary(
            pd.Index(head["word"].to_numpy()),
            head["n"].to_numpy(),
            len(top_words),
            suffix_symbols,
        ),
        token_counts,
        distinct_counts,
    )


def _count_by_suffix(rows: pa.Table, weight_col: str | None = None) -> np.ndarray:
    return np.bincount(
        rows["ending"].to_numpy(),
        weight_col and rows[weight_col].to_numpy(),
        _NUM_SUFFIXES,
    )


def _train_stage(
    encoded: DataFrame, network: gru.Network, window: int, rate: float
) -> gru.Network:
    """Train a copy of ``network`` on each partition and average the parameters, weighted by token count."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network, n_tokens = network, 0
        for batch in batches:
            symbols = utf8_bytes(batch["symbols"])[0].view(np.uint16)
            local_network = gru.train(local_network, symbols, window, rate)
            n_tokens = n_tokens + len(symbols)
        if n_tokens:
            yield pa.record_batch(
                {"sums": [np.append(local_network.flat(), 1.0) * n_tokens]}
            )

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = (row.values.to_numpy() for batch in batches for row in batch["sums"])
        yield pa.record_batch(
            {"sums": [sum(vectors, np.zeros(len(network.flat()) + 1))]}
        )

    n_reducers = math.isqrt(
        int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    weighted_params = encoded.select("symbols").mapInArrow(
        fit_partition, "sums ARRAY<DOUBLE>"
    )
    partial_sums = (
        weighted_params.repartition(n_reducers)
        .mapInArrow(sum_vectors, weighted_params.schema)
        .toArrow()
    )
    sums = next(sum_vectors(partial_sums.to_batches()))["sums"].values.to_numpy()
    return (
        network.viewing((sums[:-1] / sums[-1]).astype(np.float32))
        if sums[-1]
        else network
    )


def _score_frequent_words(
    model: RecurrentModel, docs: pa.RecordBatch, words: TokenizedTexts
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return partial document scores from the head, treating ``rare`` words as unseen, and the concatenated symbols."""
    symbols, hashes, head_indices = model.vocabulary.read(words)
    counts = np.append(model.vocabulary.head_counts, 0)[head_indices]
    is_rare = (head_indices < 0)[words.codes]
    n_words = np.diff(words.offsets)
    n_rare = sum_segments(is_rare, words.offsets, np.int64)
    log_counts = sum_segments(
        np.log10(counts + model.smoothing)[words.codes], words.offsets
    )
    columns = {
        "doc_id": docs["doc_id"].to_numpy().copy(),
        "n_tokens": n_words + 1,
        "known": n_words - n_rare + (model.documents > 0),
        "log_counts": log_counts + math.log10(model.documents + model.smoothing),
        "log_masses": sum_segments(
            np.log10(model.symbol_mass)[symbols], lengths_to_offsets(n_words + 1)
        ),
        "rare": lists(hashes[words.codes[is_rare]], lengths_to_offsets(n_rare)),
    }
    return pa.record_batch(columns), symbols
