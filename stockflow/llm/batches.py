"""Helpers for tasks that process Arrow batches with numpy."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MB, unless a limit is already configured.

    By default a batch of documents can reach 64 MB, and each core holds several off-heap copies of it.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def share(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model of bounded size and return a function that tasks call to load it."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(pickled.value)


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Split a batch into slices of about ``max_bytes`` to bound a task's memory use, keeping each text whole."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def run_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of rows with equal ``keys``, beginning with 0."""
    values = np.stack([batch[key].to_numpy() for key in keys])
    return np.flatnonzero(
        np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into chunks of about ``max_bytes``, keeping rows with equal ``keys`` together."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= max_bytes:
            combined = pa.concat_batches(buffer)
            last_run_start = run_starts(combined, keys)[-1]
            buffer = [combined[last_run_start:]]
            buffered_bytes = 0
            if last_run_start:
                yield combined[:last_run_start]
    if buffer:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment of ``values`` delimited by ``offsets``. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def lists(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts, and their offsets."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of several texts: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = token_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    word_counts = sum_segments(
        is_word, lengths_to_offsets(token_lists.value_lengths().to_numpy()), np.int64
    )
    encoded = (words if is_word.all() else words.filter(is_word)).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(word_counts)
    )
