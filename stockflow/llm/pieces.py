"""SentencePiece encoding (by suffix-array matching) and decoding. Neither requires a shuffle.

Each task concatenates the distinct words of a batch and builds a suffix array. A binary search per piece finds the
suffixes that start with it, and thus all its occurrences. These form the edges of a lattice, which are sorted by
position and relaxed from left to right. A piece sequence is the BPE encoding if and only if every adjacent pair is the
encoding of its own text, so an edge is accepted if its piece may follow the piece that ends at its start position.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from stockflow.llm.batches import (
    lists,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    share,
    slice_texts_by_bytes,
    utf8_bytes,
)
from stockflow.llm.piece_model import SPACE_MARK, PieceModel

_SLICE_BYTES = 1 << 20
_LATTICE_BYTES = 3 << 17
_WORD_CACHE_SIZE = 200_000
# This byte never occurs in UTF-8, so no piece can match across a word boundary.
_WORD_END = 0xFF
# Late positions in very long words have so few edges that a Python loop is cheaper than a NumPy call.
_LONG_WORD_THRESHOLD = 256
_EDGE_COUNT_THRESHOLD = 200


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each full ``text`` as SentencePiece ``piece_ids``, with a ``round_trip`` flag for lossless decoding.

    Existing columns with those names are replaced, and rows are encoded independently. Null text yields nulls and empty
    text yields no pieces. All texts round-trip except those containing U+2581, which SentencePiece treats as a space.
    """
    get_model = share(docs.sparkSession, model)

    @arrow_udf("piece_ids ARRAY<INT>, round_trip BOOLEAN")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(get_model())
        for texts in batches:
            for span in slice_texts_by_bytes(texts, _SLICE_BYTES):
                ids = encoder.encode(texts[span])
                round_trips = pc.equal(
                    _decode(encoder.model, ids), texts[span].cast(pa.binary())
                )
                yield pa.StructArray.from_arrays(
                    [ids, round_trips], ["piece_ids", "round_trip"]
                )

    encoded = encode("text")
    return docs.withColumns(
        {"piece_ids": encoded["piece_ids"], "round_trip": encoded["round_trip"]}
    )


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column, replacing any existing one. A null array yields null.

    Control pieces, the unknown piece, null ids and out-of-vocabulary ids are skipped. Byte pieces that are not
    valid UTF-8 become U+FFFD.
    """
    get_model = share(encoded_df.sparkSession, model)

    @arrow_udf("BINARY")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = get_model()
        for ids in batches:
            yield _decode(local_model, ids)

    return encoded_df.withColumn(
        "text", make_valid_utf8(decode("piece_ids").cast("string"))
    )


def _decode(model: PieceModel, ids: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    surfaces = pa.array([b"", *model.surfaces, b""]).take(
        flat_ids.clip(-1, len(model.surfaces)) + 1
    )
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    joined = pc.binary_join(lists(surfaces, offsets, ids.is_null()), b"")
    return pc.if_else(
        pc.starts_with(joined, " "), pc.binary_replace_slice(joined, 0, 1, b""), joined
    )


class _Encoder:
    """Per-task batch encoder that caches the pieces of the first words seen, which tend to be the most frequent."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._words = pa.array([], pa.large_binary())
        self._pieces = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = _split_before_spaces(texts)
        n_cached = len(self._words)
        words = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = words.dictionary[n_cached:]
        new_pieces = [
            _encode_words(self.model, new_words[span])
            for span in slice_texts_by_bytes(new_words, _LATTICE_BYTES)
            if len(new_words)
        ]
        pieces = pa.concat_arrays([self._pieces, *new_pieces])
        self._words, self._pieces = (
            words.dictionary[:_WORD_CACHE_SIZE],
            pieces[:_WORD_CACHE_SIZE],
        )
        pieces_per_word = pieces.take(words.indices[n_cached:])
        return lists(
            pieces_per_word.values,
            pieces_per_word.offsets.to_numpy()[text_offsets],
            texts.is_null(),
        )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading spaces, and each text's offset into the word array."""
    texts = pc.replace_substring(texts.fill_null(""), SPACE_MARK, " ")
    data, offsets = utf8_bytes(
        pc.if_else(pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " "))
    )
    is_space = data == ord(" ")
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts) - 1,
        [None, pa.py_buffer(starts), pa.py_buffer(data)],
    )
    return words, np.searchsorted(starts, offsets)


def _encode_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    data, offsets = utf8_bytes(words)
    text = np.insert(data, offsets[1:], _WORD_END)
    offsets = offsets + np.arange(len(offsets))
    lengths = np.fromiter(map(len, model.surfaces), np.int32)

    starts, pieces = _build_lattice_edges(model, text, lengths)
    pos_in_word = (np.arange(len(text)) - np.repeat(offsets[:-1], np.diff(offsets)))[
        starts
    ]
    order = np.argsort(
        pos_in_word.astype(np.min_scalar_type(pos_in_word.max())), kind="stable"
    )
    last_piece = _relax_edges(
        model,
        starts[order],
        pieces[order],
        lengths,
        lengths_to_offsets(np.bincount(pos_in_word)),
        len(text),
    )

    is_end = np.zeros(len(text), bool)
    ends = offsets[1:] - 1
    while len(ends):
        is_end[ends] = True
        ends = ends - lengths[last_piece[ends]]
        ends = ends[last_piece[ends] >= 0]
    return lists(
        last_piece[is_end], lengths_to_offsets(sum_segments(is_end, offsets, np.int64))
    )


def _build_lattice_edges(
    model: PieceModel, text: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and piece id of every match, using byte fallback for out-of-vocabulary characters."""
    depth = model.search_bounds.itemsize
    padded = np.concatenate([text, np.full(depth + 8, _WORD_END, np.uint8)])
    suffixes = _build_suffix_array(padded, len(text), depth)
    prefixes = np.ndarray(len(text), f"S{depth}", padded, strides=(1,))[suffixes]
    first_match = np.searchsorted(prefixes, model.search_bounds[0])
    match_counts = (
        np.searchsorted(prefixes, model.search_bounds[1], side="right") - first_match
    )
    starts = suffixes[concat_ranges(first_match, match_counts)]

    is_known = text == _WORD_END
    is_known[starts] = True
    char_starts = np.flatnonzero(text & 0xC0 != 0x80)
    fallback_positions = np.flatnonzero(
        np.repeat(~is_known[char_starts], np.diff(char_starts, append=len(text)))
    )
    pieces = [
        np.repeat(model.matchable, match_counts),
        model.byte_pieces[text[fallback_positions]],
    ]
    return np.concatenate([starts, fallback_positions], dtype=np.int32), np.concatenate(
        pieces, dtype=np.int32
    )


def _build_suffix_array(padded: np.ndarray, size: int, depth: int) -> np.ndarray:
    """Sort suffixes eight bytes at a time, up to the word end or ``depth`` bytes, since no piece extends further."""
    sort_keys = np.ndarray(size + depth, ">u8", padded, strides=(1,)).astype(np.uint64)
    word_ends = np.flatnonzero(padded[:size] == _WORD_END)
    bytes_left = np.repeat(word_ends, np.diff(word_ends, prepend=-1)) - np.arange(size)
    suffixes = np.argsort(sort_keys[:size]).astype(np.int32)
    tied = np.arange(size)
    group = np.zeros(size, np.int64)
    for offset in range(8, depth, 8):
        keys = sort_keys[suffixes[tied] + (offset - 8)]
        group[1:] = (
            np.cumsum((keys[1:] != keys[:-1]) | (group[1:] != group[:-1])) + group[:1]
        )
        active = bytes_left[suffixes[tied]] >= offset
        tied, group = tied[active], group[active]
        suffixes[tied] = suffixes[tied][
            np.lexsort((sort_keys[suffixes[tied] + offset], group))
        ]
    return suffixes


def _relax_edges(
    model: PieceModel,
    starts: np.ndarray,
    pieces: np.ndarray,
    lengths: np.ndarray,
    edge_offsets: np.ndarray,
    size: int,
) -> np.ndarray:
    """Return the last piece in the encoding of the word prefix ending at each position, or -1 at a word start.

    ``edge_offsets`` groups the edges by their position within the word, so all words are processed in lockstep.
    """
    ends = starts + lengths[pieces]
    last_piece = np.full(size, -1, np.int32)
    last_piece[ends[: edge_offsets[1]]] = pieces[: edge_offsets[1]]
    scalar_start = (
        np.flatnonzero(np.diff(edge_offsets) >= _EDGE_COUNT_THRESHOLD).max(
            initial=min(_LONG_WORD_THRESHOLD, len(edge_offsets) - 2)
        )
        + 1
    )
    for low, high in pairwise(edge_offsets[1 : scalar_start + 1]):
        accepted = low + np.flatnonzero(
            model.may_follow(last_piece[starts[low:high]], pieces[low:high])
        )
        last_piece[ends[accepted]] = pieces[accepted]

    may_follow = cache(
        lambda left, right: model.may_follow(np.array([left]), np.array([right]))[0]
    )
    for start, end, piece in zip(
        *(
            memoryview(edges[edge_offsets[scalar_start] :])
            for edges in (starts, ends, pieces)
        )
    ):
        if may_follow(last_piece.item(start), piece):
            last_piece[end] = piece
    return last_piece
