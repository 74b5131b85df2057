"""Load a SentencePiece BPE vocabulary into the arrays used for lattice encoding."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece

SPACE_MARK = "▁"

_NO_MERGE_RANK = np.iinfo(np.int32).max

# Model settings required by the encoder, as (protobuf section, field number, default value, required value).
_REQUIRED_SETTINGS = {
    "the BPE model type": (2, 3, 1, 2),
    "byte fallback": (2, 35, 0, 1),
    "identity normalisation": (3, 2, b"", b""),
    "a dummy prefix": (3, 3, 1, 1),
    "white space kept as it is": (3, 4, 1, 0),
}


class PieceModel(NamedTuple):
    """BPE vocabulary holding each piece's bytes and the merge sequence that builds it from characters.

    ``search_bounds`` holds the lower and upper bounds of the strings prefixed by each ``matchable`` piece. The states
    of piece ``p`` are stored contiguously from ``first_state[p]``. Each has a first symbol, a last symbol and the rank
    of its next merge. ``pairs`` encodes mergeable symbols as ``left * size + right``; ``pair_rank`` holds their ranks.
    """

    surfaces: list[bytes]
    matchable: np.ndarray
    search_bounds: np.ndarray
    byte_pieces: np.ndarray
    first_state: np.ndarray
    first_symbol: np.ndarray
    last_symbol: np.ndarray
    next_rank: np.ndarray
    pairs: pd.Index
    pair_rank: np.ndarray

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair's concatenated text encodes to the same two pieces, with no cross-boundary merge."""
        vocab_size = len(self.surfaces)
        inverse, unique_pairs = pd.factorize(left.astype(np.int64) * vocab_size + right)
        left_state = self.first_state[unique_pairs // vocab_size]
        right_state = self.first_state[unique_pairs % vocab_size]
        is_compatible = np.ones(len(unique_pairs), bool)
        pending = np.arange(len(unique_pairs))
        while len(pending):
            boundary_rank = self.pair_rank[
                self.pairs.get_indexer(
                    self.last_symbol[left_state] * vocab_size
                    + self.first_symbol[right_state]
                )
            ]
            left_rank = self.next_rank[left_state]
            right_rank = self.next_rank[right_state]
            # On a rank tie, the leftmost merge is applied first.
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_compatible[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left_state = (left_state + (left_rank <= right_rank))[active]
            right_state = (right_state + (left_rank > right_rank))[active]
            pending = pending[active]
        return is_compatible[inverse]


def load_piece_model(path: str | Path | None = None) -> PieceModel:
    """Read a ``.model`` file, by default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.

    It must be lossless BPE: with byte fallback, and without normalisation.
    """
    path = path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    content = Path(path).read_bytes()
    sections = dict(_parse_protobuf_fields(content))
    for name, (section, field, default, required) in _REQUIRED_SETTINGS.items():
        if (
            dict(_parse_protobuf_fields(sections.get(section, b""))).get(field, default)
            != required
        ):
            raise ValueError(f"{path} is not a SentencePiece model with {name}")

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    vocab_size = len(processor)
    surfaces = [b""] * vocab_size
    id_by_text = {}
    byte_pieces = np.zeros(256, np.int64)
    for piece in range(vocab_size):
        text = processor.id_to_piece(piece).replace(SPACE_MARK, " ")
        if processor.is_byte(piece):
            surfaces[piece] = bytes.fromhex(text[3:5])
            byte_pieces[surfaces[piece][0]] = piece
        elif not (processor.is_control(piece) or processor.is_unknown(piece)):
            surfaces[piece], id_by_text[text] = text.encode(), piece
    if any(" " in text.lstrip(" ") for text in id_by_text):
        raise ValueError(f"{path} has pieces that span several words")

    ranks = np.unique(
        [-processor.get_score(piece) for piece in range(vocab_size)],
        return_inverse=True,
    )[1].tolist()
    rank_by_text = {text: ranks[piece] for text, piece in id_by_text.items()}
    pairs = {
        id_by_text[text[:split]] * vocab_size + id_by_text[text[split:]]: rank
        for text, rank in rank_by_text.items()
        for split in range(1, len(text))
        if text[:split] in id_by_text and text[split:] in id_by_text
    }
    # Byte and control pieces share an initial state that never merges.
    states = [(processor.unk_id(), processor.unk_id(), _NO_MERGE_RANK)]
    first_state = np.zeros(vocab_size, np.int64)
    matchable = []
    for text, piece in sorted(id_by_text.items()):
        first_state[piece] = len(states)
        states.extend(
            (id_by_text[first], id_by_text[last], rank)
            for first, last, rank in _merge_history(text, rank_by_text)
        )
        if states[-1][0] == piece:
            matchable.append(piece)
    width = max(map(len, surfaces))
    bounds = np.array(
        [
            [surfaces[piece].ljust(width, pad_byte) for piece in matchable]
            for pad_byte in (b"\0", b"\xff")
        ]
    )
    # A missing pair has index -1, which selects the trailing sentinel rank.
    merges = pd.Index(list(pairs)), np.array([*pairs.values(), _NO_MERGE_RANK])
    return PieceModel(
        surfaces,
        np.array(matchable),
        bounds,
        byte_pieces,
        first_state,
        *np.array(states).T,
        *merges,
    )


def _merge_history(
    text: str, rank_by_text: dict[str, int]
) -> Iterator[tuple[str, str, int]]:
    symbols = list(text)
    while True:
        merges = [
            (rank_by_text.get(symbols[i] + symbols[i + 1], _NO_MERGE_RANK), i)
            for i in range(len(symbols) - 1)
        ]
        rank, i = min(merges, default=(_NO_MERGE_RANK, 0))
        yield symbols[0], symbols[-1], rank
        if rank == _NO_MERGE_RANK:
            return
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message, to read settings the library does not expose."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        end = next(i for i in range(offset, len(message)) if message[i] < 128) + 1
        varint_bytes, offset = message[offset:end], end
        return sum((byte & 127) << 7 * i for i, byte in enumerate(varint_bytes))

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + length]
            offset += length
