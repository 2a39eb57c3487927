"""Vectorised encoding and decoding of a corpus with a SentencePiece BPE model.

The sentencepiece library is only used on the driver, to load the model file. Tasks receive the vocabulary, split their
texts into words, and apply vectorised BPE merges to each distinct word in a batch. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nearlab.llm.merges import MergeTable
from nearlab.llm.tasks import (
    WorkerCache,
    to_binary_array,
    lengths_to_bounds,
    flat_bytes,
    select_id_and_text,
    iter_chunks,
    to_list_array,
)

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"

_ID_DTYPE = np.dtype("<i4")
_CODE_POINTS = 0x110000
# Decoding sentinels that never occur in UTF-8: _CONTROL marks a control id, and _INVALID a literal 0xFF or 0xFE byte.
_CONTROL, _INVALID = b"\xff", b"\xfe"
_ESCAPED_BYTES = {0xDC00 + byte: "\ufffd" for byte in range(0x80, 0x100)} | {
    0xDC00 + _CONTROL[0]: ""
}
_PROBE_FRAGMENTS = (
    "The",
    "understanding",
    "42",
    " ",
    "  ",
    "\n",
    "\t",
    "ﬁ²",
    "é",
    "語",
    "𠜎",
    SPACE_MARK,
    "<s>",
)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode documents (`doc_id`, `text`) into (`doc_id`, `ids`) rows, matching the sentencepiece library.

    No BOS or EOS id is added, sampling is disabled, and special token names are treated as plain text. Score ties are
    broken by merging the leftmost pair first. Null or empty text yields no ids. Each row is encoded independently and
    without truncation, regardless of its id or any duplicates. Empty input yields empty output. The model must be
    supported by `PieceVocabulary.read`.
    """
    codec = WorkerCache(docs.sparkSession, PieceVocabulary.read(model_file), PieceCodec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": codec.get().encode(batch["text"])}
            )

    return select_id_and_text(docs).mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode (`doc_id`, `ids`) rows into (`doc_id`, `ids`, `text`), matching the sentencepiece library.

    The ids need not come from `encode_texts`: control ids are skipped, and each invalid UTF-8 byte becomes U+FFFD. A
    null or empty list decodes to an empty string, and a list containing a null or out-of-vocabulary id decodes to
    null. Rows are decoded independently. Empty input yields empty output.
    """
    codec = WorkerCache(
        encoded.sparkSession, PieceVocabulary.read(model_file), PieceCodec
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, "ids"):
            yield batch.append_column("text", codec.get().decode(batch["ids"]))

    rows = encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return rows.mapInArrow(decode, "doc_id bigint, ids array<int>, text string")


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece vocabulary: the score and surface bytes of each id, and the ids of normal and byte pieces."""

    scores: np.ndarray
    surfaces: list[bytes]
    ids: dict[str, int]
    byte_ids: np.ndarray

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> PieceVocabulary:
        surfaces, ids, byte_ids = [], {}, {}
        for piece_id in range(model.vocab_size()):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if model.is_byte(piece_id):
                surfaces.append(
                    bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                )
                byte_ids[surfaces[-1]] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                ids[piece] = piece_id
        if len(byte_ids) != 256:
            raise ValueError("the model must fall back on bytes for unknown characters")
        scores = np.array(
            [model.get_score(piece_id) for piece_id in range(model.vocab_size())]
        )
        return cls(
            scores,
            surfaces,
            ids,
            np.array([byte_ids[byte] for byte in sorted(byte_ids)], _ID_DTYPE),
        )

    @classmethod
    def read(cls, model_file: str) -> PieceVocabulary:
        """Load a BPE model that uses byte fallback, prepends a space and applies no other normalisation.

        Raises ValueError for other models: the probe texts and every piece must encode and decode as in the library.
        """
        model = SentencePieceProcessor(model_file=model_file)
        vocabulary = cls.of(model)
        probe_texts = [
            *map("".join, product(_PROBE_FRAGMENTS, repeat=3)),
            *vocabulary.ids,
        ]
        codec = PieceCodec(vocabulary)
        expected = model.encode(probe_texts, num_threads=1)
        ids = codec.encode(pa.array(probe_texts))
        if ids.to_pylist() != expected or codec.decode(ids).to_pylist() != model.decode(
            expected, num_threads=1
        ):
            raise ValueError(
                f"{model_file} is no BPE model that adds a leading space and leaves texts as they are"
            )
        return vocabulary

    def joined_bytes(self) -> np.ndarray:
        """Return a matrix where [a, b] is True if byte b can follow byte a within a piece or a character."""
        can_follow = np.zeros((256, 256), bool)
        can_follow[:, 0x80:0xC0] = True
        for byte_pair in {
            pair for piece in self.ids for pair in pairwise(piece.encode())
        }:
            can_follow[byte_pair] = True
        can_follow[SPACE_MARK.encode()[-1]] |= can_follow[ord(" ")]
        return can_follow


class PieceCodec:
    """Converts between Arrow arrays of texts and of token id lists."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self._merges = MergeTable(vocabulary.ids, vocabulary.scores)
        self._byte_ids = vocabulary.byte_ids
        self._joined_bytes = vocabulary.joined_bytes()
        self._symbol_ids = np.full(_CODE_POINTS, -1, _ID_DTYPE)
        for piece, piece_id in vocabulary.ids.items():
            if len(piece) == 1:
                self._symbol_ids[ord(piece)] = piece_id

        # The second half of the table holds the start-of-text surfaces, with the prepended space stripped.
        surfaces = [
            _INVALID if surface == _CONTROL else surface or _CONTROL
            for surface in vocabulary.surfaces
        ]
        normal_ids = set(vocabulary.ids.values())
        stripped = [
            surface.removeprefix(b" ") if i in normal_ids else surface
            for i, surface in enumerate(surfaces)
        ]
        self._surfaces = pa.array(surfaces + stripped, pa.large_binary())
        self._is_control = np.array([surface == _CONTROL for surface in surfaces])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts into lists of token ids. The input must not contain nulls."""
        raw_bytes, bounds = flat_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        non_empty = np.diff(bounds) > 0
        data = np.insert(raw_bytes, bounds[:-1][non_empty], ord(" "))
        bounds = bounds + lengths_to_bounds(non_empty)
        # Split into words between characters that are never adjacent within a piece.
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = ~self._joined_bytes.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        words = to_binary_array(data, splits).dictionary_encode()
        merged = to_binary_array(*self._merges.apply(*self._symbols(words.dictionary)))
        ids, word_bounds = flat_bytes(merged.take(words.indices))
        return to_list_array(
            ids.view(_ID_DTYPE),
            word_bounds[splits.searchsorted(bounds)] // _ID_DTYPE.itemsize,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token ids into texts. A list with a null or out-of-vocabulary id decodes to null."""
        ids = id_lists.flatten().fill_null(-1).to_numpy(False, writable=True)
        vocab_size = len(self._is_control)
        bounds = lengths_to_bounds(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        invalid_positions = np.flatnonzero((ids < 0) | (ids >= vocab_size))
        ids[invalid_positions] = 0
        non_control_positions = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        first_positions = non_control_positions[
            non_control_positions.searchsorted(bounds[:-1])
        ]
        ids[first_positions[first_positions < bounds[1:]]] += vocab_size
        data, id_bounds = flat_bytes(self._surfaces.take(ids))
        texts = _decode_utf8(to_binary_array(data, id_bounds[bounds]))
        return pc.if_else(
            np.diff(invalid_positions.searchsorted(bounds)) > 0, None, texts
        )

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the id of each character, with byte fallback for unknown ones, and the bounds of each word."""
        data, bounds = flat_bytes(words)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_ids = self._symbol_ids[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        ]
        symbols = self._byte_ids[data]
        is_symbol = (char_ids < 0).repeat(np.diff(starts, append=len(data)))
        symbols[starts[char_ids >= 0]], is_symbol[starts] = (
            char_ids[char_ids >= 0],
            True,
        )
        positions = np.flatnonzero(is_symbol)
        return symbols[positions], positions.searchsorted(bounds)


def _decode_utf8(values: pa.Array) -> pa.Array:
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)
                for raw in values.to_pylist()
            ]
        )
