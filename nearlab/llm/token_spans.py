"""Exact byte spans of tokens for a byte-level tokenizer A and a SentencePiece model B.

Both libraries report spans only at character granularity: `tokenizers` assigns a character to every token containing
part of it, while sentencepiece assigns it to its last byte token. These spans provide coarse boundaries, and boundaries
within a character are derived from the tokens' decoded bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nearlab.llm.sentence_pieces import PieceVocabulary
from nearlab.llm.span_windows import ends_on_char_boundary, spans_in_windows
from nearlab.llm.tasks import (
    to_binary_array,
    lengths_to_bounds,
    flat_bytes,
    expand_ranges,
)
from nearlab.llm.tokenizer import SegmentCache, safe_split_mask, build_probe_texts

# Each cached token is packed into one integer: its id, a 16-bit length, and a flag bit that is set for B.
_TOKEN, _LENGTH_BITS = np.dtype("<i8"), 16
# B prepends a space to its input. This prefix absorbs the space so that it does not affect the segment.
_TEXT_PREFIX = "\n"
_SEGMENTS_PER_CALL = 64
# A byte-level vocabulary maps these bytes to themselves and the rest, in order, to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE), 256)
)


@dataclass(frozen=True)
class Tokens:
    """A batch's token `ids`, their `ends` (exclusive byte offsets in the concatenated texts) and per-text id `bounds`."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class TokenizerPair:
    """Encodes space-prefixed texts with both tokenizers, caching results so each distinct word is encoded once."""

    def __init__(self, definition_a: str, model_b: bytes) -> None:
        self._a = Tokenizer.from_str(definition_a)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.post_processor = None
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model_b)
        vocab_a = map(self._a.id_to_token, range(self._a.get_vocab_size()))
        vocab_b = PieceVocabulary.of(self._b)
        bytes_a = [
            (token or "").translate(_UNPRINTABLE).encode("latin-1", "replace")
            for token in vocab_a
        ]
        self._decoded = pa.array(bytes_a), pa.array(vocab_b.surfaces)
        self._joined_by_b = vocab_b.joined_bytes()
        self._memo = SegmentCache(self._encode_segments)

    def require_exact(self) -> None:
        """Raise ValueError if either tokenizer alters the probe texts or encodes their words differently in isolation."""
        probes = build_probe_texts(self._a)
        expected_a = [
            self._a.encode(f" {text}", add_special_tokens=False).ids for text in probes
        ]
        for tokens, expected in zip(
            self.encode(pa.array(probes)),
            (expected_a, self._b.encode(probes, num_threads=1)),
        ):
            if [
                tokens.ids[start:end].tolist() for start, end in pairwise(tokens.bounds)
            ] != expected:
                raise ValueError(
                    "alignment needs a byte-level tokenizer and a piece model that keep texts as they are"
                )

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Encode texts with A and B. A text has no tokens if it is empty or fails to round-trip in either tokenizer."""
        raw_bytes, bounds = flat_bytes(texts)
        is_nonempty = np.diff(bounds) > 0
        data = np.insert(raw_bytes, bounds[:-1][is_nonempty], ord(" "))
        bounds = bounds + lengths_to_bounds(is_nonempty)
        is_split = self._cuts(data)
        is_split[bounds] = True
        split_offsets = np.flatnonzero(is_split)
        packed, segment_bounds = flat_bytes(
            self._memo.encode(to_binary_array(data, split_offsets).view(pa.string()))
        )

        first_segments = split_offsets.searchsorted(bounds)
        is_exact = (
            np.diff(
                np.flatnonzero(np.diff(segment_bounds) == 0).searchsorted(
                    first_segments
                )
            )
            == 0
        )
        n_tokens = np.diff(segment_bounds[first_segments]) // _TOKEN.itemsize
        tokens = packed.view(_TOKEN)[is_exact.repeat(n_tokens)]
        text_ends = lengths_to_bounds(np.diff(bounds) * is_exact)

        def unpack_tokens(flag: int) -> Tokens:
            selected = tokens[np.flatnonzero(tokens & 1 == flag)] >> 1
            ends = np.cumsum(selected & (2**_LENGTH_BITS - 1))
            return Tokens(
                (selected >> _LENGTH_BITS).astype(np.int32),
                ends,
                ends.searchsorted(text_ends, "right"),
            )

        return unpack_tokens(0), unpack_tokens(1)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the UTF-8 byte offsets that are guaranteed token boundaries in both tokenizers."""
        is_split = safe_split_mask(data)
        offsets = np.flatnonzero(is_split)
        is_split[offsets] = ~self._joined_by_b[data[offsets - 1], data[offsets]]
        return is_split

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        """Return each segment's packed A tokens followed by its B tokens, or empty bytes unless both round-trip."""
        data, bounds = flat_bytes(segments)
        # Batch segments separated by a safe split point to avoid most tokenizer calls.
        chunk_bounds = bounds[
            ~self._cuts(data)[bounds]
            | (np.arange(len(bounds)) % _SEGMENTS_PER_CALL == 0)
        ]
        chunks = to_binary_array(data, chunk_bounds).view(pa.string())
        is_exact = True
        tokens = []
        segment_id_arrays = []
        for flag, (get_spans, decoded) in enumerate(
            zip((self._spans_a, self._spans_b), self._decoded)
        ):
            ids, starts, ends = _refine_spans(
                data, decoded, *spans_in_windows(get_spans, chunks)
            )
            segment_ids = bounds.searchsorted(starts, "right") - 1
            covered_bytes = np.bincount(
                segment_ids,
                (ends - starts) * (ends <= bounds[segment_ids + 1]),
                len(segments),
            )
            is_exact &= covered_bytes == np.diff(bounds)
            tokens.append((ids << _LENGTH_BITS | ends - starts) << 1 | flag)
            segment_id_arrays.append(segment_ids)
        segment_ids = np.concatenate(segment_id_arrays)
        order = np.argsort(segment_ids, kind="stable")
        order = order[is_exact[segment_ids[order]]]
        return to_binary_array(
            np.concatenate(tokens)[order],
            segment_ids[order].searchsorted(np.arange(len(bounds))),
        )

    def _spans_a(self, chunks: pa.Array) -> np.ndarray:
        """Return A's token ids and spans, converting character offsets to byte offsets in the concatenated chunks."""
        encodings = [
            self._a.encode(chunk, add_special_tokens=False)
            for chunk in chunks.to_pylist()
        ]
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int64
        )
        offsets = np.fromiter(
            chain.from_iterable(
                span for encoding in encodings for span in encoding.offsets
            ),
            np.int64,
        )
        data, bounds = flat_bytes(chunks)
        char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        chunk_char_offsets = char_starts.searchsorted(bounds[:-1]).repeat(
            list(map(len, encodings))
        )
        return np.vstack(
            [ids, char_starts[offsets.reshape(-1, 2).T + chunk_char_offsets]]
        )

    def _spans_b(self, chunks: pa.Array) -> np.ndarray:
        """Return B's token ids and spans, shifting the protobuf byte offsets to offsets in the concatenated chunks."""
        results = [
            self._b.encode(_TEXT_PREFIX + chunk, return_type="proto").pieces
            for chunk in chunks.to_pylist()
        ]
        fields = chain.from_iterable(
            map(attrgetter("id", "begin", "end"), chain.from_iterable(results))
        )
        ids, starts, ends = np.fromiter(fields, np.int64).reshape(-1, 3).T
        shifts = flat_bytes(chunks)[1][:-1].repeat(list(map(len, results))) - len(
            _TEXT_PREFIX
        )
        is_content = starts >= len(_TEXT_PREFIX)
        return np.vstack([ids, starts + shifts, ends + shifts])[:, is_content]


def _refine_spans(
    data: np.ndarray,
    decoded: pa.Array,
    ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Refine coarse spans into exact (ids, starts, ends), keeping only tokens whose decoded bytes match `data`."""
    token_bytes, token_bounds = flat_bytes(decoded.take(ids))
    # If a token ends mid-character, compute its offset from the last known boundary.
    last_known = np.maximum.accumulate(
        np.arange(len(ids) + 1) * np.append(True, ends_on_char_boundary(starts, ends))
    )
    offsets = np.append(0, ends)[last_known] + token_bounds - token_bounds[last_known]
    candidates = np.flatnonzero(
        (np.diff(offsets) == np.diff(token_bounds)) & (offsets[1:] <= len(data))
    )
    lengths = np.diff(offsets)[candidates]
    is_mismatch = (
        data[expand_ranges(offsets[candidates], lengths)]
        != token_bytes[expand_ranges(token_bounds[candidates], lengths)]
    )
    matches = candidates[
        np.diff(np.flatnonzero(is_mismatch).searchsorted(lengths_to_bounds(lengths)))
        == 0
    ]
    return ids[matches], offsets[matches], offsets[matches + 1]
