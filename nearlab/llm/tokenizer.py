"""Text encoding with a `tokenizers` vocabulary, made several times faster by caching each distinct word.

A tokenizer first splits text into pre-tokens and never merges across them. This module splits texts into segments at
guaranteed pre-token boundaries, determined only by the two adjacent characters. Concatenating the segments' token ids
therefore gives the same result as encoding the whole text.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from nearlab.llm.tasks import WorkerCache, to_binary_array, flat_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

# Per-worker cache limits: number of segments, bytes per segment, and number of Arrow chunks.
_REMEMBERED_SEGMENTS = 800_000
_REMEMBERED_BYTES = 32
_REMEMBERED_CHUNKS = 100
_CACHE_SCHEMA = pa.schema({"segment": pa.string(), "ids": pa.large_binary()})
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
_PROBE_FRAGMENTS = (
    "The",
    "it's",
    "éÄß",
    "42",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    ".",
    "!?",
    "#",
    "語",
)

_WHITE_SPACE, _PUNCTUATION = b" \t\n\v\f\r", b"!#$%&*,.:;?"
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_WHITESPACE_PREFIX_BYTES = b"\x80\x81\x9a\xc2"


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, markers: Sequence[str] = ()
) -> WorkerCache[Encoder]:
    """Broadcast an encoder so executors do not need the tokenizer file. `markers` are added as special tokens."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    return WorkerCache(
        spark, definition, lambda definition: Encoder(definition, markers)
    )


@dataclass(frozen=True)
class EncodedBatch:
    """The `segments` and `ids` of a batch of texts, with the bounds of each text's segments and each segment's ids."""

    segments: pa.Array
    ids: np.ndarray
    text_bounds: np.ndarray
    segment_bounds: np.ndarray

    @property
    def id_bounds(self) -> np.ndarray:
        """The offsets that delimit each text in `ids`."""
        return self.segment_bounds[self.text_bounds]

    def closed_with(self, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids with `eos_id` appended to each text, and the updated per-text bounds."""
        bounds = self.id_bounds
        return np.insert(self.ids, bounds[1:], eos_id), bounds + np.arange(len(bounds))


class SegmentCache:
    """A size-bounded cache of segment encodings."""

    def __init__(
        self, encode_fn: Callable[[pa.Array], Sequence[bytes] | pa.Array]
    ) -> None:
        self._encode = encode_fn
        self._known = _CACHE_SCHEMA.empty_table()

    def encode(self, segments: pa.Array) -> pa.Array:
        """Return the packed tokens for each segment, encoding only distinct cache misses."""
        dict_array = segments.dictionary_encode()
        positions = pc.index_in(self._known["segment"], dict_array.dictionary)
        hit_indices = positions.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(positions.is_valid())
        miss_indices = np.delete(np.arange(len(dict_array.dictionary)), hit_indices)
        uncached = dict_array.dictionary.take(miss_indices)
        new_entries = pa.table([uncached, self._encode(uncached)], _CACHE_SCHEMA)
        self._remember(
            new_entries.filter(
                pc.less_equal(pc.binary_length(uncached), _REMEMBERED_BYTES)
            )
        )
        ids = pa.chunked_array(
            [*cached_ids.chunks, *new_entries["ids"].chunks], cached_ids.type
        ).combine_chunks()
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices]))).take(
            dict_array.indices
        )

    def _remember(self, new_entries: pa.Table) -> None:
        self._known = pa.concat_tables([self._known, new_entries])
        if self._known.num_rows > _REMEMBERED_SEGMENTS:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._known = self._known[: _REMEMBERED_SEGMENTS * 3 // 4]
        if self._known["ids"].num_chunks > _REMEMBERED_CHUNKS:
            self._known = self._known.combine_chunks()


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Falls back to one segment per text if splitting changes how the probe texts are encoded.
    """

    def __init__(self, definition: str, markers: Sequence[str] = ()) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.add_special_tokens(list(markers))
        self._model = self._tokenizer.model
        char_map = _spelling(self._tokenizer)
        self._spelling = str.maketrans(char_map)
        self._plain_word = re.compile(
            f" [{''.join(char_map).strip()}]+" if char_map else "(?!)"
        )
        self._memo = SegmentCache(self._encode_segments)

        probes = build_probe_texts(self._tokenizer)
        self.cuts_texts = True
        self.cuts_texts = self.encode(pa.array(probes)).ids.tobytes() == b"".join(
            map(self._encode_text, probes)
        )
        self._memo = SegmentCache(self._encode_segments)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode a batch of texts, treating nulls as empty strings."""
        data, text_starts = flat_bytes(texts.fill_null(""))
        is_split = (
            safe_split_mask(data) if self.cuts_texts else np.zeros(len(data) + 1, bool)
        )
        is_split[text_starts] = True
        split_offsets = np.flatnonzero(is_split)
        segments = to_binary_array(data, split_offsets).view(pa.string())
        ids, byte_bounds = flat_bytes(self._memo.encode(segments))
        return EncodedBatch(
            segments,
            ids.view(TOKEN_ID_DTYPE),
            split_offsets.searchsorted(text_starts),
            byte_bounds // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_segments(self, segments: pa.Array) -> list[bytes]:
        return list(map(self._encode_segment, segments.to_numpy(False)))

    def _encode_segment(self, segment: str) -> bytes:
        # Fast path: a plain word is a single pre-token, so call the model directly at a third of the cost.
        if self.cuts_texts and self._plain_word.fullmatch(segment):
            return _pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(segment.translate(self._spelling))
                ]
            )
        return self._encode_text(segment)

    def _encode_text(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def build_probe_texts(tokenizer: Tokenizer) -> list[str]:
    """Build short texts for checking that per-segment encoding matches whole-text encoding."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return ["".join(parts) for parts in product(_PROBE_FRAGMENTS, repeat=3)] + [
        f"a {token} b{token}." for token in added_tokens
    ]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _spelling(tokenizer: Tokenizer) -> dict[str, str]:
    """Map the leading space and each Latin letter to its pre-tokenized form, or return {} if it cannot be inferred."""

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    if not tokenizer.pre_tokenizer or [
        prefix[-1:] for prefix in pre_tokenize(" a")
    ] != ["a"]:
        return {}
    (prefix,), pre_tokens = pre_tokenize(" a"), {
        letter: pre_tokenize(f" a{letter}") for letter in _LATIN_LETTERS
    }
    char_map = {
        letter: pieces[0].removeprefix(prefix)
        for letter, pieces in pre_tokens.items()
        if len(pieces) == 1
    }
    return char_map and {" ": prefix[:-1], **char_map}


def safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets (end included) marking where whitespace starts or punctuation follows a word."""
    raw_bytes = data.tobytes()

    def match_bytes(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    is_visible = data > ord(" ")
    is_visible[1:] &= (data[1:] < 0x80) | ~match_bytes(_WHITESPACE_PREFIX_BYTES)[:-1]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (is_visible[:-1] & match_bytes(_WHITE_SPACE)[1:]) | (
        match_bytes(_ALPHANUMERIC)[:-1] & match_bytes(_PUNCTUATION)[1:]
    )
    return is_split
