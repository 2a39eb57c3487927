"""Compute BPE token spans for text runs of any length, using bounded windows.

Tokenizer libraries use several hundred bytes of memory per input byte when reporting spans, so a blob or minified
script of a few megabytes takes gigabytes. Long runs are instead encoded in overlapping windows, which are stitched at
a token that both windows have at the same offset. The result is exact: a token sequence is the BPE encoding of its text
if the same holds for every adjacent pair, and every adjacent pair in the result was also adjacent in some window.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from nearlab.llm.tasks import flat_bytes, run_bounds

WINDOW_BYTES = 2**16

# Maps text runs to an array with three rows: token ids, and the reported start and end byte offsets.
type SpanSource = Callable[[pa.Array], np.ndarray]

# Window size divisors for the overlap and the edge margin. Stitching avoids margins, where words may split differently.
_OVERLAP_PARTS, _MARGIN_PARTS = 8, 32


def spans_in_windows(source: SpanSource, runs: pa.Array) -> np.ndarray:
    """Compute `source(runs)` one window at a time. Short runs share a window, and long runs span several."""
    data, bounds = flat_bytes(runs)
    is_long = np.diff(bounds) > WINDOW_BYTES
    parts = [np.zeros((3, 0), np.int64)]
    for first, last in pairwise(
        run_bounds(2 * (bounds[:-1] // WINDOW_BYTES) + is_long)
    ):
        start, stop = bounds[first], bounds[last]
        spans = (
            _stitch_window_spans(source, data[start:stop], WINDOW_BYTES)
            if is_long[first]
            else source(runs[first:last])
        )
        parts.append(_shift_spans(spans, start))
    return np.hstack(parts)


def ends_on_char_boundary(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that end on a character boundary, meaning their reported end offset is exact."""
    return (starts < ends) & (ends <= np.append(starts[1:], ends[-1:]))


def _stitch_window_spans(source: SpanSource, run: np.ndarray, size: int) -> np.ndarray:
    """Return the token spans of one run. Restart with double the window size if adjacent windows share no token."""
    parts, margin, (spans, stop) = (
        [],
        size // _MARGIN_PARTS,
        _encode_window(source, run, 0, size),
    )
    while stop < len(run):
        # Start at a token boundary to keep the windows aligned on repetitive text.
        ends = spans[2, ends_on_char_boundary(*spans[1:])]
        start = ends[ends >= stop - size // _OVERLAP_PARTS].min(initial=stop)
        next_spans, next_stop = _encode_window(source, run, start, size)
        if (
            shared := _find_shared_token(
                spans, next_spans, start + margin, stop - margin
            )
        ) is None:
            return _stitch_window_spans(source, run, 2 * size)
        parts.append(spans[:, : shared[0] + 1])
        spans = next_spans[:, shared[1] + 1 :]
        stop = next_stop
    return np.hstack([*parts, spans])


def _encode_window(
    source: SpanSource, run: np.ndarray, start: int, size: int
) -> tuple[np.ndarray, int]:
    """Encode the complete characters within `size` bytes of `start`. Return the token spans and the end offset."""
    text = run[start : start + size].tobytes().decode(errors="ignore")
    return _shift_spans(source(pa.array([text])), start), start + len(text.encode())


def _find_shared_token(
    spans: np.ndarray, other: np.ndarray, low: int, high: int
) -> tuple[int, int] | None:
    """Return the index in each array of the first token with the same id and end offset in [low, high], or None."""
    aligned = [
        np.flatnonzero(ends_on_char_boundary(*window[1:])) for window in (spans, other)
    ]
    ends, left_idx, right_idx = np.intersect1d(
        spans[2, aligned[0]], other[2, aligned[1]], return_indices=True
    )
    left_idx = aligned[0][left_idx]
    right_idx = aligned[1][right_idx]
    is_match = (
        (spans[0, left_idx] == other[0, right_idx]) & (low <= ends) & (ends <= high)
    )
    return next(zip(left_idx[is_match], right_idx[is_match]), None)


def _shift_spans(spans: np.ndarray, by: int) -> np.ndarray:
    return spans + [[0], [by], [by]]
